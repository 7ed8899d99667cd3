"""Admit offers against the free quota, all or nothing per party.

The batch rule: each cell's offers are queued in holder order, and those within the free quota fit.
A holder is admitted only if all its offers in the batch fit. Refused offers keep their queue
position, so later offers do not advance, but only admitted offers consume quota.

One queue can hold a large share of all contracts, so holders are range-partitioned once into
*blocks*. A running sum of block demand per cell gives each block the quota claimed before it, so
blocks can be evaluated in parallel. Lots are shuffled to their block only once. Only the sums and
each block's pending offers, packed into a single row, are passed between waves.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from allotra.functions.names import rename_reserved_columns, quoted
from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS
from allotra.operators.lots import (
    join_lots,
    contract_holder_key,
    holder_block_id,
    aggregate_lots,
)
from allotra.operators.packed import concat_with_schema
from allotra.operators.quotas import sum_lots_by_cell, subtract_used_quota
from allotra.operators.skew import join_null_safe, number_rows
from allotra.operators.wave_block import (
    INITIAL_WAVE,
    decided_lots,
    initialize_block,
    evaluate_offers,
    refused_lots,
)
from allotra.staging import (
    cluster_within_partitions,
    broadcast_if_small,
    non_adaptive_session,
    new_folder,
    stage,
    stage_with_metric,
    store_with_metric,
    union_all,
)

# As the queue shrinks, blocks share a task so that each task still gets about this many lots.
LEAST_LOTS_PER_TASK = 20_000

# A block has only one sum per cell, so one task can aggregate several blocks.
_BLOCKS_PER_AGGREGATION_TASK = 4

# Columns of the state persisted by each wave, excluding the cell keys. A row holds a block's demand
# (``contracts``) for a cell in its next wave, a cell's opening balance, or a block's packed tables.
_STEP_COLUMNS = {
    "contracts": "BIGINT",
    **dict.fromkeys(("block", "cell", "priority", "queued"), "INT"),
    **dict.fromkeys(("offers", "cells", "verdicts", "lots", "offices"), "BINARY"),
}
_PROGRESS_SQL = (
    "struct(min(priority) AS due, sum(queued) AS queued, max(block) + 1 AS blocks)"
)
_CELL_KEYS_SQL = ", ".join(CELL_KEYS)
_PRIOR_USAGE_SQL = f"""
    sum(contracts) OVER (PARTITION BY {_CELL_KEYS_SQL} ORDER BY block ROWS UNBOUNDED PRECEDING)
    - if(block = {INITIAL_WAVE}, 0, contracts)
"""


class AdmissionResult(NamedTuple):
    """Result of :func:`admit_waves`."""

    decided: DataFrame
    """Every lot with the ``priority`` and ``office_code`` of its admitted offer, null if none."""
    refused: DataFrame
    """One row per lot and refused offer."""
    free: DataFrame
    """Remaining ``free_quota`` per cell."""

    @property
    def admitted(self) -> DataFrame:
        """Lots that were assigned to an office."""
        return self.decided.where("office_code IS NOT NULL")

    @property
    def unplaced(self) -> DataFrame:
        """Lots that had no offers or whose offers were all refused."""
        return self.decided.where("office_code IS NULL").drop("priority", "office_code")


class BatchResult(NamedTuple):
    """Result of :func:`admit_batch` or :func:`admit_offers`."""

    offers: DataFrame
    """Every offer with its ``slot``, the cell's prior ``free_quota`` and an ``admitted`` flag."""
    free: DataFrame
    """Remaining ``free_quota`` per cell."""


def admit_waves(
    lots: DataFrame, free: DataFrame, per_flag: bool = False
) -> AdmissionResult:
    """Run one batch per priority, in ascending order, over the holders that are still unplaced.

    ``lots`` requires ``block`` (see ``assign_range_blocks``) and ``offers``, a map from priority to
    office. Each wave reads only pending offers, and priorities with none are skipped. A holder's
    remaining offers are dropped once it is admitted. With ``per_flag``, its tracked and untracked
    lots are admitted independently.
    """
    spark = lots.sparkSession
    admission_keys = ["holder", "tracker_flag"] if per_flag else ["holder"]
    waves_dir = new_folder(spark, "waves")
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _STEP_COLUMNS.items()
    )
    state_schema = free.selectExpr(*CELL_KEYS, *null_columns).schema.toNullable()
    arrow_schema = to_arrow_schema(state_schema)

    def build_block_state(block):
        return concat_with_schema(
            arrow_schema, *initialize_block(block, admission_keys)
        )

    partitioned = lots.repartitionById(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "block"
    )
    initial_state = partitioned.groupBy("block").applyInArrow(
        build_block_state, state_schema
    )
    path = f"{waves_dir}/entered"
    _, progress = store_with_metric(
        union_all([initial_state, _build_opening_rows(free)]),
        path,
        F.expr(_PROGRESS_SQL),
    )
    num_blocks = progress.blocks or 1

    session = non_adaptive_session(spark)
    state = session.read.schema(state_schema).parquet(path)
    while progress.due is not None:
        num_tasks = min(
            progress.blocks, math.ceil(progress.queued / LEAST_LOTS_PER_TASK)
        )
        session.conf.set("spark.sql.shuffle.partitions", num_tasks)
        path = f"{waves_dir}/{progress.due}"
        state, progress = store_with_metric(
            _process_wave(state, progress.due, num_tasks), path, F.expr(_PROGRESS_SQL)
        )

    def read_state(state_path: str) -> DataFrame:
        return spark.read.schema(state_schema).parquet(
            state_path, recursiveFileLookup=True
        )

    def unpack_lots(unpack_fn: Callable) -> DataFrame:
        evaluated = (
            read_state(waves_dir)
            .where("verdicts IS NOT NULL")
            .repartitionById(num_blocks, "block")
        )
        schema = StructType(list(lots.drop("offers").schema))
        schema.add(state_schema["priority"]).add(state_schema["office_code"])
        packed = evaluated.select("block", "lots", "offices", "verdicts")
        return packed.groupBy("block").applyInArrow(unpack_fn, schema)

    decided = stage(unpack_lots(decided_lots), "decided")
    return AdmissionResult(
        decided, unpack_lots(refused_lots), _compute_free_quota(read_state(path))
    )


def _compute_free_quota(state: DataFrame) -> DataFrame:
    balances = state.where(f"block = {INITIAL_WAVE} AND office_code IS NOT NULL")
    return balances.groupBy(*CELL_KEYS).agg(F.expr("-sum(contracts) AS free_quota"))


def _build_opening_rows(free: DataFrame) -> DataFrame:
    demand = "-greatest(bigint(free_quota), 0) AS contracts"
    return free.selectExpr(*CELL_KEYS, demand, f"{INITIAL_WAVE} AS block")


def _process_wave(state: DataFrame, priority: int, num_tasks: int) -> DataFrame:
    """Apply the batch rule to each block's offers at the given ``priority``.

    Contracts admitted in the previous wave's ``state`` are added to the opening balances.
    """
    arrow_schema = to_arrow_schema(state.schema)

    def evaluate_block(block_offers, block_usage):
        return concat_with_schema(
            arrow_schema, *evaluate_offers(block_offers, block_usage, priority)
        )

    # Codegen inlines numeric literals but not arrays, so an array lets waves reuse generated code.
    prior_usage = (
        state.where(
            f"array_contains(array({priority}), priority) OR block = {INITIAL_WAVE}"
        )
        .where("office_code IS NOT NULL")
        .repartition(math.ceil(num_tasks / _BLOCKS_PER_AGGREGATION_TASK), *CELL_KEYS)
        .groupBy(*CELL_KEYS, "block")
        .agg(F.expr("sum(contracts) AS contracts"), F.expr("max(cell) AS cell"))
        .selectExpr(*CELL_KEYS, "block", "cell", f"{_PRIOR_USAGE_SQL} AS contracts")
    )
    pending = state.where("queued > 0").selectExpr("block AS block", "offers", "cells")
    queues, usage = (
        df.repartitionById(num_tasks, "block") for df in (pending, prior_usage)
    )
    cogrouped = queues.groupBy("block").cogroup(usage.groupBy("block"))
    return cogrouped.applyInArrow(evaluate_block, state.schema)


def admit_offers(offers: DataFrame, free: DataFrame, rule: str) -> BatchResult:
    """Admit caller-supplied offers (a row per contract, ``office_code`` and ``priority``) in waves.

    Each evaluated offer is returned with its input columns, its ``slot``, the ``free_quota`` before
    its wave, ``admitted`` and ``final_rule`` (``rule`` if admitted, otherwise null). A party's
    remaining offers are dropped once it is admitted, and offers with a null priority are ignored.
    """
    columns = rename_reserved_columns(
        offers.columns, ("slot", "free_quota", "admitted", "final_rule")
    )
    valid_offers = offers.toDF(*columns).where("priority IS NOT NULL")
    staged, count = stage_with_metric(
        cluster_within_partitions(valid_offers, *CELL_KEYS, "priority"),
        "own-offers",
        F.count("*"),
    )
    aggregated = aggregate_lots(staged, "priority", "office_code")
    lots = aggregated.withColumn("block", holder_block_id(staged, count)).selectExpr(
        "* EXCEPT (priority, office_code)", "map(int(priority), office_code) AS offers"
    )
    result = admit_waves(lots, free)
    evaluated = join_lots(
        staged, verdicts(result.admitted, result.refused), [*CELL_KEYS, "priority"]
    )
    slotted = with_slots(
        evaluated.withColumn("admitted", F.col("_lot.admitted")).drop("_lot"), free
    )
    annotated = slotted.select(
        *map(quoted, columns),
        "slot",
        F.expr("coalesce(free_quota, 0) AS free_quota"),
        "admitted",
        F.when(F.col("admitted"), rule).alias("final_rule"),
    )
    return BatchResult(annotated, result.free)


def verdicts(admitted: DataFrame, refused: DataFrame) -> DataFrame:
    """Union admitted and refused lots, adding a boolean ``admitted`` column."""
    by_status = {True: admitted, False: refused}
    return union_all(
        lots.withColumn("admitted", F.lit(status)) for status, lots in by_status.items()
    )


def with_slots(
    evaluated: DataFrame, free: DataFrame, batch_keys: Sequence[str] = ("priority",)
) -> DataFrame:
    """Add ``slot`` and the pre-batch ``free_quota`` to evaluated contract-level offers.

    Batches are ordered by ``batch_keys``, and ``free`` is the quota before the first batch.
    ``free_quota`` is null for cells missing from ``free``.
    """
    queue_keys = [*batch_keys, *CELL_KEYS]
    numbered = number_rows(evaluated, queue_keys, ["party_id", "contract_id"], "slot")
    usage = numbered.groupBy(*queue_keys).agg(F.count_if("admitted").alias("taken"))
    prior_usage = F.sum("taken").over(
        Window.partitionBy(*CELL_KEYS).orderBy(*batch_keys)
    ) - F.col("taken")
    remaining = join_null_safe(
        usage, _compute_free_quota(_build_opening_rows(free)), CELL_KEYS, "left"
    ).select(*queue_keys, (F.col("free_quota") - prior_usage).alias("free_quota"))
    return join_null_safe(numbered, broadcast_if_small(remaining), queue_keys)


def admit_batch(offers: DataFrame, free: DataFrame) -> BatchResult:
    """Apply the batch rule to contracts with a proposed ``office_code``, reporting every slot.

    Use this to inspect a batch at contract level; a pipeline run needs only :func:`admit_waves`.
    """
    contract_offers = offers.select(*CONTRACT_COLUMNS, "office_code")
    queued = (
        number_rows(contract_offers, CELL_KEYS, ["party_id", "contract_id"], "slot")
        .join(free.select(*CELL_KEYS, "free_quota"), list(CELL_KEYS), "left")
        .fillna(0, ["free_quota"])
    )
    lots = stage(
        queued.groupBy(contract_holder_key().alias("holder"), *CELL_KEYS)
        .agg(
            F.count("*").alias("contracts"),
            F.expr("bool_and(slot <= free_quota) AS admitted"),
        )
        .withColumn(
            "admitted", F.bool_and("admitted").over(Window.partitionBy("holder"))
        ),
        "verdicts",
    )
    evaluated = join_lots(queued, lots, CELL_KEYS).select(
        *CONTRACT_COLUMNS, "office_code", "slot", "free_quota", "_lot.admitted"
    )
    return BatchResult(
        evaluated, subtract_used_quota(free, sum_lots_by_cell(lots.where("admitted")))
    )
