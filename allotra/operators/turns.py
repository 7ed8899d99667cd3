"""Sequential first-fit placement: each party gets its first option with capacity for all its lots.

Every placement depends on all earlier ones, yet no task sees more than one block of parties. Blocks
are evaluated in parallel, each against an assumed capacity per cell: the free quota minus what the
preceding blocks used in their latest evaluation. For each cell, a block reports its usage and the
minimum capacity at which one of its rejected lots would have fit. Its result is unchanged between
those two bounds, so only blocks whose capacity falls outside them are re-evaluated. Once no block
is stale, the result equals that of a single sequential pass. Each iteration finalizes at least one
more block; in practice the iteration count depends on the cascades of offices reaching capacity,
not on the number of blocks.

A block's parties and its result are each serialized as one row, so re-evaluating it does not
shuffle individual parties.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from allotra.keys import CELL_KEYS, GROUP_KEYS
from allotra.operators import turn_block
from allotra.operators.packed import concat_with_schema, deserialize_tables
from allotra.staging import (
    non_adaptive_session,
    new_folder,
    stage,
    stage_with_metric,
    store,
    union_all,
)

# Approximate maximum number of parties processed by one task.
PARTIES_PER_BLOCK = 100_000

# Blocks shrink to make use of idle cores, down to about this many parties.
MIN_PARTIES_PER_BLOCK = 4_000

log = logging.getLogger(__name__)


def place_sequentially(
    parties: DataFrame,
    free_quota: DataFrame,
    order: Sequence[str] = ("holder",),
    fallback: bool = False,
) -> DataFrame:
    """Place the parties sequentially by ``order`` and return their lots as a materialized table.

    ``parties`` has ``lots``, an array with one (group, ``contracts``) per group, and ``options``,
    an array of offices. Each lot is returned with its party's other columns, its ``office_code``
    (null if rejected) and ``whole``, which is true if one option accepted the entire party. With
    ``fallback``, if no option accepts a party, each of its lots goes to the first office in the
    lot's group with enough capacity, ordered by the ``merit_rank`` in ``free_quota``.
    """
    spark = parties.sparkSession
    loop_session = non_adaptive_session(spark)
    folder = new_folder(spark, "turns")

    def materialize(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` and return it as read by the caller's session and by the loop's session."""
        stored = store(df, f"{folder}/{name}")
        return stored, loop_session.read.schema(stored.schema).parquet(
            f"{folder}/{name}"
        )

    partitioned = _split_into_blocks(parties, order)
    serialized, queue = materialize(_serialize_blocks(partitioned, order), "queue")
    cells = free_quota.selectExpr(
        *CELL_KEYS, "free_quota", f"{'merit_rank' if fallback else 0} AS merit_rank"
    )
    block_groups = serialized.where("packed IS NULL").drop("packed")
    block_cells = block_groups.join(cells, list(GROUP_KEYS), "left").fillna(
        0, ["free_quota", "merit_rank"]
    )
    _, usage = materialize(
        block_cells.selectExpr("*", "0L AS used", "0L AS tipping"), "cells"
    )

    queue = queue.where("packed IS NOT NULL").select("block", "packed")
    schema = union_all([queue, usage]).schema.toNullable()
    place_parties = turn_block.play
    arrow_schema = to_arrow_schema(schema)

    def evaluate_block(block, capacities):
        return concat_with_schema(
            arrow_schema, *place_parties(block, capacities, fallback)
        )

    last_iteration_by_block = {}
    for iteration in itertools.count(1):
        capacities, stale_ids = stage_with_metric(
            _with_remaining_capacity(usage),
            "rooms",
            F.expr("collect_set(if(stale, block, NULL))"),
        )
        if not stale_ids:
            break
        log.info("sweep %d plays %d blocks", iteration, len(stale_ids))
        loop_session.conf.set("spark.sql.shuffle.partitions", len(stale_ids))
        blocks = _filter_blocks(queue, stale_ids).groupBy("block")
        cogrouped = blocks.cogroup(capacities.where("stale").groupBy("block"))
        evaluated = store(
            cogrouped.applyInArrow(evaluate_block, schema), f"{folder}/{iteration}"
        )
        last_iteration_by_block |= dict.fromkeys(stale_ids, iteration)
        usage_parts = (
            capacities.where("NOT stale"),
            evaluated.where("used IS NOT NULL"),
        )
        usage = union_all(part.select(*usage.columns) for part in usage_parts)

    outcomes = serialized.select("packed").limit(0)
    for iteration in set(last_iteration_by_block.values()):
        finalized_ids = [
            block
            for block, last in last_iteration_by_block.items()
            if last == iteration
        ]
        lots = (
            spark.read.schema(schema)
            .parquet(f"{folder}/{iteration}")
            .where("used IS NULL")
        )
        outcomes = outcomes.union(_filter_blocks(lots, finalized_ids).select("packed"))
    return stage(_deserialize_outcomes(outcomes, partitioned), "decisions")


def _serialize_blocks(partitioned: DataFrame, order: Sequence[str]) -> DataFrame:
    """Serialize each block's parties into one ``packed`` row, plus one row per distinct group."""
    lots = partitioned.selectExpr("block", "inline(lots)", "binary(NULL) AS packed")
    schema = lots.select("block", *GROUP_KEYS, "packed").schema.toNullable()
    serialize_parties = turn_block.enter
    arrow_schema = to_arrow_schema(schema)

    def serialize_partition(batches):
        if batch_list := list(batches):
            yield from concat_with_schema(
                arrow_schema,
                *serialize_parties(pa.Table.from_batches(batch_list), order),
            ).to_batches()

    return partitioned.mapInArrow(serialize_partition, schema)


def _deserialize_outcomes(outcomes: DataFrame, partitioned: DataFrame) -> DataFrame:
    """Deserialize the blocks' ``outcomes`` into one row per lot, with its party's columns."""
    schema = partitioned.selectExpr(
        "* EXCEPT (lots, options, block)",
        "inline(lots)",
        "'' AS office_code",
        "true AS whole",
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def deserialize_partition(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield from concat_with_schema(
                    arrow_schema, deserialize_tables(batch["packed"].slice(i, 1))
                ).to_batches()

    return outcomes.mapInArrow(deserialize_partition, schema)


def _split_into_blocks(parties: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the parties into enough blocks to utilize the cluster and cap block size."""
    spark = parties.sparkSession
    staged, num_parties = stage_with_metric(parties, "parties", F.count("*"))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_blocks = math.ceil(num_parties / MIN_PARTIES_PER_BLOCK)
    parallelism = min(
        shuffle_partitions, spark.sparkContext.defaultParallelism, max_blocks
    )
    num_blocks = max(math.ceil(num_parties / PARTIES_PER_BLOCK), parallelism, 1)
    return staged.repartitionByRange(num_blocks, *order).withColumn(
        "block", F.spark_partition_id()
    )


def _with_remaining_capacity(usage: DataFrame) -> DataFrame:
    """Add ``room``, the capacity left by preceding blocks, and flag the blocks it makes ``stale``."""
    prior_usage = F.sum("used").over(
        Window.partitionBy(*CELL_KEYS).orderBy("block")
    ) - F.col("used")
    out_of_bounds = F.expr("bool_or(room < used OR room >= tipping)")
    with_capacity = usage.withColumn(
        "room", F.greatest(F.col("free_quota") - prior_usage, F.lit(0))
    )
    return with_capacity.withColumn(
        "stale", out_of_bounds.over(Window.partitionBy("block"))
    )


def _filter_blocks(df: DataFrame, block_ids: Iterable[int]) -> DataFrame:
    return df.where(f"block IN ({', '.join(map(str, block_ids))})")
