"""Lots: contracts that are equivalent under the rules, aggregated into one row with a count.

The rules admit or reject a party's contracts together, so the stages operate on lots and only the
final result is joined back to contracts. A party then has at most one row per group and office,
regardless of how many contracts it holds.

A lot's ``holder`` is its party; a contract without a party is its own holder. Holder keys sort in
processing order: contracts without a party by id, then parties by id.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.keys import GROUP_KEYS
from allotra.operators.sieve import HashSplit, split_by_key_hash
from allotra.operators.skew import join_salted, min_row_per_key
from allotra.staging import stage_with_metric, num_partitions_for

IS_PARTY_SQL = "startswith(holder, 'p')"

_SAMPLES_PER_BLOCK = 100


def party_holder_key() -> Column:
    """Return the holder key for ``party_id``."""
    return F.expr("concat('p', party_id)")


def party_id_from_holder() -> Column:
    """Extract the party id from ``holder``; null for a contract without a party."""
    return F.expr(f"if({IS_PARTY_SQL}, substr(holder, 2), NULL)")


def contract_holder_key() -> Column:
    """Return the holder key for a contract row."""
    return F.coalesce(party_holder_key(), F.expr("concat('c', contract_id)"))


def aggregate_lots(contracts: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``contracts`` per holder, group and any ``extra_keys``."""
    keys = [contract_holder_key().alias("holder"), *GROUP_KEYS, *extra_keys]
    return contracts.groupBy(*keys).agg(F.count("*").alias("contracts"))


def assign_range_blocks(lots: DataFrame) -> DataFrame:
    """Range-partition the lots by holder into blocks of similar size and add the ``block`` id.

    The range boundaries do not affect any decision, but they are sampled, so materialize the result
    before reading it more than once. The block count grows with the number of lots because each
    task holds a block in memory.
    """
    staged, row_count = stage_with_metric(lots, "unblocked-lots", F.count("*"))
    num_blocks = num_partitions_for(lots.sparkSession, row_count)
    return staged.repartitionByRange(num_blocks, "holder").withColumn(
        "block", F.spark_partition_id()
    )


def holder_block_id(contracts: DataFrame, row_count: int) -> Column:
    """Compute the ``block`` of a ``holder`` like :func:`assign_range_blocks`, without a shuffle.

    The range boundaries come from a small sample of the lots' ``contracts``, a materialized table
    with ``row_count`` rows.
    """
    num_blocks = num_partitions_for(contracts.sparkSession, row_count)
    fraction = min(num_blocks * _SAMPLES_PER_BLOCK / max(row_count, 1), 1.0)
    sample = contracts.sample(fraction, seed=0).select(contract_holder_key())
    holders = sorted({holder for (holder,) in sample.collect() if holder is not None})
    stride = max(math.ceil(len(holders) / num_blocks), 1)
    boundaries = F.lit(holders[stride::stride]).cast("array<string>")

    def bisect_step(block: Column, step: Column) -> Column:
        return block + F.when(
            F.get(boundaries, block + step - 1) <= F.col("holder"), step
        ).otherwise(0)

    steps = [2**power for power in reversed(range(num_blocks.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), bisect_step)


def with_legacy_code(lots: DataFrame, legacy: DataFrame) -> DataFrame:
    """Add the holder's ``legacy_code`` from a table with one row per party."""
    offices = legacy.select(party_holder_key().alias("holder"), "legacy_code")
    return lots.join(offices.filter("legacy_code IS NOT NULL"), "holder", "left")


def join_lots(
    contracts: DataFrame,
    lots: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    how: str = "inner",
    all_lots: DataFrame | None = None,
) -> DataFrame:
    """Join each contract to its lot, adding the lot's columns as the struct ``_lot``.

    ``lots`` has one row per holder and ``keys``. The join salts large lots, which it detects in the
    materialized table ``all_lots``. Omit that argument if ``lots`` is materialized and complete.
    """
    join_keys = [F.col("holder").alias("_holder"), *keys]
    value_cols = [name for name in lots.columns if name not in ("holder", *keys)]
    return join_salted(
        contracts.withColumn("_holder", contract_holder_key()),
        lots.select(*join_keys, F.struct(*value_cols).alias("_lot")),
        (lots if all_lots is None else all_lots).select(*join_keys, "contracts"),
        how=how,
    ).drop("_holder")


def split_by_holder_match(contracts: DataFrame, lots: DataFrame) -> HashSplit:
    """Split the contracts by whether their holder may appear in the materialized ``lots``."""
    return split_by_key_hash(
        contracts, F.xxhash64(contract_holder_key()), lots.select(F.xxhash64("holder"))
    )


def top_office_by_owner(placements: DataFrame, owner_col: str) -> DataFrame:
    """Return each owner's ``office_code`` with the most ``contracts``; the lowest code wins ties."""
    totals = placements.groupBy(owner_col, "office_code").agg(
        F.sum("contracts").alias("contracts")
    )
    return min_row_per_key(totals, [owner_col], order=["-contracts"]).drop("contracts")


def top_office_by_party(contracts: DataFrame, office_col: str) -> DataFrame:
    """Return each party's most frequent ``office_col`` value as ``office_code``."""
    non_null = contracts.dropna(subset=["party_id", office_col])
    placements = non_null.selectExpr(
        "party_id", f"{office_col} AS office_code", "1 AS contracts"
    )
    return top_office_by_owner(placements, "party_id")


def party_demand(contracts: DataFrame, fan_out: int = 1) -> DataFrame:
    """Compute the capacity each party needs per group, along with the party's totals.

    The partition count grows with the data, which keeps downstream per-party tasks small. A caller
    that expands each row into about ``fan_out`` rows can pass that factor to get smaller partitions.
    """
    party_window = Window.partitionBy("party_id")
    flag_window = Window.partitionBy("party_id", "tracker_flag")
    with_party = contracts.filter("party_id IS NOT NULL")
    counts = with_party.groupBy("party_id", *GROUP_KEYS).agg(
        F.count("*").alias("contracts")
    )
    demand, row_count = stage_with_metric(counts, "demand", F.count("*"))
    num_partitions = num_partitions_for(demand.sparkSession, row_count * fan_out)
    return demand.repartition(num_partitions, "party_id").withColumns(
        {
            "flag_contracts": F.sum("contracts").over(flag_window),
            "party_contracts": F.sum("contracts").over(party_window),
            "party_groups": F.count("*").over(party_window),
        }
    )
