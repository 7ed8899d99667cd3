"""Placement rules that operate on individual contracts or whole cells rather than parties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.keys import CELL_KEYS, GROUP_KEYS
from allotra.operators.quotas import count_contracts_by_cell, subtract_used_quota
from allotra.operators.skew import number_rows
from allotra.staging import run_concurrently, broadcast_if_small


def fill_in_order(
    contracts: DataFrame,
    free: DataFrame,
    office_order: Sequence[Column | str],
    contract_order: Sequence[Column | str] = ("contract_id",),
) -> DataFrame:
    """Assign each group's contracts, in order, to the first office with free quota.

    Adds ``office_code``, null once the group is full. A range join avoids iteration: each office
    gets a range of row numbers sized to its free quota, and contracts are matched by row number.
    """
    cumulative_window = Window.partitionBy(*GROUP_KEYS).orderBy(
        *office_order, "office_code"
    )
    quota_ranges = free.filter("free_quota > 0").select(
        *(F.col(name).alias(f"_{name}") for name in GROUP_KEYS),
        "office_code",
        F.col("free_quota").alias("_length"),
        F.sum("free_quota").over(cumulative_window).alias("_end"),
    )
    numbered, quota_ranges = run_concurrently(
        contracts.sparkSession,
        lambda: number_rows(contracts, GROUP_KEYS, contract_order, "_place"),
        lambda: broadcast_if_small(quota_ranges),
    )
    same_group = " AND ".join(f"{name} = _{name}" for name in GROUP_KEYS)
    in_range = F.expr(f"{same_group} AND _place > _end - _length AND _place <= _end")
    return numbered.join(quota_ranges, in_range, "left").select(
        *contracts.columns, "office_code"
    )


def keep_then_fill(
    contracts: DataFrame,
    free: DataFrame,
    office_col: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Keep contracts at their current office (``office_col``) up to its quota; reassign the rest.

    Adds ``office_code``, null where the group has no capacity. Contracts earlier in ``order`` are
    retained first. This minimizes the number of contracts moved, subject to the quota.
    """
    capacity = free.selectExpr(
        *GROUP_KEYS, f"office_code AS {office_col}", "free_quota AS _seats"
    )
    numbered = number_rows(contracts, [*GROUP_KEYS, office_col], order, "_seat").join(
        capacity, [*GROUP_KEYS, office_col], "left"
    )
    within_quota = F.expr("_seat <= coalesce(_seats, 0)")
    retained = numbered.filter(within_quota).select(
        *contracts.columns, F.col(office_col).alias("office_code")
    )
    remaining_quota = subtract_used_quota(
        free, count_contracts_by_cell(retained, "office_code")
    )
    overflow = numbered.filter(~within_quota).select(*contracts.columns)
    return retained.unionByName(
        fill_in_order(overflow, remaining_quota, [F.desc("free_quota")], order)
    )


def check_block_capacity(contracts: DataFrame, free: DataFrame) -> DataFrame:
    """Count each cell's current contracts (``block_size``) and check that they fit its free quota.

    Each block affects only its own cell, so evaluation order does not matter.
    """
    blocks = count_contracts_by_cell(contracts, "operating_code").withColumnRenamed(
        "contracts", "block_size"
    )
    with_quota = blocks.join(free.select(*CELL_KEYS, "free_quota"), list(CELL_KEYS))
    return broadcast_if_small(
        with_quota.withColumn("admitted", F.expr("block_size <= free_quota"))
    )


def join_blocks(
    contracts: DataFrame, blocks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join contracts to :func:`check_block_capacity` results on group and operating office."""
    keyed_blocks = blocks.withColumn("operating_code", F.col("office_code"))
    return contracts.join(keyed_blocks, [*GROUP_KEYS, "operating_code"], how)
