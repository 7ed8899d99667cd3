"""Convert target percentages to integer quotas using the largest remainder method.

A cell's share of its group is the exact fraction ``share_units / group_units``. Every window in
this module spans the offices of one group; contracts are pre-aggregated to one count per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.functions.exact import (
    HUNDRED_PERCENT_MILLIONTHS,
    floor_divide,
    to_millionths,
)
from allotra.keys import CELL_KEYS, GROUP_KEYS, MARKET_KEYS
from allotra.operators.eligibility import expand_tracker_flags

# Multiplier that converts ``quota_pct`` to a percentage, for each supported input scale.
_TO_PERCENT = {"auto": "if(quota_pct > 1, 1, 100)", "percent": "1", "fraction": "100"}


def group_totals(contracts: DataFrame) -> DataFrame:
    """Count the contracts in each group as ``total_contracts``."""
    return contracts.groupBy(*GROUP_KEYS).agg(F.count("*").alias("total_contracts"))


def target_shares(eligibility: DataFrame, pct_scale: str = "auto") -> DataFrame:
    """Return the active cells with their configured shares.

    By default, a value above 1 is read as a percentage and any other as a fraction. Shares are not
    rescaled, but a group whose shares sum to 0 or less is split equally.
    """
    group_window = Window.partitionBy(*GROUP_KEYS)
    raw_units = to_millionths("quota_pct") * F.expr(_TO_PERCENT[pct_scale])
    equal_split = F.sum(raw_units).over(group_window) <= 0
    return (
        eligibility.filter("is_active")
        .withColumns(
            {
                "equal_split": equal_split,
                "share_units": F.when(equal_split, 1).otherwise(raw_units),
                "group_units": F.when(
                    equal_split, F.count("*").over(group_window)
                ).otherwise(HUNDRED_PERCENT_MILLIONTHS),
            }
        )
        .withColumn("target_share", F.expr("double(share_units) / double(group_units)"))
    )


def rescale_shares(offices: DataFrame, shares: DataFrame) -> DataFrame:
    """Normalize the cleaned shares of active offices to sum to 100 per group; add ``merit_rank``.

    A group whose percentages are all null is split equally; one whose percentages sum to 0 or less
    is not rescaled. Merit is ranked by score, then by percentage.
    """
    group_window = Window.partitionBy(*GROUP_KEYS)
    raw_units = to_millionths("pct")
    raw_total = F.sum(raw_units).over(group_window)
    all_null = F.count("pct").over(group_window) == 0
    merit_window = group_window.orderBy(
        F.desc("score"), F.desc("share_units"), "office_name", "office_code"
    )
    return (
        shares.join(
            offices.filter("is_active"), [*MARKET_KEYS, "office_code"], "left_semi"
        )
        .withColumns(
            {
                "share_units": F.when(all_null, 1).otherwise(raw_units),
                "group_units": F.when(all_null, F.count("*").over(group_window))
                .when(raw_total > 0, raw_total)
                .otherwise(HUNDRED_PERCENT_MILLIONTHS),
            }
        )
        .withColumns(
            {
                "pct": F.expr("double(100 * share_units) / double(group_units)"),
                "merit_rank": F.row_number().over(merit_window),
            }
        )
    )


def cell_quotas(
    eligibility: DataFrame,
    totals: DataFrame,
    quota_min: int = 0,
    within_share: bool = False,
    pct_scale: str = "auto",
) -> DataFrame:
    """Compute ``quota_total`` for every active cell from the group ``totals``.

    A group's quotas target its ``group_budget``: all of its contracts or, with ``within_share``,
    only the proportion that its shares add up to. A cell with a positive share gets at least
    ``quota_min``; all other cells get 0.
    """
    shares = target_shares(eligibility, pct_scale)
    cells = shares.join(totals, list(GROUP_KEYS), "left").fillna(0, ["total_contracts"])
    budget = F.col("total_contracts")
    if within_share:
        budget_numerator = (
            F.sum("share_units").over(Window.partitionBy(*GROUP_KEYS)) * budget
        )
        budget = floor_divide(
            budget_numerator * 2 + F.col("group_units"), F.col("group_units") * 2
        )
    apportioned = _largest_remainder(
        cells, budget, [F.desc("share_units"), "office_code"]
    )
    clamped_quota = F.greatest("quota_total", F.lit(quota_min))
    return apportioned.withColumn(
        "quota_total", F.when(F.col("share_units") > 0, clamped_quota).otherwise(0)
    )


def quotas_by_score(rescaled_shares: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute quotas from rescaled shares for groups with contracts, breaking ties by merit."""
    cells = rescaled_shares.join(totals, list(GROUP_KEYS))
    apportioned = _largest_remainder(cells, F.col("total_contracts"), ["merit_rank"])
    return apportioned.withColumn("quota_total", F.expr("greatest(quota_total, 0)"))


def equal_quotas(offices: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute equal quotas per group from an office list alone, for every tracker flag in use."""
    cells = (
        expand_tracker_flags(offices)
        .join(totals, "tracker_flag", "left_semi")
        .withColumn("quota_pct", F.lit(0.0))
    )
    return cell_quotas(cells, totals).withColumnRenamed("group_units", "offices")


def initial_free_quota(quotas: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each cell's ``free_quota`` before any placement, along with ``extra_cols``."""
    return quotas.selectExpr(*CELL_KEYS, "quota_total AS free_quota", *extra_cols)


def count_contracts_by_cell(contracts: DataFrame, office_col: str) -> DataFrame:
    """Count ``contracts`` per cell, reading each contract's office from ``office_col``."""
    cell_keys = [*GROUP_KEYS, F.col(office_col).alias("office_code")]
    return contracts.groupBy(*cell_keys).agg(F.count("*").alias("contracts"))


def sum_lots_by_cell(lots: DataFrame, office_col: str = "office_code") -> DataFrame:
    """Sum ``contracts`` per cell, reading each lot's office from ``office_col``."""
    cell_keys = [*GROUP_KEYS, F.col(office_col).alias("office_code")]
    return lots.groupBy(*cell_keys).agg(F.sum("contracts").alias("contracts"))


def subtract_used_quota(free_quota: DataFrame, usage: DataFrame) -> DataFrame:
    """Subtract the per-cell ``contracts`` in ``usage`` from the free quota, clamping at 0."""
    return (
        free_quota.join(usage.select(*CELL_KEYS, "contracts"), list(CELL_KEYS), "left")
        .withColumn(
            "free_quota", F.expr("greatest(free_quota - coalesce(contracts, 0), 0)")
        )
        .drop("contracts")
    )


def _largest_remainder(
    cells: DataFrame, budget: Column, tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Round each cell's exact quota down, then adjust towards the budget by at most one per cell.

    A shortfall goes to the largest remainders; an excess is taken from the smallest.
    """
    quota_numerator = F.expr("share_units * total_contracts")
    group_window = Window.partitionBy(*GROUP_KEYS)
    return (
        cells.withColumns(
            {
                "group_budget": budget,
                "_floor": floor_divide(quota_numerator, F.col("group_units")),
                "_remainder": F.pmod(quota_numerator, "group_units"),
            }
        )
        .withColumns(
            {
                "_gap": F.col("group_budget") - F.sum("_floor").over(group_window),
                "_cells": F.count("*").over(group_window),
                "_place": F.row_number().over(
                    group_window.orderBy(F.desc("_remainder"), *tie_breakers)
                ),
            }
        )
        .withColumn(
            "quota_total",
            F.expr("_floor + int(_place <= _gap) - int(_place > _cells + _gap)"),
        )
        .drop("_floor", "_remainder", "_gap", "_cells", "_place")
    )
