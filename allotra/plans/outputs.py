"""The seven output tables of a run and shared helpers for building them."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.functions.exact import rounded_percent
from allotra.functions.names import rename_reserved_columns
from allotra.keys import CELL_KEYS, MARKET_KEYS


class RunOutputs(NamedTuple):
    """The seven output tables of an allocation."""

    result: DataFrame
    """Placed contracts with their assigned office and the rule that placed them."""
    audit: DataFrame
    """Every contract with its outcome."""
    summary: DataFrame
    """Target versus actual share per cell."""
    pending: DataFrame
    """Contracts that were not placed."""
    unmapped_groups: DataFrame
    """Markets that have contracts but are missing from the office tables."""
    dispersed: DataFrame
    """Placed contracts of parties split across multiple offices."""
    export: DataFrame
    """Placed contracts whose office changed."""


def append_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Append columns, renaming any conflicting input column to ``orig_<name>``."""
    return rename_conflicting_columns(df, columns).withColumns(columns)


def rename_conflicting_columns(
    df: DataFrame, reserved_names: Iterable[str]
) -> DataFrame:
    """Add an ``orig_`` prefix to columns that conflict with ``reserved_names``."""
    return df.toDF(*rename_reserved_columns(df.columns, reserved_names))


def extract_struct_fields(
    struct_col: str, field_names: Sequence[str]
) -> dict[str, Column]:
    """Return the given fields of a struct column, keyed by field name."""
    return {name: F.col(f"{struct_col}.{name}") for name in field_names}


def stamps(processed_at: datetime, algorithm_version: str) -> dict[str, Column]:
    """Return run metadata columns as literals, so they are identical across tables and retries."""
    return {
        "processed_at": F.lit(processed_at),
        "algorithm_version": F.lit(algorithm_version),
    }


def with_holder_totals(placed_counts: DataFrame) -> DataFrame:
    """Add the sum of placed ``contracts`` per holder, both overall and per office."""
    holder_window = Window.partitionBy("holder")
    # Partition by office first so the output row order compresses well in the next shuffle.
    office_holder_window = Window.partitionBy("office_code", "holder")
    return placed_counts.withColumn(
        "party_total",
        F.expr("sum(if(office_code IS NULL, 0, contracts))").over(holder_window),
    ).withColumn("party_in_office", F.sum("contracts").over(office_holder_window))


def share_summary(quotas: DataFrame, free_quota: DataFrame) -> DataFrame:
    """Add each cell's ``allocated`` count and target vs. actual share in percentage points."""
    total_contracts = F.expr("CAST(greatest(total_contracts, 1) AS DECIMAL(20, 0))")
    allocated = F.col("allocated")
    share_units = F.col("share_units")
    group_units = F.col("group_units")
    return (
        free_quota.select(*CELL_KEYS, "free_quota")
        .join(quotas, list(CELL_KEYS))
        .withColumn("allocated", F.expr("quota_total - free_quota"))
        .withColumns(
            {
                "dest_code": F.col("office_code"),
                "target_pp": rounded_percent(share_units, group_units),
                "real_pp": rounded_percent(allocated, total_contracts),
                "deviation_pp": rounded_percent(
                    allocated * group_units - share_units * total_contracts,
                    total_contracts * group_units,
                ),
            }
        )
    )


def unmapped_groups(contracts: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the contract count for each market that is missing from ``markets``."""
    market_counts_df = contracts.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("contracts")
    )
    return market_counts_df.join(markets, list(MARKET_KEYS), "left_anti")
