"""Determine which offices are eligible for each group, and their target percentages.

The source is either a manually maintained eligibility table or a list of valid offices with one
percentage table per flag. Both are normalized to one row per cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.functions.parsing import (
    finite_or_zero,
    parse_active,
    parse_percent,
    trim_to_null,
)
from allotra.keys import CELL_KEYS, MARKET_KEYS, TRACKED, UNTRACKED
from allotra.operators.skew import min_row_per_key
from allotra.sources.layouts import ELIGIBILITY, SHARES, VALID_OFFICES, Layout, conform

_OFFICE_KEYS = [*MARKET_KEYS, "office_code"]


def clean_eligibility(raw: DataFrame) -> DataFrame:
    """Clean the manually maintained table to one typed row per cell, including inactive cells.

    If every row has the same flag value, the table applies to both flags. Deduplication prefers
    active entries, then the higher percentage.
    """
    has_single_flag = conform(raw, ELIGIBILITY).agg(
        F.expr("min(struct(tracker_flag)) = max(struct(tracker_flag))")
    )
    flags = F.when(has_single_flag.scalar(), F.lit([TRACKED, UNTRACKED])).otherwise(
        F.array("tracker_flag")
    )
    entries = (
        _clean_office_rows(raw, ELIGIBILITY)
        .withColumn("flags", flags)
        .select(
            *MARKET_KEYS,
            F.explode("flags").alias("tracker_flag"),
            "office_code",
            "office_name",
            parse_active(F.col("is_active")).alias("is_active"),
            F.round(finite_or_zero(F.col("quota_pct")), 6).alias("quota_pct"),
        )
        .filter(F.col("tracker_flag").isin(TRACKED, UNTRACKED))
    )
    return min_row_per_key(entries, CELL_KEYS, order=["NOT is_active", "-quota_pct"])


def clean_valid_offices(raw: DataFrame) -> DataFrame:
    """Deduplicate the operational office list by market and office, preferring active entries."""
    entries = _clean_office_rows(raw, VALID_OFFICES).select(
        *MARKET_KEYS,
        "office_code",
        "office_name",
        parse_active(F.col("is_active")).alias("is_active"),
    )
    return min_row_per_key(
        entries, [*MARKET_KEYS, "office_code"], order=["NOT is_active"]
    )


def clean_shares(
    tracked: DataFrame, untracked: DataFrame, offices: DataFrame | None = None
) -> DataFrame:
    """Combine both percentage tables into one row per cell, with ``pct`` and ``score``.

    ``pct`` is null if unparseable. Deduplication prefers the higher percentage, then the higher
    score. A table without a portfolio or region column is expanded by joining the cleaned
    ``offices`` on its remaining keys. A null key value is not a wildcard: the row is dropped.
    """

    def parse_shares(raw: DataFrame, flag: int) -> DataFrame:
        df = _clean_office_rows(raw, SHARES)
        join_keys = [name for name in _OFFICE_KEYS if name in df.columns]
        if join_keys != _OFFICE_KEYS:
            if offices is None:
                raise ValueError(
                    "percents without a portfolio or region need the list of offices"
                )
            df = df.join(offices.select(*_OFFICE_KEYS), join_keys)
        return df.select(
            *MARKET_KEYS,
            F.lit(flag).alias("tracker_flag"),
            "office_code",
            F.coalesce("office_name", "office_code").alias("office_name"),
            parse_percent(F.col("pct_text")).alias("pct"),
            finite_or_zero(F.col("score")).alias("score"),
        )

    shares = parse_shares(tracked, TRACKED).unionByName(
        parse_shares(untracked, UNTRACKED)
    )
    return min_row_per_key(shares, CELL_KEYS, order=["-pct", "-score"])


def expand_tracker_flags(offices: DataFrame) -> DataFrame:
    """Explode each office row into a tracked and an untracked cell."""
    return offices.withColumn("tracker_flag", F.explode(F.lit([TRACKED, UNTRACKED])))


def build_eligibility(offices: DataFrame, shares: DataFrame) -> DataFrame:
    """Build the eligibility table from the cleaned office list and shares.

    The office list defines which cells exist. Missing or unparseable percentages and scores
    default to 0.
    """
    return (
        expand_tracker_flags(offices)
        .join(shares.drop("office_name"), list(CELL_KEYS), "left")
        .selectExpr(
            *CELL_KEYS,
            "office_name",
            "is_active",
            "coalesce(pct, 0D) AS quota_pct",
            "coalesce(score, 0D) AS score",
        )
    )


def get_office_names(eligibility: DataFrame) -> DataFrame:
    """Return one ``dest_name`` per ``dest_code``, taking the minimum if an office has several."""
    by_code = eligibility.groupBy(F.col("office_code").alias("dest_code"))
    return by_code.agg(F.min("office_name").alias("dest_name"))


def get_listed_markets(raw: DataFrame) -> DataFrame:
    """Return the market keys of a raw office table, including incomplete and inactive rows."""
    return conform(raw, ELIGIBILITY).select(
        *(trim_to_null(name).alias(name) for name in MARKET_KEYS)
    )


def _clean_office_rows(raw: DataFrame, layout: Layout) -> DataFrame:
    """Trim string columns and drop rows with a null in any key column present in the table."""
    df = conform(raw, layout)
    string_columns = [name for name in df.columns if layout.types.get(name) == "string"]
    keys = [name for name in _OFFICE_KEYS if name in string_columns]
    return df.withColumns({name: trim_to_null(name) for name in string_columns}).dropna(
        subset=keys
    )
