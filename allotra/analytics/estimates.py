"""Approximate aggregations that shuffle mergeable sketches instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.functions.clock import to_utc_date
from allotra.keys import GROUP_KEYS
from allotra.staging import union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# A frequent-items sketch of this size has a count error below 0.1% of the group size.
_MAX_TRACKED_PARTIES = 4_096
_COUNT_ERROR = 0.001

# Minimum share of a group's contracts for a party to be considered large.
LARGE_PARTY_MIN_SHARE = 0.01


def estimate_parties_per_office(history: DataFrame) -> DataFrame:
    """Count history rows and estimate distinct parties per office and year, with all subtotals."""
    sketches = (
        history.dropna(subset=["party_id", "legacy_code", "registered_at"])
        .groupBy(
            "legacy_code", F.year(to_utc_date("registered_at")).alias("history_year")
        )
        .agg(
            F.count("*").alias("history_rows"),
            F.hll_sketch_agg("party_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    subtotals = sketches.cube("legacy_code", "history_year").agg(
        F.sum("history_rows").alias("history_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("parties"),
    )
    # cube() returns no grand total for empty input, so add a row of zeros.
    zero_total = history.sparkSession.range(1).selectExpr(
        "0L AS history_rows", "0L AS parties"
    )
    return (
        union_all([subtotals, zero_total])
        .groupBy("legacy_code", "history_year")
        .agg(
            F.sum("history_rows").alias("history_rows"),
            F.sum("parties").alias("parties"),
        )
    )


def estimate_balance_quantiles(contracts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 balance per current office and tracker flag."""
    percentiles = (50, 90, 99)
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        contracts.filter("balance_cents IS NOT NULL")
        .groupBy("origin_code", "tracker_flag")
        .agg(
            F.count("*").alias("contracts"),
            F.percentile_approx("balance_cents", fractions, _QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
        .withColumns(
            {f"p{p}_cents": F.col("cents")[i] for i, p in enumerate(percentiles)}
        )
        .drop("cents")
    )


def find_large_parties(contracts: DataFrame) -> DataFrame:
    """Find multi-contract parties that hold at least ``LARGE_PARTY_MIN_SHARE`` of a group.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    threshold = LARGE_PARTY_MIN_SHARE - _COUNT_ERROR
    # At most 1 / threshold parties can reach the threshold, so a top-k of that size has them all.
    top_k_sql = (
        f"approx_top_k(party_id, {int(1 / threshold) + 20}, {_MAX_TRACKED_PARTIES})"
    )
    return (
        contracts.groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("total_contracts"),
            F.expr(f"{top_k_sql} FILTER (WHERE party_id IS NOT NULL)").alias(
                "frequent"
            ),
        )
        .selectExpr(
            *GROUP_KEYS, "total_contracts", "inline(frequent) AS (party_id, contracts)"
        )
        .filter(f"contracts > 1 AND contracts >= {threshold} * total_contracts")
        .select(*GROUP_KEYS, "party_id", "total_contracts", "contracts")
    )
