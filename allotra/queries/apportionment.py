"""Queries that convert target percentages into quotas."""

from pyspark.sql import DataFrame, SparkSession

from allotra.keys import CELL_KEYS, GROUP_KEYS
from allotra.operators import quotas
from allotra.queries.cleaning import clean_eligibility
from allotra.queries.inputs import Inputs
from allotra.staging import broadcast_if_small


def cell_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each active office's integer quota per group using the largest remainder method."""
    quotas_df = quotas.cell_quotas(
        clean_eligibility(spark, folder), _load_group_totals(spark, folder)
    )
    return quotas_df.select(
        *CELL_KEYS, "total_contracts", "target_share", "quota_total"
    )


def quotas_within_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quotas limited to the target shares: a sole office at 50% gets 1 of 2 contracts."""
    eligibility = clean_eligibility(spark, folder)
    quotas_df = quotas.cell_quotas(
        eligibility, _load_group_totals(spark, folder), within_share=True
    )
    return quotas_df.select(
        *CELL_KEYS, "total_contracts", "target_share", "group_budget", "quota_total"
    )


def flagless_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal quotas from the office list alone, which has no flags or percentages."""
    totals = broadcast_if_small(_load_group_totals(spark, folder))
    quotas_df = quotas.equal_quotas(Inputs(spark, folder).offices(), totals)
    return quotas_df.select(*CELL_KEYS, "total_contracts", "offices", "quota_total")


def rescale_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each group's percentages to sum to 100 and rank its offices by merit."""
    return _load_rescaled_shares(spark, folder).select(
        *CELL_KEYS, "office_name", "pct", "score", "merit_rank"
    )


def quotas_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quotas from the rescaled percentages, breaking ties by merit."""
    quotas_df = quotas.quotas_by_score(
        _load_rescaled_shares(spark, folder), _load_group_totals(spark, folder)
    )
    return quotas_df.select(
        *CELL_KEYS, "pct", "score", "total_contracts", "quota_total"
    )


def _load_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quotas.group_totals(Inputs(spark, folder).contracts(*GROUP_KEYS))


def _load_rescaled_shares(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return quotas.rescale_shares(inputs.offices(), inputs.shares())
