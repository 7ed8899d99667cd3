"""Pre-run checks for gaps in the office tables and data quality issues in current contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.quotas import count_contracts_by_cell, cell_quotas, group_totals
from allotra.operators.skew import join_salted
from allotra.staging import run_concurrently, broadcast_if_small, stage, union_all

TAX_NUMBER_DIGITS = 11


def check_group_readiness(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Check whether each group has enough quota for its contracts and report any ``shortfall``."""
    totals = broadcast_if_small(group_totals(contracts))
    group_inputs = [
        totals.withColumnRenamed("total_contracts", "contracts"),
        eligibility.select(*GROUP_KEYS, "is_active"),
        cell_quotas(eligibility, totals).select(
            *GROUP_KEYS, "quota_total", "equal_split", "share_units", "group_units"
        ),
    ]
    status_sql = """
        CASE WHEN count(is_active) = 0 THEN 'unlisted'
             WHEN count_if(is_active) = 0 THEN 'inactive'
             WHEN bool_or(equal_split) THEN 'equal_split'
             WHEN sum(share_units) < max(group_units) THEN 'under'
             WHEN sum(share_units) > max(group_units) THEN 'over'
             ELSE 'ready' END AS status
    """
    return (
        union_all(group_inputs)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.expr("coalesce(sum(contracts), 0) AS contracts"),
            F.expr("count(is_active) AS listed_offices"),
            F.expr("count_if(is_active) AS active_offices"),
            F.expr("coalesce(sum(quota_total), 0) AS quota_sum"),
            F.expr(status_sql),
        )
        .selectExpr(
            "* EXCEPT (status)",
            "greatest(contracts - quota_sum, 0) AS shortfall",
            "status",
        )
    )


def find_assignment_violations(contracts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find contracts whose current office is ineligible or over quota, or whose party is split."""
    assigned = contracts.filter("origin_code IS NOT NULL").select(
        *CONTRACT_COLUMNS, "origin_code"
    )
    cells = (
        count_contracts_by_cell(assigned, "origin_code")
        .join(quotas, list(CELL_KEYS))
        .selectExpr(
            *GROUP_KEYS,
            "office_code AS origin_code",
            "contracts > quota_total AS overfull",
        )
    )
    parties = assigned.groupBy("party_id").agg(
        F.count("*").alias("held"),
        F.expr(
            "party_id IS NOT NULL AND count(DISTINCT origin_code) > 1 AS party_split"
        ),
    )
    cells, parties = run_concurrently(
        contracts.sparkSession,
        lambda: broadcast_if_small(cells),
        lambda: stage(parties, "parties"),
    )
    return (
        join_salted(assigned, parties, parties.select("party_id", "held"))
        .join(cells, [*GROUP_KEYS, "origin_code"], "left")
        .selectExpr(
            *assigned.columns,
            "overfull IS NULL AS office_ineligible",
            "overfull IS TRUE AS over_quota",
            "party_split",
        )
        .filter("office_ineligible OR over_quota OR party_split")
    )


def find_party_id_variants(contracts: DataFrame, history: DataFrame) -> DataFrame:
    """Find party IDs that normalize to the same tax number, with usage counts for each variant.

    Punctuation and missing leading zeros split one person into several parties and hide their
    legacy office.
    """
    occurrences = contracts.selectExpr("party_id", "true AS current").union(
        history.selectExpr("party_id", "false AS current")
    )
    digits = F.translate("party_id", ".-", "")
    return (
        occurrences.groupBy("party_id")
        .agg(
            F.count_if("current").alias("contracts"),
            F.count_if(~F.col("current")).alias("history_rows"),
        )
        .filter(digits.rlike(rf"\A[0-9]{{1,{TAX_NUMBER_DIGITS}}}\z"))
        .withColumn("canonical_id", F.lpad(digits, TAX_NUMBER_DIGITS, "0"))
        .withColumn("spellings", F.count("*").over(Window.partitionBy("canonical_id")))
        .filter("spellings > 1")
        .select("party_id", "canonical_id", "spellings", "contracts", "history_rows")
    )
