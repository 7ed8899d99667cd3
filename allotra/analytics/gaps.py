"""Coverage gap analysis: eligibility additions that would avoid the most party splits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra.keys import CELL_KEYS, GROUP_KEYS, MARKET_KEYS
from allotra.operators.lots import party_demand
from allotra.operators.skew import number_rows
from allotra.staging import stage


def find_coverage_gaps(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Find missing cells that would each let an office cover parties that no office covers yet.

    Each row has the number of affected ``parties``, their total ``contracts``, a ``gap_rank`` by
    those two counts, and whether the cell is ``listed`` as inactive in the cleaned eligibility.
    """
    demand = stage(party_demand(contracts).filter("party_groups > 1"), "demand")
    active_cells = eligibility.filter("is_active").select(*CELL_KEYS)
    missing_one_group = (
        demand.join(active_cells, list(GROUP_KEYS))
        .groupBy("party_id", "office_code")
        .agg(F.expr("max(party_groups) - count(*) AS lacking"))
        .withColumn(
            "least_lacking", F.min("lacking").over(Window.partitionBy("party_id"))
        )
        .filter("lacking = 1 AND least_lacking = 1")
    )
    gaps = (
        demand.dropna(subset=list(MARKET_KEYS))
        .join(missing_one_group, "party_id")
        .join(eligibility.select(*CELL_KEYS, "is_active"), list(CELL_KEYS), "left")
        .filter("is_active IS NOT TRUE")
        .groupBy(*CELL_KEYS, F.isnotnull("is_active").alias("listed"))
        .agg(F.count("*").alias("parties"), F.sum("party_contracts").alias("contracts"))
    )
    return number_rows(
        gaps, [], [F.desc("parties"), F.desc("contracts"), *CELL_KEYS], "gap_rank"
    )
