"""Find and rank the offices that can take all of a party's contracts.

An office *covers* a party if it is active in every group in which the party has a contract.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra import labels
from allotra.functions.exact import MILLION, to_millionths, rounded_mean
from allotra.functions.names import to_comparable_sql
from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.lots import (
    join_lots,
    party_id_from_holder,
    aggregate_lots,
    party_demand,
)
from allotra.staging import stage

# Only offices of the first lot can cover the party. An office's weight becomes null if it is
# missing from any lot's group. Percentages are negated so that an ascending sort puts the highest
# weight first; the offices of a single group are already in that order.
_COVERING_BY_WEIGHT_SQL = """
    if(size(lots) = 1, map_keys(lots[0].minus_percents), sort_array(filter(
        transform(map_keys(lots[0].minus_percents), office -> named_struct(
            'minus_weight', aggregate(
                lots,
                CAST(0 AS DECIMAL(38, 0)),
                (sum, lot) ->
                    sum + CAST(lot.contracts AS DECIMAL(17, 0)) * lot.minus_percents[office]),
            'office_code', office)),
        candidate -> candidate.minus_weight IS NOT NULL)).office_code)
"""


def find_eligible_pairs(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Return one row per contract and active office in its group."""
    cells = eligibility.filter("is_active").select(
        *CELL_KEYS, "office_name", "quota_pct"
    )
    pairs = contracts.select(*CONTRACT_COLUMNS).join(cells, list(GROUP_KEYS))
    return pairs.select(*CONTRACT_COLUMNS, "office_code", "office_name", "quota_pct")


def rank_offices(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """For each party, rank the offices that are active in any of its groups.

    Covering offices rank first, then offices are ordered by descending ``weight``: the office's
    target percentage summed over the party's contracts.
    """
    cells = eligibility.filter("is_active").select(
        *CELL_KEYS, to_millionths("quota_pct").alias("percent")
    )
    rank_window = Window.partitionBy("party_id").orderBy(
        F.desc("covers_all"), F.desc("weight"), "office_code"
    )
    (offices_per_group,) = (
        cells.groupBy(*GROUP_KEYS).count().agg(F.ceil(F.avg("count"))).first()
    )
    return (
        party_demand(contracts, fan_out=offices_per_group or 1)
        .join(cells, list(GROUP_KEYS))
        .groupBy("party_id", "office_code", "party_groups")
        .agg(
            F.count("*").alias("covered_groups"),
            F.expr("count(*) = party_groups").alias("covers_all"),
            F.expr("sum(contracts * percent)").alias("weight"),
        )
        .withColumn("office_rank", F.row_number().over(rank_window))
        .withColumn("weight", F.col("weight").cast("double") / MILLION)
    )


def with_covering(lots: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Add the holder's ``party_contracts`` and ``covering`` offices, and the lot's ``favourite``.

    ``covering`` is an array ordered as in :func:`rank_offices`; ``favourite`` is the office with
    the highest percentage in the lot's group. Ranking uses one sum per group that has offices, so
    row size stays bounded however many groups and origins a holder's lots span. Most holders have
    a single lot and skip ranking because its offices are already sorted.
    """
    entry = F.struct((-to_millionths("quota_pct")).alias("minus"), "office_code")
    percents = (
        eligibility.filter("is_active")
        .groupBy(*GROUP_KEYS)
        .agg(F.sort_array(F.collect_list(entry)).alias("ranked"))
        .selectExpr(
            *GROUP_KEYS,
            "map_from_arrays(ranked.office_code, ranked.minus) AS minus_percents",
        )
    )
    eligible_lot = F.when(
        F.isnotnull("minus_percents"), F.struct("contracts", "minus_percents")
    )
    # Order by every column so that both sides of the join below reuse the same shuffle exchange.
    holder_window = (
        Window.partitionBy("holder")
        .orderBy(
            *(F.expr(to_comparable_sql(name, dtype)) for name, dtype in lots.dtypes)
        )
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_totals = lots.filter("holder IS NOT NULL").withColumn(
        "party_contracts", F.sum("contracts").over(holder_window)
    )
    rankings = (
        with_totals.filter("contracts < party_contracts")
        .groupBy("holder", *GROUP_KEYS)
        .agg(F.sum("contracts").alias("contracts"))
        .join(percents, list(GROUP_KEYS), "left")
        .groupBy("holder")
        .agg(F.count("*").alias("groups"), F.collect_list(eligible_lot).alias("lots"))
        .selectExpr(
            "holder",
            f"if(size(lots) = groups, {_COVERING_BY_WEIGHT_SQL}, array()) AS common",
        )
    )
    offices = percents.selectExpr(*GROUP_KEYS, "map_keys(minus_percents) AS in_group")
    return (
        with_totals.join(rankings.hint("merge"), "holder", "left")
        .join(offices, list(GROUP_KEYS), "left")
        .selectExpr(
            "* EXCEPT (common, in_group)",
            "coalesce(common, in_group, array()) AS covering",
            "in_group[0] AS favourite",
        )
    )


def not_concentrated_reasons(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Return the contracts of parties that no office covers, with a ``reason`` column."""
    with_party = contracts.select(*CONTRACT_COLUMNS).filter("party_id IS NOT NULL")
    lots = with_covering(aggregate_lots(with_party), eligibility).selectExpr(
        "holder", *GROUP_KEYS, "contracts", "size(covering) = 0 AS uncovered"
    )
    uncovered = join_lots(with_party, stage(lots, "lots")).filter("_lot.uncovered")
    return uncovered.select(
        *CONTRACT_COLUMNS, F.lit(labels.NO_COVERING_OFFICE).alias("reason")
    )


def with_office_means(rescaled: DataFrame) -> DataFrame:
    """Return each cell with ``mean_score`` and ``mean_pct``, averaged per office and flag."""
    exact_pct = """
        try_cast(100 * share_units AS DECIMAL(21, 0)) / try_cast(group_units AS DECIMAL(24, 0))
    """
    return (
        rescaled.groupBy("tracker_flag", "office_code")
        .agg(
            rounded_mean("score", "score").alias("mean_score"),
            rounded_mean(exact_pct, "pct").alias("mean_pct"),
            F.collect_list(F.struct("portfolio", "region")).alias("markets"),
        )
        .selectExpr(
            "inline(markets)", "tracker_flag", "office_code", "mean_score", "mean_pct"
        )
    )


def common_offices(lots: DataFrame, office_means: DataFrame) -> DataFrame:
    """Collect ``lots`` per holder and flag, with the offices common to their groups as ``options``.

    Options are sorted by descending mean score, then by descending mean percentage. Lots in groups
    with no cells are excluded.
    """
    sort_key = F.expr("struct(-mean_score, -mean_pct, office_code)")
    offices_by_group = office_means.groupBy(*GROUP_KEYS).agg(
        F.sort_array(F.collect_list(sort_key))["office_code"].alias("offices")
    )
    return (
        lots.repartition("holder")
        .join(offices_by_group, list(GROUP_KEYS))
        .groupBy("holder", "tracker_flag")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.collect_list(F.struct(*GROUP_KEYS, "contracts")).alias("lots"),
            F.collect_list("offices").alias("lists"),
        )
        .withColumn(
            "options",
            F.expr("reduce(lists, lists[0], (a, b) -> array_intersect(a, b))"),
        )
        .drop("lists")
    )


def rank_offices_by_score(contracts: DataFrame, rescaled: DataFrame) -> DataFrame:
    """For each party and flag, rank the offices present in all its groups by mean score."""
    office_means = with_office_means(rescaled)
    distinct_means = office_means.select(
        "tracker_flag", "office_code", "mean_score", "mean_pct"
    ).distinct()
    return (
        common_offices(
            aggregate_lots(contracts.filter("party_id IS NOT NULL")), office_means
        )
        .selectExpr(
            "holder", "tracker_flag", "posexplode(options) AS (place, office_code)"
        )
        .join(distinct_means, ["tracker_flag", "office_code"])
        .select(
            party_id_from_holder().alias("party_id"),
            "tracker_flag",
            "office_code",
            "mean_score",
            "mean_pct",
            (F.col("place") + 1).alias("office_rank"),
        )
    )
