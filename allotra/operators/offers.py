"""Offer generation for each layer: the ranked candidate offices for a lot.

Each layer adds the column ``offers``, a map from priority to office code; the lowest priority value
is tried first. Quotas are not applied until admission.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.coverage import with_covering
from allotra.operators.lots import (
    IS_PARTY_SQL,
    join_lots,
    holder_block_id,
    aggregate_lots,
    with_legacy_code,
)
from allotra.staging import stage, num_partitions_for

LEGACY_PRIORITY = 0
FALLBACK_PRIORITY = 999


def build_ranked_lots(
    contracts: DataFrame, legacy: DataFrame, eligibility: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate contracts into lots with a block id and the holder columns concentration needs."""
    row_count = contracts.count()
    num_partitions = num_partitions_for(contracts.sparkSession, row_count)
    lots = with_covering(
        aggregate_lots(contracts, *extra_keys).repartition(num_partitions, "holder"),
        eligibility,
    )
    return with_legacy_code(lots, legacy).withColumn(
        "block", holder_block_id(contracts, row_count)
    )


def ranked_offers(lots: DataFrame) -> DataFrame:
    """Add concentration offers for every office that covers the party, legacy office first.

    A single-contract party is included only if it has a legacy office. If no office covers a party,
    each of its lots falls back to the office with the highest percentage in the lot's group, or to
    null if the group has none. ``lots`` must come from :func:`build_ranked_lots`.
    """
    priority_sql = f"if(office <=> legacy_code, {LEGACY_PRIORITY}, place + 1)"
    offers_sql = f"""
        CASE
            WHEN NOT {IS_PARTY_SQL} THEN map()
            WHEN size(covering) = 0 THEN map({FALLBACK_PRIORITY}, favourite)
            WHEN party_contracts = 1 AND legacy_code IS NULL THEN map()
            ELSE {_ranked_offers_expr(priority_sql)}
        END
    """
    return lots.withColumn("offers", F.expr(offers_sql)).drop("covering", "favourite")


def best_offers(lots: DataFrame) -> DataFrame:
    """Add a single concentration offer: a covering legacy office, else the best covering office.

    A single-contract party is only ever offered to its legacy office.
    """
    choice_sql = """
        CASE
            WHEN array_contains(covering, legacy_code) THEN legacy_code
            WHEN party_contracts > 1 THEN get(covering, 0)
        END
    """
    return _choice_to_offers(lots.withColumn("choice", F.expr(choice_sql))).drop(
        "covering", "favourite"
    )


def concentration_sub_rule() -> Column:
    """Derive a concentration offer's ``sub_rule`` from its ``priority`` and ``office_code``."""
    return F.expr(f"""
        CASE
            WHEN priority = {FALLBACK_PRIORITY} THEN '{labels.GROUP_FALLBACK}'
            WHEN NOT office_code <=> legacy_code THEN '{labels.CONCENTRATION}'
            WHEN party_contracts > 1 THEN '{labels.WITH_LEGACY}'
            ELSE '{labels.SINGLE_WITH_LEGACY}'
        END
        """)


def expand_offers_to_contracts(contracts: DataFrame, lots: DataFrame) -> DataFrame:
    """Explode the lots' concentration offers into one row per contract and office."""
    return (
        join_lots(contracts, stage(lots, "offers"))
        .filter("size(_lot.offers) > 0")
        .selectExpr(
            *CONTRACT_COLUMNS,
            "explode(_lot.offers) AS (priority, office_code)",
            "_lot.legacy_code",
            "_lot.party_contracts",
        )
        .select(
            *CONTRACT_COLUMNS,
            "office_code",
            "priority",
            concentration_sub_rule().alias("sub_rule"),
        )
    )


def anchor_offers(lots: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add an anchoring offer for the holder's ``office_code`` in ``anchors``, even if inactive."""
    anchored = lots.join(
        anchors.selectExpr("holder", "office_code AS choice"), "holder", "left"
    )
    return _choice_to_offers(anchored)


def loyalty_offers(lots: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Add a loyalty offer for the lot's ``origin_code`` if it is still active in the lot's group."""
    active = eligibility.filter("is_active").selectExpr(
        *GROUP_KEYS, "office_code AS origin_code", "office_code AS choice"
    )
    return _choice_to_offers(lots.join(active, [*GROUP_KEYS, "origin_code"], "left"))


def merit_offers(lots: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Add merit offers for the holder's covering offices, best first, based only on ``lots``."""
    ranked = with_covering(lots, eligibility).withColumn(
        "offers", F.expr(_ranked_offers_expr("place + 1"))
    )
    return ranked.drop("covering", "favourite", "party_contracts")


def _ranked_offers_expr(priority_sql: str) -> str:
    """Build SQL for a map of the covering offices, keyed by ``priority_sql``.

    The priority expression may reference ``office`` and its zero-based index ``place``.
    """
    return f"map_from_arrays(transform(covering, (office, place) -> {priority_sql}), covering)"


def _choice_to_offers(lots: DataFrame) -> DataFrame:
    offers = F.expr("if(choice IS NULL, map(), map(1, choice))")
    return lots.withColumn("offers", offers).drop("choice")
