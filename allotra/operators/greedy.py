"""Greedy per-party concentration and anchoring. Refused parties use no quota and block no others."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import GROUP_KEYS
from allotra.operators.coverage import common_offices
from allotra.operators.lots import party_holder_key, with_legacy_code
from allotra.operators.quotas import sum_lots_by_cell, subtract_used_quota
from allotra.operators.turns import place_sequentially
from allotra.staging import broadcast_if_small


class GreedyResult(NamedTuple):
    """Result of a greedy assignment stage."""

    lots: DataFrame
    """Evaluated lots with their ``office_code`` (null if refused) and rule labels."""
    free: DataFrame
    """Remaining ``free_quota`` per cell."""


def greedy_concentration(
    lots: DataFrame, legacy: DataFrame, office_means: DataFrame, free: DataFrame
) -> GreedyResult:
    """Assign each party with multiple contracts under a flag to the first office that fits them all.

    Candidates are the offices common to its groups, with the legacy office first. If none has
    capacity, each group's contracts go together to that group's highest-ranked office that does.
    """
    legacy_first = """
        if(array_contains(options, legacy_code),
           array_prepend(array_remove(options, legacy_code), legacy_code),
           options)
    """
    # Most parties have one contract and are skipped, so filter them out before collecting arrays.
    with_totals = lots.withColumn(
        "held", F.sum("contracts").over(Window.partitionBy("holder"))
    )
    multi_contract = common_offices(
        with_totals.filter("held > 1").drop("held"), office_means
    ).filter("contracts > 1")
    parties = with_legacy_code(multi_contract, legacy).selectExpr(
        "tracker_flag AS queue",
        "holder",
        "legacy_code",
        "lots",
        f"{legacy_first} AS options",
    )
    placements = place_sequentially(
        parties, free, order=["queue", "holder"], fallback=True
    )
    is_whole_party = F.col("whole")
    sub_rule = (
        F.when(~is_whole_party, labels.QUOTA_FALLBACK)
        .when(F.expr("office_code = legacy_code"), labels.WITH_LEGACY)
        .otherwise(labels.COMMON_OFFICE)
    )
    source_rule = F.when(is_whole_party, labels.SOURCE_WHOLE_PARTY).otherwise(
        labels.SOURCE_FALLBACK
    )
    labelled = placements.withColumns(
        {"sub_rule": sub_rule, "source_rule": source_rule}
    )
    return _build_greedy_result(labelled.drop("queue", "legacy_code", "whole"), free)


def greedy_anchor(lots: DataFrame, anchors: DataFrame, free: DataFrame) -> GreedyResult:
    """Assign each party's lots to its ``anchor_code`` office if it has capacity in all their groups.

    ``anchors`` maps parties to an ``office_code``. Lots in groups with no cells are ignored.
    """
    offices = anchors.select(
        party_holder_key().alias("holder"), F.col("office_code").alias("anchor_code")
    )
    parties = (
        lots.join(free, list(GROUP_KEYS), "left_semi")
        .join(offices, "holder")
        .groupBy("holder", "anchor_code")
        .agg(F.collect_list(F.struct(*GROUP_KEYS, "contracts")).alias("lots"))
        .withColumn("options", F.array("anchor_code"))
    )
    labelled = place_sequentially(parties, free).withColumns(
        {"sub_rule": F.lit(labels.ANCHORED), "source_rule": F.lit(labels.SOURCE_ANCHOR)}
    )
    return _build_greedy_result(labelled.drop("whole"), free)


def _build_greedy_result(lots: DataFrame, free: DataFrame) -> GreedyResult:
    return GreedyResult(
        lots, broadcast_if_small(subtract_used_quota(free, sum_lots_by_cell(lots)))
    )
