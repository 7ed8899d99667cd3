"""Run each placement rule in isolation, to inspect or tune one layer without a full run.

Queries that take an ``output`` folder use it to write the state a downstream layer would need, such
as each cell's remaining ``free_quota``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.keys import (
    CELL_KEYS,
    CONTRACT_COLUMNS,
    TRACKED,
    UNTRACKED,
    CONTRACT_COLUMNS_WITH_OPERATOR,
    CONTRACT_COLUMNS_WITH_ORIGIN,
)
from allotra.operators import admission, filling, greedy, offers
from allotra.operators.lots import join_lots, top_office_by_owner
from allotra.operators.quotas import initial_free_quota
from allotra.plans import stepwise_run
from allotra.plans.upkeep import admit_by_merit
from allotra.queries.inputs import Inputs, output_folder
from allotra.sources.publishing import publish
from allotra.staging import stage


def admit_batch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Admit or refuse each party's best offer in a single batch against the full quotas."""
    inputs = Inputs(spark, folder)
    contracts, quotas = inputs.with_quotas(*CONTRACT_COLUMNS)
    best_offers = offers.best_offers(
        offers.build_ranked_lots(contracts, inputs.legacy(), quotas)
    )
    result = admission.admit_batch(
        offers.expand_offers_to_contracts(contracts, best_offers),
        initial_free_quota(quotas),
    )
    publish({"free_quota": result.free}, output_folder(spark, output))
    return result.offers


def concentration_waves(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the contracts placed by concentration, trying each party's offices in waves."""
    inputs = Inputs(spark, folder)
    contracts, quotas = inputs.with_quotas(*CONTRACT_COLUMNS)
    lot_offers = offers.ranked_offers(
        offers.build_ranked_lots(contracts, inputs.legacy(), quotas)
    )
    lot_decisions, refused, free_quota = admission.admit_waves(
        lot_offers, initial_free_quota(quotas), per_flag=True
    )
    refused = join_lots(contracts, refused, all_lots=lot_decisions).select(
        *CONTRACT_COLUMNS, "_lot.office_code", "_lot.priority"
    )
    publish(
        {"refused": refused, "free_quota": free_quota}, output_folder(spark, output)
    )
    labelled_lots = lot_decisions.withColumn(
        "sub_rule", offers.concentration_sub_rule()
    )
    return _placed(
        contracts,
        labelled_lots,
        "_lot.priority",
        "_lot.sub_rule",
        all_lots=lot_decisions,
    )


def anchor_untracked(spark: SparkSession, folder: str) -> DataFrame:
    """Offer untracked contracts to the office where their party's tracked ones are concentrated."""
    inputs = Inputs(spark, folder)
    contracts, quotas = inputs.with_quotas(*CONTRACT_COLUMNS)
    lots = stage(offers.build_ranked_lots(contracts, inputs.legacy(), quotas), "lots")
    tracked_lots, untracked_lots = (
        lots.filter(f"tracker_flag = {flag}") for flag in (TRACKED, UNTRACKED)
    )
    tracked_result = admission.admit_waves(
        offers.ranked_offers(tracked_lots), initial_free_quota(quotas)
    )
    lot_offers = offers.anchor_offers(
        untracked_lots, top_office_by_owner(tracked_result.admitted, "holder")
    )
    anchored_lots = lot_offers.filter("size(offers) > 0").selectExpr(
        "* EXCEPT (covering)", "map_values(offers)[0] AS anchor_code"
    )
    return _with_anchor_outcome(
        contracts,
        admission.admit_waves(anchored_lots, tracked_result.free).decided,
        lots,
    )


def loyalty_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Offer each contract to its current office, if still eligible, in a single batch."""
    contracts, quotas = Inputs(spark, folder).with_quotas(*CONTRACT_COLUMNS_WITH_ORIGIN)
    contract_offers = contracts.withColumnRenamed("origin_code", "office_code").join(
        quotas, list(CELL_KEYS), "left_semi"
    )
    return admission.admit_batch(contract_offers, initial_free_quota(quotas)).offers


def merit_waves(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the contracts placed by offering each party to its covering offices in rank order."""
    contracts, quotas = Inputs(spark, folder).with_quotas(*CONTRACT_COLUMNS)
    result = admit_by_merit(contracts, quotas, initial_free_quota(quotas))
    outcomes = join_lots(contracts, result.decided).selectExpr(
        *CONTRACT_COLUMNS, "_lot.office_code AS dest_code", "_lot.priority AS wave"
    )
    outcomes = stage(outcomes, "merit")
    unplaced = outcomes.filter("dest_code IS NULL").select(*CONTRACT_COLUMNS)
    publish(
        {"unplaced": unplaced, "free_quota": result.free}, output_folder(spark, output)
    )
    return outcomes.filter("dest_code IS NOT NULL")


def greedy_concentration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign each party, in ID order, to its first office with capacity; return placed contracts."""
    inputs = Inputs(spark, folder).for_stepwise_run(*CONTRACT_COLUMNS)
    free_quota = initial_free_quota(inputs.quotas, "merit_rank")
    result = greedy.greedy_concentration(
        inputs.lots, inputs.legacy, inputs.standing, free_quota
    )
    publish({"free_quota": result.free}, output_folder(spark, output))
    rule_columns = ("_lot.sub_rule", "_lot.source_rule")
    return _placed(inputs.contracts, result.lots, *rule_columns, all_lots=inputs.lots)


def loyalty_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each office has the quota to retain its whole block of contracts in a group."""
    contracts, quotas = Inputs(spark, folder).with_score_quotas(
        *CONTRACT_COLUMNS_WITH_OPERATOR
    )
    blocks = filling.check_block_capacity(contracts, initial_free_quota(quotas))
    return filling.join_blocks(contracts, blocks).select(
        *CONTRACT_COLUMNS, "office_code", "block_size", "free_quota", "admitted"
    )


def merit_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each group's offices sequentially by merit rank, taking contracts in ID order."""
    contracts, quotas = Inputs(spark, folder).with_score_quotas(*CONTRACT_COLUMNS)
    assignments = filling.fill_in_order(
        contracts, initial_free_quota(quotas, "merit_rank"), ["merit_rank"]
    )
    return assignments.join(quotas, list(CELL_KEYS)).select(
        *CONTRACT_COLUMNS, F.col("office_code").alias("dest_code"), "merit_rank"
    )


def greedy_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily offer each party's untracked contracts to the office with most of its tracked ones."""
    inputs = Inputs(spark, folder).for_stepwise_run(*CONTRACT_COLUMNS_WITH_OPERATOR)
    result = stepwise_run.anchor_untracked(inputs, stepwise_run.place_tracked(inputs))
    return _with_anchor_outcome(inputs.contracts, result.lots, inputs.lots)


def _with_anchor_outcome(
    contracts: DataFrame, lots: DataFrame, all_lots: DataFrame
) -> DataFrame:
    return join_lots(contracts, lots, all_lots=all_lots).selectExpr(
        *CONTRACT_COLUMNS,
        "_lot.anchor_code AS office_code",
        "_lot.office_code IS NOT NULL AS admitted",
    )


def _placed(
    contracts: DataFrame, lots: DataFrame, *details: str, all_lots: DataFrame
) -> DataFrame:
    placed = join_lots(
        contracts, lots.filter("office_code IS NOT NULL"), all_lots=all_lots
    )
    return placed.selectExpr(
        *CONTRACT_COLUMNS, "_lot.office_code AS dest_code", *details
    )
