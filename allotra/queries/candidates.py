"""Candidate office queries: coverage, rankings and concentration offers. Quotas are not applied."""

from pyspark.sql import DataFrame, SparkSession

from allotra.keys import CONTRACT_COLUMNS
from allotra.operators import coverage, lots, offers
from allotra.queries.inputs import Inputs


def eligible_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible offices for each contract."""
    inputs = Inputs(spark, folder)
    return coverage.find_eligible_pairs(
        inputs.contracts(*CONTRACT_COLUMNS), inputs.eligibility
    )


def party_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quota each party needs per group to place all its contracts with one office."""
    return lots.party_demand(Inputs(spark, folder).contracts(*CONTRACT_COLUMNS))


def rank_offices(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each party's offices by whether they cover all its groups and by target weight."""
    inputs = Inputs(spark, folder)
    return coverage.rank_offices(
        inputs.contracts(*CONTRACT_COLUMNS), inputs.eligibility
    )


def rank_offices_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """For each party and flag, rank the offices covering all its groups by mean merit score."""
    inputs = Inputs(spark, folder)
    return coverage.rank_offices_by_score(
        inputs.contracts(*CONTRACT_COLUMNS), inputs.rescaled
    )


def not_concentrated_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts of parties that no single eligible office fully covers."""
    return coverage.not_concentrated_reasons(
        *Inputs(spark, folder).with_eligibility(*CONTRACT_COLUMNS)
    )


def concentration_best(spark: SparkSession, folder: str) -> DataFrame:
    """Select each party's legacy office if it covers the party, else its top covering office."""
    inputs = Inputs(spark, folder)
    contracts, eligibility = inputs.with_eligibility(*CONTRACT_COLUMNS)
    ranked_lots = offers.build_ranked_lots(contracts, inputs.legacy(), eligibility)
    return offers.expand_offers_to_contracts(
        contracts, offers.best_offers(ranked_lots)
    ).drop("priority")


def concentration_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return each party's covering offices by priority, or a per-group fallback if it has none."""
    inputs = Inputs(spark, folder)
    contracts, eligibility = inputs.with_eligibility(*CONTRACT_COLUMNS)
    ranked_lots = offers.build_ranked_lots(contracts, inputs.legacy(), eligibility)
    return offers.expand_offers_to_contracts(
        contracts, offers.ranked_offers(ranked_lots)
    )
