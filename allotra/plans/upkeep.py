"""Incremental assignments between full runs, which leave most existing assignments unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.admission import AdmissionResult, admit_waves
from allotra.operators.eligibility import get_office_names
from allotra.operators.filling import fill_in_order, keep_then_fill
from allotra.operators.lots import (
    join_lots,
    assign_range_blocks,
    aggregate_lots,
    party_holder_key,
    top_office_by_party,
    split_by_holder_match,
)
from allotra.operators.offers import anchor_offers, merit_offers
from allotra.operators.quotas import (
    count_contracts_by_cell,
    cell_quotas,
    subtract_used_quota,
    initial_free_quota,
    group_totals,
)
from allotra.plans.records import ContractBook
from allotra.staging import broadcast_if_small, stage, union_all


def admit_by_merit(
    contracts: DataFrame, quotas: DataFrame, free_quota: DataFrame
) -> AdmissionResult:
    """Run only the merit layer, offering each holder to its covering offices in rank order."""
    return admit_waves(
        merit_offers(assign_range_blocks(aggregate_lots(contracts)), quotas), free_quota
    )


def second_pass(
    pending: DataFrame, quotas: DataFrame, free_quota: DataFrame
) -> DataFrame:
    """Assign a run's pending contracts using its remaining quota, even if this splits parties.

    Offices are filled in descending share order. ``dest_code`` is null once the group is full.
    """
    offices = free_quota.join(quotas.select(*CELL_KEYS, "share_units"), list(CELL_KEYS))
    assignments = fill_in_order(
        pending.select(*CONTRACT_COLUMNS), offices, [F.desc("share_units")]
    )
    return assignments.withColumnRenamed("office_code", "dest_code")


def reassign_orphans(contracts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Reassign by merit the contracts whose current office is no longer eligible for their group.

    Other contracts keep their office and count against their cell's quota. ``dest_code`` and
    ``wave`` are null for contracts that cannot be reassigned.
    """
    active_cells = quotas.selectExpr(*GROUP_KEYS, "office_code AS origin_code")
    orphans = (
        contracts.filter("origin_code IS NOT NULL")
        .join(active_cells, [*GROUP_KEYS, "origin_code"], "left_anti")
        .select(*CONTRACT_COLUMNS, "origin_code")
    )
    lot_decisions = admit_by_merit(
        orphans, quotas, _remaining_quota(contracts, quotas)
    ).decided
    return join_lots(orphans, lot_decisions).selectExpr(
        *orphans.columns, "_lot.office_code AS dest_code", "_lot.priority AS wave"
    )


def rebalance(contracts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Bring every cell within quota with the fewest reassignments.

    Each contract is labelled ``kept``, ``moved`` or ``pending``. Contracts are ordered by party,
    so a party's contracts in a cell usually get the same outcome.
    """
    assignments = keep_then_fill(
        contracts.select(*CONTRACT_COLUMNS, "origin_code"),
        initial_free_quota(quotas),
        "origin_code",
        [F.asc_nulls_last("party_id"), "contract_id"],
    )
    outcome_expr = """
        CASE WHEN office_code IS NULL THEN 'pending'
             WHEN office_code = origin_code THEN 'kept'
             ELSE 'moved' END
    """
    return assignments.selectExpr(
        "contract_id",
        *GROUP_KEYS,
        "origin_code",
        "office_code AS dest_code",
        f"{outcome_expr} AS outcome",
    )


def place_new_contracts(contracts: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Place unassigned contracts with their party's top office, falling back to merit.

    Quotas are computed from all contracts, and existing assignments count against them.
    """
    quotas = broadcast_if_small(cell_quotas(eligibility, group_totals(contracts)))
    new_contracts = contracts.filter("origin_code IS NULL").select(*CONTRACT_COLUMNS)
    related = split_by_holder_match(
        contracts, new_contracts.select(party_holder_key().alias("holder"))
    ).possible
    anchors = top_office_by_party(related, "origin_code").withColumn(
        "holder", party_holder_key()
    )
    anchor_result = admit_waves(
        anchor_offers(assign_range_blocks(aggregate_lots(new_contracts)), anchors),
        _remaining_quota(contracts, quotas),
    )
    merit_result = admit_waves(
        merit_offers(anchor_result.unplaced, quotas), anchor_result.free
    )
    lot_decisions = [
        anchor_result.admitted.withColumn("final_rule", F.lit(labels.CONCENTRATION)),
        merit_result.admitted.withColumn("final_rule", F.lit(labels.MERIT)),
        merit_result.unplaced,
    ]
    return join_lots(new_contracts, union_all(lot_decisions)).selectExpr(
        *CONTRACT_COLUMNS, "_lot.office_code AS dest_code", "_lot.final_rule"
    )


def assign_increment(book: ContractBook, eligibility: DataFrame) -> DataFrame:
    """Run :func:`place_new_contracts` on the contract book and merge in the new assignments."""
    contracts = stage(book.read().select(*CONTRACT_COLUMNS, "origin_code"), "book")
    placements = stage(place_new_contracts(contracts, eligibility), "increment")
    book.merge_result(
        placements.join(get_office_names(eligibility), "dest_code"), partial=True
    )
    return placements


def _remaining_quota(contracts: DataFrame, quotas: DataFrame) -> DataFrame:
    return subtract_used_quota(
        initial_free_quota(quotas), count_contracts_by_cell(contracts, "origin_code")
    )
