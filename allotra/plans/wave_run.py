"""The main run: concentration, then loyalty, then merit, each admitted in waves under hard quotas.

The five stages pass lots and free quota downstream. Contracts are read once to aggregate them into
lots and once to join the assignments back.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS, GROUP_KEYS, TRACKED, UNTRACKED
from allotra.operators import offers
from allotra.operators.admission import (
    AdmissionResult,
    admit_waves,
    verdicts,
    with_slots,
)
from allotra.operators.eligibility import get_office_names
from allotra.operators.lots import (
    IS_PARTY_SQL,
    join_lots,
    top_office_by_owner,
    split_by_holder_match,
)
from allotra.operators.quotas import cell_quotas, initial_free_quota, group_totals
from allotra.operators.skew import join_null_safe
from allotra.params import AssignParams
from allotra.plans.outputs import (
    append_columns,
    extract_struct_fields,
    with_holder_totals,
)
from allotra.staging import (
    PersistFn,
    cluster_within_partitions,
    run_concurrently,
    broadcast_if_small,
    stage,
    union_all,
)

LOT_KEYS = (*GROUP_KEYS, "origin_code")

_CAUSE_EXPR = """
    CASE WHEN free_quota IS NULL THEN 'no_cell'
         WHEN free_quota = 0 THEN 'cell_full'
         WHEN slot > free_quota THEN 'beyond_quota'
         ELSE 'party_refused' END AS cause
"""


class RunInputs(NamedTuple):
    """The cleaned, materialized inputs shared by all stages."""

    contracts: DataFrame
    lots: DataFrame
    eligibility: DataFrame
    quotas: DataFrame


class StageResult(NamedTuple):
    """A stage's placed and unplaced lots, remaining quota and refused offers."""

    placed: DataFrame
    unplaced: DataFrame
    free: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class Allocation:
    """A completed run, from which every report is derived.

    ``details`` lists additional columns of the placed lots to include in the reports.
    """

    inputs: RunInputs
    stages: Sequence[StageResult]
    details: Sequence[str] = ()

    @property
    def placement(self) -> dict[str, Column]:
        """The destination, rule and detail columns of :attr:`outcomes`."""
        return extract_struct_fields(
            "_lot", ["dest_code", "dest_name", "final_rule", "sub_rule", *self.details]
        )

    @property
    def free(self) -> DataFrame:
        """Each cell's ``free_quota`` after the final stage."""
        return self.stages[-1].free

    @property
    def unplaced(self) -> DataFrame:
        """The lots that no stage placed."""
        return self.stages[-1].unplaced

    @property
    def decided(self) -> DataFrame:
        """Every lot with its ``office_code`` and rules, which are null if it is unplaced."""
        return union_all([*(result.placed for result in self.stages), self.unplaced])

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every contract, with its lot's allocation result in the ``_lot`` struct."""
        diagnostic_columns = ("uncovered", "party_total", "party_in_office")
        lots = (
            with_holder_totals(self.decided)
            .withColumnRenamed("office_code", "dest_code")
            .join(get_office_names(self.inputs.eligibility), "dest_code", "left")
            .select("holder", *LOT_KEYS, *self.placement, *diagnostic_columns)
        )
        return self.contracts_of(lots)

    def contracts_of(self, lots: DataFrame) -> DataFrame:
        """Return the contracts in a subset of the run's lots, with the lot in the ``_lot`` struct."""
        return join_lots(
            self.inputs.contracts, lots, LOT_KEYS, all_lots=self.inputs.lots
        )

    def pending(self) -> DataFrame:
        """Return the contracts in unplaced lots without shuffling the full contracts table."""
        candidates = split_by_holder_match(
            self.inputs.contracts, self.unplaced
        ).possible
        lots = self.unplaced.select("holder", *LOT_KEYS, "contracts")
        return join_lots(candidates, lots, LOT_KEYS, "semi", self.inputs.lots)

    def placements(self) -> DataFrame:
        """Return every contract with office and rule columns, which are null if it is pending."""
        return append_columns(self.outcomes, self.placement).drop("_lot")

    def refused_offers(self) -> DataFrame:
        """Return each contract's refused offers with their queue position and ``cause``.

        ``dest_code`` is the contract's final destination. Single-batch stages have ``wave`` 0.
        """
        join_keys = ["holder", *LOT_KEYS]
        offer_decisions = union_all(
            verdicts(result.placed, result.refused).selectExpr(
                *join_keys,
                f"{stage_number} AS stage",
                (
                    "0 AS wave"
                    if stage_fn in (anchor_untracked, keep_loyal)
                    else "priority AS wave"
                ),
                "office_code",
                "admitted",
            )
            for stage_number, (stage_fn, result) in enumerate(
                zip(STAGES, self.stages), 1
            )
        )
        destinations = self.decided.selectExpr(*join_keys, "office_code AS dest_code")
        contract_offers = self.contracts_of(
            join_null_safe(offer_decisions, destinations, join_keys)
        ).select(*CONTRACT_COLUMNS, "_lot.*")
        offers_with_slots = with_slots(
            contract_offers, initial_free_quota(self.inputs.quotas), ["stage", "wave"]
        )
        return offers_with_slots.filter("NOT admitted").selectExpr(
            *CONTRACT_COLUMNS,
            "stage",
            "wave",
            "office_code",
            "slot",
            "coalesce(free_quota, 0) AS free_quota",
            _CAUSE_EXPR,
            "dest_code",
        )

    def ledger(self) -> DataFrame:
        """Return the opening, consumed and remaining quota per cell and ``stage``."""
        quota_snapshots = [
            initial_free_quota(self.inputs.quotas),
            *(result.free for result in self.stages),
        ]
        balances = union_all(
            snapshot.selectExpr(
                *CELL_KEYS, f"struct({stage_number} AS stage, free_quota) AS balance"
            )
            for stage_number, snapshot in enumerate(quota_snapshots)
        )
        return (
            balances.groupBy(*CELL_KEYS)
            .agg(F.expr("sort_array(collect_list(balance)).free_quota AS free"))
            .selectExpr("*", f"explode(sequence(1, {len(self.stages)})) AS stage")
            .selectExpr(
                *CELL_KEYS,
                "stage",
                "free[stage - 1] AS free_before",
                "free[stage - 1] - free[stage] AS consumed",
                "free[stage] AS free_after",
            )
        )


def prepare(
    contracts: DataFrame,
    legacy: DataFrame,
    eligibility: DataFrame,
    params: AssignParams,
    keep: PersistFn = stage,
) -> RunInputs:
    """Derive quotas and ranked lots from cleaned, materialized contracts and cleaned eligibility.

    ``legacy`` has one ``legacy_code`` per party. ``keep`` is the function that persists the lots.
    """

    def build_lots() -> DataFrame:
        lots = offers.build_ranked_lots(contracts, legacy, eligibility, "origin_code")
        is_uncovered = F.expr(f"{IS_PARTY_SQL} AND size(covering) = 0")
        return keep(
            cluster_within_partitions(
                lots.withColumn("uncovered", is_uncovered), *LOT_KEYS
            ),
            "lots",
        )

    def build_quotas() -> DataFrame:
        within_share = params.remainder == "within_share"
        totals = group_totals(contracts)
        return broadcast_if_small(
            cell_quotas(
                eligibility, totals, params.quota_min, within_share, params.pct_scale
            )
        )

    lots, quotas = run_concurrently(contracts.sparkSession, build_lots, build_quotas)
    return RunInputs(contracts, lots, eligibility, quotas)


def concentrate_tracked(
    inputs: RunInputs, params: AssignParams, earlier: Sequence[StageResult]
) -> StageResult:
    """Stage 1: apply concentration to tracked contracts against the full quotas."""
    tracked_lots = inputs.lots.filter(f"tracker_flag = {TRACKED}")
    return _concentrate(tracked_lots, initial_free_quota(inputs.quotas), params)


def anchor_untracked(
    inputs: RunInputs, params: AssignParams, earlier: Sequence[StageResult]
) -> StageResult:
    """Stage 2: offer untracked contracts to the office assigned their party's tracked contracts."""
    (tracked_result,) = earlier
    untracked_lots = inputs.lots.filter(f"tracker_flag = {UNTRACKED}")
    # Skip single-lot holders, since anchoring requires both a tracked and an untracked lot.
    has_other_lots = F.expr("contracts < party_contracts")
    anchors = top_office_by_owner(
        tracked_result.placed.filter(has_other_lots).repartition("holder"), "holder"
    )
    lot_offers = offers.anchor_offers(untracked_lots.filter(has_other_lots), anchors)
    result = _to_stage_result(
        admit_waves(lot_offers, tracked_result.free),
        labels.CONCENTRATION,
        labels.ANCHORED,
    )
    return result._replace(
        unplaced=result.unplaced.unionByName(untracked_lots.filter(~has_other_lots))
    )


def concentrate_untracked(
    inputs: RunInputs, params: AssignParams, earlier: Sequence[StageResult]
) -> StageResult:
    """Stage 3: offer the remaining untracked contracts to offices that cover their whole party."""
    return _concentrate(earlier[-1].unplaced, earlier[-1].free, params)


def keep_loyal(
    inputs: RunInputs, params: AssignParams, earlier: Sequence[StageResult]
) -> StageResult:
    """Stage 4: offer the remaining lots, tracked and untracked, to their current office."""
    tracked_result, _, untracked_result = earlier
    unplaced = tracked_result.unplaced.unionByName(untracked_result.unplaced).drop(
        "party_contracts"
    )
    lot_offers = offers.loyalty_offers(unplaced, inputs.eligibility)
    return _to_stage_result(
        admit_waves(lot_offers, untracked_result.free), labels.LOYALTY, labels.LOYALTY
    )


def fill_by_merit(
    inputs: RunInputs, params: AssignParams, earlier: Sequence[StageResult]
) -> StageResult:
    """Stage 5: assign the remaining lots to the top-ranked covering office with enough quota."""
    lot_offers = offers.merit_offers(earlier[-1].unplaced, inputs.eligibility)
    return _to_stage_result(
        admit_waves(lot_offers, earlier[-1].free), labels.MERIT, labels.MERIT
    )


STAGES = (
    concentrate_tracked,
    anchor_untracked,
    concentrate_untracked,
    keep_loyal,
    fill_by_merit,
)


def allocate(inputs: RunInputs, params: AssignParams) -> Allocation:
    """Run the five allocation stages in order."""
    results = []
    for stage_fn in STAGES:
        results.append(stage_fn(inputs, params, results))
    return Allocation(inputs, results)


def _concentrate(
    lots: DataFrame, free_quota: DataFrame, params: AssignParams
) -> StageResult:
    make_offers = (
        offers.best_offers if params.concentration == "best" else offers.ranked_offers
    )
    admission = admit_waves(make_offers(lots), free_quota)
    return _to_stage_result(
        admission, labels.CONCENTRATION, offers.concentration_sub_rule()
    )


def _to_stage_result(
    admission: AdmissionResult, final_rule: str, sub_rule: Column | str
) -> StageResult:
    rule_columns = {"final_rule": F.lit(final_rule), "sub_rule": F.lit(sub_rule)}
    placed = admission.admitted.withColumns(rule_columns)
    return StageResult(placed, admission.unplaced, admission.free, admission.refused)
