"""Stepwise allocation: apply all three layers to tracked contracts, then to untracked ones.

It differs from the wave run in its rules as well as their order: shares are rescaled, offices are
ranked by merit score, parties are processed sequentially instead of in batches, loyalty retains
whole blocks, and merit places individual contracts until the quota is exhausted.

Contracts are joined to their party's decision once, and are shuffled only if there is one. Loyalty
and merit read only key columns and produce one row per cell: a retained block and a contract id
range, respectively.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import CELL_KEYS, GROUP_KEYS, TRACKED, UNTRACKED
from allotra.operators.coverage import with_office_means
from allotra.operators.filling import fill_in_order, check_block_capacity, join_blocks
from allotra.operators.greedy import GreedyResult, greedy_anchor, greedy_concentration
from allotra.operators.lots import (
    IS_PARTY_SQL,
    join_lots,
    aggregate_lots,
    top_office_by_party,
    split_by_holder_match,
)
from allotra.operators.quotas import (
    subtract_used_quota,
    initial_free_quota,
    group_totals,
    quotas_by_score,
)
from allotra.staging import run_concurrently, broadcast_if_small, stage, union_all

DECISION_COLUMNS = ("office_code", "final_rule", "sub_rule", "source_rule")


class StepwiseInputs(NamedTuple):
    """Cleaned and staged inputs for the allocation layers."""

    contracts: DataFrame
    legacy: DataFrame
    lots: DataFrame
    standing: DataFrame
    quotas: DataFrame

    def party_lots(self, tracker_flag: int) -> DataFrame:
        """Return the lots with the given ``tracker_flag`` that belong to a party."""
        return self.lots.filter(f"tracker_flag = {tracker_flag} AND {IS_PARTY_SQL}")


class Placement(NamedTuple):
    """Allocation decisions for a set of contracts, and the remaining quota."""

    contracts: DataFrame
    """Contract columns, then ``DECISION_COLUMNS`` prefixed with ``_`` (null if pending)."""
    free: DataFrame
    """Each cell's ``free_quota`` after placement."""


def prepare_inputs(
    contracts: DataFrame, legacy: DataFrame, rescaled_shares: DataFrame
) -> StepwiseInputs:
    """Derive lots, office means and quotas from cleaned, staged contracts and rescaled shares."""
    derived_dfs = run_concurrently(
        contracts.sparkSession,
        lambda: stage(aggregate_lots(contracts), "lots"),
        lambda: broadcast_if_small(with_office_means(rescaled_shares)),
        lambda: broadcast_if_small(
            quotas_by_score(rescaled_shares, group_totals(contracts))
        ),
    )
    return StepwiseInputs(contracts, legacy, *derived_dfs)


def place_all(inputs: StepwiseInputs) -> Placement:
    """Place tracked contracts, then anchor untracked contracts and place the remainder."""
    tracked = place_tracked(inputs)
    anchor_result = anchor_untracked(inputs, tracked)
    anchored_df = anchor_result.lots.filter("office_code IS NOT NULL").drop(
        "anchor_code"
    )
    unanchored_df = inputs.party_lots(UNTRACKED).join(
        anchored_df, "holder", "left_anti"
    )
    concentration = greedy_concentration(
        unanchored_df, inputs.legacy, inputs.standing, anchor_result.free
    )
    untracked = _place_remaining(
        inputs,
        UNTRACKED,
        anchored_df.unionByName(concentration.lots),
        concentration.free,
    )
    return Placement(tracked.contracts.unionByName(untracked.contracts), untracked.free)


def place_tracked(inputs: StepwiseInputs) -> Placement:
    """Place the tracked contracts, which do not depend on the untracked ones."""
    free_quota_df = initial_free_quota(inputs.quotas, "merit_rank")
    concentration = greedy_concentration(
        inputs.party_lots(TRACKED), inputs.legacy, inputs.standing, free_quota_df
    )
    return _place_remaining(inputs, TRACKED, concentration.lots, concentration.free)


def anchor_untracked(inputs: StepwiseInputs, tracked: Placement) -> GreedyResult:
    """Try to place each party's untracked contracts at its most frequent ``tracked`` office."""
    anchors_df = top_office_by_party(tracked.contracts, "_office_code")
    return greedy_anchor(inputs.party_lots(UNTRACKED), anchors_df, tracked.free)


def _place_remaining(
    inputs: StepwiseInputs,
    tracker_flag: int,
    lot_decisions: DataFrame,
    free_quota: DataFrame,
) -> Placement:
    """Apply ``lot_decisions`` for one tracker flag; place the rest by loyalty, then by merit."""
    concentrated_df = lot_decisions.filter("office_code IS NOT NULL").select(
        "holder",
        *CELL_KEYS,
        F.lit(labels.CONCENTRATION).alias("final_rule"),
        "sub_rule",
        "source_rule",
    )
    contracts_df = inputs.contracts.filter(f"tracker_flag = {tracker_flag}")
    decisions_df = stage(
        _with_lot_decisions(contracts_df, concentrated_df, inputs.lots), "concentrated"
    )

    unplaced_df = decisions_df.filter("_office_code IS NULL").select(
        *GROUP_KEYS, "operating_code", "contract_id"
    )
    loyalty_blocks_df = check_block_capacity(unplaced_df, free_quota).filter("admitted")
    free_quota = subtract_used_quota(
        free_quota, loyalty_blocks_df.withColumnRenamed("block_size", "contracts")
    )

    merit_candidates_df = join_blocks(unplaced_df, loyalty_blocks_df, "left_anti").drop(
        "operating_code"
    )
    id_ranges_df = broadcast_if_small(
        fill_in_order(merit_candidates_df, free_quota, ["merit_rank"])
        .filter("office_code IS NOT NULL")
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("contracts"),
            F.min("contract_id").alias("first_id"),
            F.max("contract_id").alias("last_id"),
        )
    )
    return Placement(
        _with_fallback_decisions(decisions_df, loyalty_blocks_df, id_ranges_df),
        broadcast_if_small(subtract_used_quota(free_quota, id_ranges_df)),
    )


def _with_lot_decisions(
    contracts: DataFrame, concentrated_lots: DataFrame, all_lots: DataFrame
) -> DataFrame:
    """Add ``DECISION_COLUMNS`` prefixed with ``_``; null for rows not in ``concentrated_lots``."""
    candidates_df, unmatched_df = split_by_holder_match(contracts, concentrated_lots)
    return (
        union_all(
            [
                join_lots(
                    candidates_df, concentrated_lots, how="left", all_lots=all_lots
                ),
                unmatched_df,
            ]
        )
        .withColumns({f"_{name}": F.col(f"_lot.{name}") for name in DECISION_COLUMNS})
        .drop("_lot")
    )


def _with_fallback_decisions(
    contracts: DataFrame, loyalty_blocks: DataFrame, id_ranges: DataFrame
) -> DataFrame:
    """Assign unplaced contracts by loyalty block, falling back to the merit id ranges."""
    block_condition = "operating_code = _cell_office_code"
    with_loyalty_df = _assign_matching_cell(
        contracts,
        loyalty_blocks,
        block_condition,
        labels.LOYALTY,
        labels.SOURCE_LOYALTY,
    )
    range_condition = "contract_id >= _cell_first_id AND contract_id <= _cell_last_id"
    return _assign_matching_cell(
        with_loyalty_df, id_ranges, range_condition, labels.MERIT, labels.SOURCE_MERIT
    )


def _assign_matching_cell(
    contracts: DataFrame,
    cells: DataFrame,
    match_condition: str,
    rule: str,
    source_rule: str,
) -> DataFrame:
    """Assign each unplaced contract to the single matching cell in its group, if any."""
    group_condition = " AND ".join(f"{name} = _cell_{name}" for name in GROUP_KEYS)
    prefixed_cells_df = cells.toDF(*(f"_cell_{name}" for name in cells.columns))
    value_exprs = ("_cell_office_code", f"'{rule}'", f"'{rule}'", f"'{source_rule}'")
    decision_cols = {
        f"_{name}": F.expr(f"if(_cell_office_code IS NULL, _{name}, {value})")
        for name, value in zip(DECISION_COLUMNS, value_exprs)
    }
    join_condition = F.expr(
        f"{group_condition} AND _office_code IS NULL AND {match_condition}"
    )
    return (
        contracts.join(prefixed_cells_df, join_condition, "left")
        .withColumns(decision_cols)
        .drop(*prefixed_cells_df.columns)
    )
