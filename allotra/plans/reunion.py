"""Consolidate parties that a run split across multiple offices.

A party with one placed contract cannot be split, so these contracts can be swapped freely: they
release capacity to the contracts of split parties and take the capacity those contracts vacate.
If a cell has too few of them, unsplit parties are moved out in full. Every placed contract stays
placed, no cell exceeds its quota, and no party is newly split.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import CELL_KEYS, CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.coverage import with_covering
from allotra.operators.filling import keep_then_fill
from allotra.operators.lots import join_lots, contract_holder_key, split_by_holder_match
from allotra.operators.quotas import (
    sum_lots_by_cell,
    subtract_used_quota,
    initial_free_quota,
)
from allotra.operators.skew import number_rows, min_row_per_key
from allotra.operators.turns import place_sequentially
from allotra.staging import (
    run_concurrently,
    broadcast_if_small,
    stage,
    stage_with_metric,
    union_all,
)

_ACTION_EXPR = """
    CASE WHEN office_code = previous_code THEN 'kept'
         WHEN _lot.is_split THEN 'reunited'
         ELSE 'swapped' END AS action
"""


class _MoveResult(NamedTuple):
    """Each moved party's target office (``home``), the unmoved lots and the remaining capacity."""

    homes: DataFrame
    stuck: DataFrame
    room: DataFrame


def reunite_parties(result: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each placed contract with its ``previous_code``, new ``dest_code`` and ``action``.

    The action is ``reunited`` for a contract moved to consolidate its party, ``swapped`` for one
    moved to free capacity, and ``kept`` otherwise. Parties needing the fewest moves go first.
    """
    placed_df = stage(
        result.selectExpr(
            *CONTRACT_COLUMNS, "dest_code AS previous_code", "final_rule"
        ),
        "placed",
    )
    cell_keys = [*GROUP_KEYS, "previous_code"]
    lots_df = stage(_placed_lots(placed_df, cell_keys), "placed-lots")
    multi_contract_df = lots_df.filter("party_contracts > 1").drop(
        "contract_id", "by_merit"
    )
    targets_df, capacity_df = _find_target_offices(multi_contract_df, quotas)

    single_contract_df = lots_df.filter("party_contracts = 1").select(
        "holder", *cell_keys, "by_merit", "contract_id"
    )
    # Contracts placed by merit have the weakest tie to their office, so they are displaced first.
    reassigned_df = keep_then_fill(
        single_contract_df, capacity_df, "previous_code", ["by_merit", "contract_id"]
    )
    swapped_df = reassigned_df.filter(
        "office_code IS DISTINCT FROM previous_code"
    ).selectExpr("holder", *cell_keys, "false AS is_split", "office_code AS home")
    consolidated_df = multi_contract_df.select("holder", *cell_keys, "is_split").join(
        targets_df, "holder"
    )
    moved_df = stage(
        union_all([consolidated_df.filter("home != previous_code"), swapped_df]),
        "moved-lots",
    )

    candidates_df, unmatched_df = split_by_holder_match(placed_df, moved_df)
    return (
        union_all(
            [
                join_lots(candidates_df, moved_df, cell_keys, "left", all_lots=lots_df),
                unmatched_df,
            ]
        )
        .withColumn("office_code", F.expr("if(_lot IS NULL, previous_code, _lot.home)"))
        .selectExpr(
            *CONTRACT_COLUMNS, "previous_code", "office_code AS dest_code", _ACTION_EXPR
        )
    )


def _placed_lots(placed: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Aggregate placed contracts into lots with ``party_contracts`` and ``is_split``.

    ``contract_id`` is null unless the holder has exactly one contract.
    """
    holder_window = Window.partitionBy("holder")
    is_split = F.min("previous_code").over(holder_window) != F.max(
        "previous_code"
    ).over(holder_window)
    return (
        placed.groupBy(contract_holder_key().alias("holder"), *cell_keys)
        .agg(
            F.count("*").alias("contracts"),
            F.min("contract_id").alias("contract_id"),
            F.min(F.col("final_rule") == labels.MERIT).alias("by_merit"),
        )
        .withColumns(
            {
                "party_contracts": F.sum("contracts").over(holder_window),
                "is_split": is_split,
            }
        )
        .withColumn("contract_id", F.expr("if(party_contracts = 1, contract_id, NULL)"))
    )


def _find_target_offices(
    lots: DataFrame, quotas: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each moved party's new ``home`` and the capacity left for single-contract holders."""

    def stage_movable_lots(candidates: DataFrame) -> DataFrame:
        return stage(
            with_covering(candidates, quotas).drop("favourite"), "movable-lots"
        )

    split_lots_df, capacity_df = run_concurrently(
        lots.sparkSession,
        lambda: stage_movable_lots(lots.filter("is_split")),
        lambda: _remaining_capacity(lots, initial_free_quota(quotas)),
    )
    first_pass = _move_whole_parties(split_lots_df, capacity_df)
    blocking_lots_df = _find_blocking_lots(
        lots.filter("NOT is_split"), first_pass.stuck, first_pass.room
    )
    eviction_pass = _move_whole_parties(
        stage_movable_lots(blocking_lots_df), first_pass.room
    )
    retry_pass = _move_whole_parties(first_pass.stuck, eviction_pass.room)
    return (
        union_all([first_pass.homes, eviction_pass.homes, retry_pass.homes]),
        retry_pass.room,
    )


def _move_whole_parties(lots: DataFrame, capacity: DataFrame) -> _MoveResult:
    """Move each party to one office that does not already hold all of it, until no more fit."""
    target_dfs = [lots.limit(0).selectExpr("holder", "previous_code AS home")]
    while True:
        requests_df, request_count = stage_with_metric(
            _min_move_requests(lots, capacity), "requests", F.count("*")
        )
        if not request_count:
            return _MoveResult(union_all(target_dfs), lots, capacity)
        granted_df = place_sequentially(
            requests_df, capacity, order=["moves", "holder"]
        ).filter("whole")
        target_dfs.append(
            granted_df.selectExpr("holder", "office_code AS home").distinct()
        )
        lot_targets_df = stage(
            lots.join(target_dfs[-1], "holder", "left"), "moving-lots"
        )
        transfers_df = lot_targets_df.filter("home IS NOT NULL").selectExpr(
            *GROUP_KEYS,
            "stack(2, home, contracts, previous_code, -contracts) AS (office_code, contracts)",
        )
        capacity = broadcast_if_small(
            subtract_used_quota(capacity, sum_lots_by_cell(transfers_df))
        )
        lots = lot_targets_df.filter("home IS NULL").drop("home")


def _find_blocking_lots(
    together: DataFrame, blocked_lots: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Return the lots of the smallest unsplit parties to evict so that ``blocked_lots`` fit."""
    potential_capacity_df = _remaining_capacity(
        together.withColumn("contracts", -F.col("contracts")), capacity
    )
    requested_df = _min_move_requests(blocked_lots, potential_capacity_df).selectExpr(
        "options[0] AS home", "inline(lots)"
    )
    shortages_df = broadcast_if_small(
        sum_lots_by_cell(requested_df, "home")
        .join(capacity, list(CELL_KEYS))
        .selectExpr(
            *GROUP_KEYS,
            "office_code AS previous_code",
            "contracts - free_quota AS shortage",
        )
        .filter("shortage > 0")
    )
    cell_keys = [*GROUP_KEYS, "previous_code"]
    candidates_df = together.join(shortages_df, cell_keys)
    ranked_df = number_rows(
        candidates_df, cell_keys, ["party_contracts", "holder"], "place"
    )
    return together.join(ranked_df.filter("place <= shortage"), "holder", "left_semi")


def _min_move_requests(lots: DataFrame, capacity: DataFrame) -> DataFrame:
    """Build each party's request for the covering office with capacity that minimizes moves."""
    feasible_df = (
        lots.repartition("holder")
        .withColumn("office_code", F.explode("covering"))
        .filter("office_code != previous_code")
        .groupBy("holder", *CELL_KEYS)
        .agg(F.sum("contracts").alias("contracts"))
        .join(capacity, list(CELL_KEYS))
        .groupBy("holder", "office_code")
        .agg(
            F.sum("contracts").alias("moves"),
            F.collect_list(F.struct(*GROUP_KEYS, "contracts")).alias("lots"),
            F.expr("bool_and(contracts <= free_quota) AS fits"),
        )
        .filter("fits")
        .selectExpr("holder", "moves", "array(office_code) AS options", "lots")
    )
    return min_row_per_key(feasible_df, ["holder"])


def _remaining_capacity(lots: DataFrame, capacity: DataFrame) -> DataFrame:
    return broadcast_if_small(
        subtract_used_quota(capacity, sum_lots_by_cell(lots, "previous_code"))
    )
