"""Tests that consolidating split parties does not reprocess unaffected parties."""

from allotra.operators import coverage, turns
from allotra.plans import reunion
from allotra.queries.inputs import Inputs
from tests.support import (
    contract,
    office,
    count_shuffled_text_rows,
    collect_sorted_tuples,
    write_folder,
)

GROUP_SCHEMA = "portfolio string, region string, tracker_flag int"
AUTO = ("Auto", "South", 1)


def test_only_reassignment_candidates_are_ranked_and_joined(
    spark, tmp_path, monkeypatch
):
    ranked_holders = set()

    def spy_with_covering(lots, quotas):
        ranked_holders.update(collect_sorted_tuples(lots, "holder"))
        return coverage.with_covering(lots, quotas)

    monkeypatch.setattr(reunion, "with_covering", spy_with_covering)
    placements = {
        "1": ("split", "A"),
        "2": ("split", "A"),
        "3": ("split", "B"),
        "4": (None, "A"),
    }
    placements |= {f"w{i}": (f"whole{i // 2}", "AB"[i >= 150]) for i in range(200)}
    tables = {
        "contract_base": [
            contract(contract_id, party, origin_code=code)
            for contract_id, (party, code) in placements.items()
        ],
        "office_eligibility": [office("A", 75), office("B", 25)],
    }
    contracts, quotas = Inputs(spark, write_folder(tmp_path, tables)).with_quotas()
    result = contracts.selectExpr(
        "*", "origin_code AS dest_code", "'Fidelizacao' AS final_rule"
    )
    consolidated = reunion.reunite_parties(result, quotas)

    expected_moves = {"3": ("A", "reunited"), "4": ("B", "swapped")}
    assert collect_sorted_tuples(
        consolidated, "contract_id", "dest_code", "action"
    ) == sorted(
        (contract_id, *expected_moves.get(contract_id, (code, "kept")))
        for contract_id, (_, code) in placements.items()
    )
    assert ranked_holders == {("psplit",)}
    assert count_shuffled_text_rows(consolidated) < 20


def test_reprocessing_block_does_not_rewrite_its_parties(
    spark, monkeypatch, rows_written
):
    monkeypatch.setattr(turns, "PARTIES_PER_BLOCK", 400)
    rows = [(f"p{i:04}", [(*AUTO, 1)], list("ABC")) for i in range(1200)]
    lots_type = f"array<struct<{GROUP_SCHEMA}, contracts bigint>>"
    queue = spark.createDataFrame(
        rows, f"holder string, lots {lots_type}, options array<string>"
    )
    quota_rows = [(*AUTO, code, 400) for code in "ABC"]
    free_quota_df = spark.createDataFrame(
        quota_rows, f"{GROUP_SCHEMA}, office_code string, free_quota bigint"
    )

    placements = collect_sorted_tuples(
        turns.place_sequentially(queue, free_quota_df), "holder", "office_code"
    )
    assert placements == [(f"p{i:04}", "ABC"[i // 400]) for i in range(1200)]
    assert sum(rows_written) < 2.2 * len(rows)
