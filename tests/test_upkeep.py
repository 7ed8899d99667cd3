"""Tests for between-run maintenance steps that have multiple valid results or may be rerun."""

from allotra.plans.reunion import reunite_parties
from allotra.queries.inputs import Inputs
from tests.bruteforce.waves import dispersed, initial_free_quota
from tests.support import contract, office, records, collect_sorted_tuples, write_folder


def test_swaps_single_contract_party_to_consolidate_split_party(spark, tmp_path):
    assignments = {"1": ("p", "A"), "2": ("p", "A"), "3": ("p", "B"), "4": ("q", "A")}
    tables = {
        "contract_base": [
            contract(contract_id, party_id, origin_code=code)
            for contract_id, (party_id, code) in assignments.items()
        ],
        "office_eligibility": [office("A", 75), office("B", 25)],
    }
    contracts_df, quotas_df = Inputs(
        spark, write_folder(tmp_path, tables)
    ).with_quotas()
    allocation_df = contracts_df.selectExpr(
        "*", "origin_code AS dest_code", "'Fidelizacao' AS final_rule"
    )
    assert collect_sorted_tuples(
        reunite_parties(allocation_df, quotas_df), "contract_id", "dest_code", "action"
    ) == [
        ("1", "A", "kept"),
        ("2", "A", "kept"),
        ("3", "A", "reunited"),
        ("4", "B", "swapped"),
    ]
