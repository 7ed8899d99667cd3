"""Tests for the allocation business rules, using datasets small enough to verify by hand."""

from datetime import UTC, datetime

import pytest

from allotra import assign, run_stepwise
from tests.support import contract, input_table, office, records, collect_sorted_tuples

PLACEMENT_COLUMNS = ("contract_id", "dest_code", "sub_rule")


@pytest.fixture
def run(spark):
    def run_assignment(contracts, offices, legacy=None, **params):
        history = [
            dict(party_id=party, legacy_code=code)
            for party, code in (legacy or {}).items()
        ]
        return assign(
            input_table(spark, "contract_base", contracts),
            input_table(spark, "legacy_history", history),
            input_table(spark, "office_eligibility", offices),
            params,
        )

    return run_assignment


def test_party_is_assigned_to_legacy_office_or_top_ranked_office(run):
    contracts = [contract(str(i), party) for i, party in enumerate("ppqqrs", 1)]
    outputs = run(contracts, [office("A", 50), office("B", 50)], {"q": "B", "r": "B"})
    assert collect_sorted_tuples(outputs.result, *PLACEMENT_COLUMNS) == [
        ("1", "A", "Concentracao"),
        ("2", "A", "Concentracao"),
        ("3", "B", "Concentracao com legado"),
        ("4", "B", "Concentracao com legado"),
        ("5", "B", "Concentracao com legado ativo"),
        ("6", "A", "Meritocracia"),
    ]


def test_untracked_contracts_are_assigned_to_same_office_as_tracked(run):
    contracts = [
        contract("1", "p", flag=1),
        contract("2", "p", flag=0),
        contract("3", "a", flag=0),
    ]
    offices = [office("B", 100), office("A", 60, flag=0), office("B", 40, flag=0)]
    assert collect_sorted_tuples(
        run(contracts, offices).result, *PLACEMENT_COLUMNS
    ) == [
        ("1", "B", "Concentracao"),
        ("2", "B", "Concentracao prio escritorio rast"),
        ("3", "A", "Meritocracia"),
    ]


def test_concentration_requires_office_covering_all_party_portfolios(run):
    contracts = [
        contract("1", "p"),
        contract("2", "p", portfolio="Farm"),
        contract("3", "q"),
        contract("4", "q", portfolio="Boat"),
    ]
    offices = [
        office("A", 51),
        office("B", 49),
        office("B", 100, portfolio="Farm"),
        office("C", 100, portfolio="Boat"),
    ]
    outputs = run(contracts, offices)
    assert collect_sorted_tuples(
        outputs.audit, *PLACEMENT_COLUMNS, "not_concentrated_reason"
    ) == [
        ("1", "B", "Concentracao", None),
        ("2", "B", "Concentracao", None),
        ("3", "A", "Concentracao fallback por grupo", "sem_escritorio_valido"),
        ("4", "C", "Concentracao fallback por grupo", "sem_escritorio_valido"),
    ]
    dispersed = collect_sorted_tuples(
        outputs.dispersed, "contract_id", "party_total", "party_in_office"
    )
    assert dispersed == [("3", 2, 1), ("4", 2, 1)]


@pytest.mark.parametrize("remainder, placed", [("total", 2), ("within_share", 0)])
def test_party_exceeding_quota_stays_pending(run, remainder, placed):
    outputs = run(
        [contract("1", "p"), contract("2", "p")], [office("A", 50)], remainder=remainder
    )
    assert outputs.result.count() == placed
    assert collect_sorted_tuples(outputs.pending, "reason") == [("quota_atingida",)] * (
        2 - placed
    )


def test_loyalty_precedes_merit_and_merit_falls_back_to_next_office(run):
    contracts = [
        contract("1", "p", origin_code="closed"),
        contract("2", "q"),
        contract("3", "r", operating_code="B", operating_name="Beta"),
    ]
    outputs = run(
        contracts, [office("A", 34), office("B", 66)], export_unknown_origin=True
    )
    assert collect_sorted_tuples(outputs.result, *PLACEMENT_COLUMNS, "origin_name") == [
        ("1", "B", "Meritocracia", None),
        ("2", "A", "Meritocracia", None),
        ("3", "B", "Fidelizacao", "Beta"),
    ]
    assert collect_sorted_tuples(outputs.export, "contract_id") == [("1",), ("2",)]


def test_zero_shares_split_equally_and_null_party_contracts_are_not_grouped(run):
    contracts = [
        contract("1", None),
        contract("2", None),
        contract("3", "p", portfolio="Boat"),
    ]
    offices = [office("A", 0), office("B", 0), office("C", 90, is_active="Nao")]
    outputs = run(contracts, offices)
    assert collect_sorted_tuples(outputs.result, *PLACEMENT_COLUMNS) == [
        ("1", "A", "Meritocracia"),
        ("2", "B", "Meritocracia"),
    ]
    assert collect_sorted_tuples(outputs.unmapped_groups) == [("Boat", "South", 1)]
    assert (
        collect_sorted_tuples(outputs.summary, "real_pp", "within_tolerance")
        == [(50.0, True)] * 2
    )


def test_spreadsheet_headers_are_mapped_and_extra_columns_are_preserved(spark):
    contracts = spark.createDataFrame(
        [("kept as is ", 7, "Auto ", " South", 1.0, {"a": 1}, "stale")],
        "`Obs. livre` string, `Número do Contrato` int, `Carteira ` string, `Região` string,"
        " Flag_Rastreador double, tags map<string, int>, dest_code string",
    )
    history = spark.createDataFrame([], "CPF string")
    offices = spark.createDataFrame(
        [("A", "Auto", "South", "100,0")],
        ["COD_escritorio", "Carteira", "Região", "percentual"],
    )
    processed_at = datetime(2025, 3, 1, 12, tzinfo=UTC)
    outputs = assign(contracts, history, offices, {"processed_at": processed_at})

    (result_row,) = records(outputs.result)
    assert list(result_row.items())[:6] == [
        ("Obs. livre", "kept as is "),
        ("contract_id", "7"),
        ("portfolio", "Auto"),
        ("region", "South"),
        ("tracker_flag", 1),
        ("tags", [("a", 1)]),
    ]
    assert (
        result_row["dest_code"],
        result_row["party_id"],
        result_row["processed_at"],
    ) == ("A", None, processed_at)
    (audit_row,) = records(outputs.audit)
    assert (audit_row["orig_Obs. livre"], audit_row["orig_dest_code"]) == (
        "kept as is ",
        "stale",
    )


def test_stepwise_run_exhausts_quota_and_preserves_extra_columns(spark):
    rows = [contract(str(i), party) for i, party in enumerate("ppppqq", 1)]
    contracts = input_table(spark, "contract_base", rows).selectExpr(
        "*", "DATE'2025-01-31' AS `due.on`", "1.50 AS contracts", "array(1) AS holder"
    )
    office_rows = [office("A", 20, score=1.0), office("B", 20, score=9.0)]
    shares = input_table(spark, "shares_tracked", office_rows)
    history = input_table(spark, "legacy_history", [])
    offices = input_table(spark, "valid_offices", office_rows)
    outputs = run_stepwise(contracts, history, offices, shares, shares).all()

    # Party p exceeds each quota of 3 and is skipped without blocking q; the merit rule then splits it.
    assert collect_sorted_tuples(outputs.result, *PLACEMENT_COLUMNS) == [
        ("1", "B", "Meritocracia"),
        *((contract_id, "A", "Meritocracia") for contract_id in "234"),
        *((contract_id, "B", "Concentracao intersecao") for contract_id in "56"),
    ]
    assert collect_sorted_tuples(outputs.dispersed, "party_id", "party_in_office") == [
        ("p", 1),
        *[("p", 3)] * 3,
    ]
    for df in (outputs.result, outputs.audit, outputs.pending, outputs.export):
        assert set(contracts.dtypes[-3:]) < set(df.dtypes)
