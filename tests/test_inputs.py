"""Tests for custom input file names, header aliases, missing keys and column name collisions."""

import pytest

from allotra import assign, eligibility_from_lists, run_stepwise
from allotra.functions.names import rename_reserved_columns, slug
from allotra.operators.contracts import get_rejected_contracts
from allotra.sources.layouts import conform
from allotra.sources.tables import LAYOUTS, STEPWISE_LAYOUTS, read_tables
from tests.support import contract, input_table, office, collect_sorted_tuples


def test_read_tables_accepts_custom_file_names(spark, tmp_path):
    (tmp_path / "Base Atual.csv").write_text("Numero_de_contrato\n007\n")
    spark.createDataFrame([("p",)], ["CPF"]).write.parquet(
        str(tmp_path / "Legado.parquet")
    )
    files = {"contract_base": "Base Atual.csv", "legacy_history": "Legado"}
    contracts, history = read_tables(spark, str(tmp_path), files, files)
    assert collect_sorted_tuples(contracts, "contract_id") + collect_sorted_tuples(
        history, "party_id"
    ) == [("007",), ("p",)]
    with pytest.raises(ValueError, match="not an input: legacy_history"):
        read_tables(spark, str(tmp_path), ["contract_base"], files)


def test_shares_missing_key_column_join_on_remaining_keys(spark):
    office_rows = [
        office("A", 0),
        office("A", 0, region="North"),
        office("B", 0, portfolio="Farm"),
    ]
    share_rows = [office("A", 80), office("A", 70), office("B", 20, portfolio=None)]
    shares = input_table(spark, "shares_tracked", share_rows)
    eligibility = eligibility_from_lists(
        input_table(spark, "valid_offices", office_rows),
        shares.drop("region"),
        shares.drop("region", "portfolio"),
    )
    assert collect_sorted_tuples(
        eligibility, "tracker_flag", "office_code", "quota_pct"
    ) == [
        *[(0, "A", 80)] * 2,
        (0, "B", 20),
        *[(1, "A", 80)] * 2,
        (1, "B", 0),
    ]
    with pytest.raises(ValueError, match="no office_code column"):
        eligibility_from_lists(shares, shares.drop("office_code"), shares)


@pytest.mark.parametrize(
    "name, column, for_waves, for_steps",
    [
        ("shares_tracked", "office_code", "Escritorio_cod", "COD_escritorio"),
        ("shares_untracked", "office_name", "Escritorio_nome", "Escritorio"),
        ("legacy_history", "legacy_code", "Escritorio_legado_cod", "COD_escritorio"),
    ],
)
def test_header_alias_precedence_depends_on_run_type(
    spark, name, column, for_waves, for_steps
):
    headers = [for_waves, for_steps, "ID_escritorio"]
    df = spark.createDataFrame([headers], headers)
    assert collect_sorted_tuples(conform(df, LAYOUTS[name]), column) == [(for_waves,)]
    assert collect_sorted_tuples(conform(df, STEPWISE_LAYOUTS[name]), column) == [
        (for_steps,)
    ]


def test_input_columns_colliding_with_output_columns_are_prefixed(spark):
    rows = [
        contract("1", "p"),
        contract("2", "q", portfolio="Farm"),
        contract(None, "r"),
    ]
    contracts = input_table(spark, "contract_base", rows).selectExpr(
        "*", "'mine' AS reason", "7 AS line_no", "'old' AS dest_code"
    )
    history = input_table(spark, "legacy_history", [])
    ambiguous_offices = spark.createDataFrame(
        [("A", "B", "Auto", "South", "100")],
        ["Escritorio_cod", "COD_escritorio", "Carteira", "Regiao", "Percentual"],
    )
    wave_outputs = assign(contracts, history, ambiguous_offices)
    stepwise_run = run_stepwise(contracts, history, *[ambiguous_offices] * 3)

    rejected = get_rejected_contracts(contracts)
    assert collect_sorted_tuples(rejected, "orig_reason", "reason") == [
        ("mine", "missing_id")
    ]
    assert collect_sorted_tuples(wave_outputs.pending, "orig_reason", "reason") == [
        ("mine", "quota_atingida")
    ]
    assert collect_sorted_tuples(
        wave_outputs.result, "orig_dest_code", "dest_code"
    ) == [("old", "A")]
    assert collect_sorted_tuples(
        stepwise_run.pending(), "orig_reason", "orig_dest_code"
    ) == [("mine", "old")]
    assert collect_sorted_tuples(
        stepwise_run.export(), "orig_line_no", "line_no", "dest_code"
    ) == [(7, 1, "B")]


def test_rename_reserved_columns_avoids_collisions():
    assert rename_reserved_columns(["Reason", "orig_reason"], ["reason"]) == [
        "orig_orig_Reason",
        "orig_reason",
    ]


def test_slug_strips_all_unicode_mark_categories():
    assert slug("Regĩaःo⃝ 1") == "regiao_1"
