"""Tests for parsing manually entered values and resolving conflicting rows."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from allotra.functions import parsing
from allotra.functions.names import slug
from allotra.operators.contracts import clean_contracts, get_rejected_contracts
from allotra.operators.eligibility import clean_eligibility, clean_valid_offices
from allotra.operators.legacy import clean_legacy, latest_legacy
from allotra.sources.sheets import standardize_sheets
from tests.support import contract, input_table, office, collect_sorted_tuples

PARSER_CASES = {
    parsing.parse_flag: {
        "1": 1,
        "Sim": 1,
        "True": 1,
        "sim": 0,
        "TRUE": 0,
        "Nao": 0,
        None: 0,
    },
    parsing.parse_active: {
        None: True,
        "SIM": True,
        "YES": True,
        "sim": False,
        "Nao": False,
    },
    parsing.parse_percent: {
        "12,5": 12.5,
        "-0.0000005": -0.000001,
        "+007": 7.0,
        "1" + "0" * 40: 1e40,
        **dict.fromkeys(
            ["12%", "1e2", ".5", "5.", "1.000,5", "12\n", "١٢", "NaN", None]
        ),
    },
    parsing.parse_utc_time: {
        "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
        "2020-01-31 23:59:59": datetime(2020, 1, 31, 23, 59, 59, tzinfo=UTC),
        **dict.fromkeys(
            ["2023-02-29", "2020-01-31 23:59:60", "2020-01-31T10:00:00", "2020", None]
        ),
    },
}


@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_handle_valid_and_malformed_input(spark, parse):
    df = spark.createDataFrame([(text,) for text in PARSER_CASES[parse]], "text string")
    assert (
        dict(collect_sorted_tuples(df.withColumn("value", parse(F.col("text")))))
        == PARSER_CASES[parse]
    )


def test_slug_normalizes_case_accents_and_punctuation():
    assert slug(" Cód. do  ESCRITÓRIO (nº 2)") == "cod_do_escritorio_no_2"


def test_every_raw_row_is_either_kept_or_rejected(spark):
    rows = [
        *[contract("1", "p")] * 2,
        contract(" 1 ", "p ", flag="Sim"),
        contract("1", "q"),
        contract("1", None),
        *[contract(" ", "r")] * 2,
    ]
    raw_df = input_table(spark, "contract_base", rows).withColumn(
        "tags", F.expr("map('a', 1)")
    )
    assert collect_sorted_tuples(
        clean_contracts(raw_df), "contract_id", "party_id"
    ) == [("1", "p")]
    assert collect_sorted_tuples(
        get_rejected_contracts(raw_df), "party_id", "reason"
    ) == [
        (None, "conflicting_row"),
        *[("p", "repeated_row")] * 2,
        ("q", "conflicting_row"),
        *[("r", "missing_id")] * 2,
    ]


@pytest.mark.parametrize("undated_wins, code", [(False, "B"), (True, "D")])
def test_latest_legacy_selects_most_recent_placement(spark, undated_wins, code):
    dates = {"A": "2020-01-01", "C": "2021-01-01", "B": "2021-01-01", "D": "soon"}
    rows = [
        dict(party_id="p", legacy_code=c, registered_at=date)
        for c, date in dates.items()
    ]
    history = clean_legacy(input_table(spark, "legacy_history", rows))
    assert collect_sorted_tuples(
        latest_legacy(history, undated_wins=undated_wins), "legacy_code"
    ) == [(code,)]


@pytest.mark.parametrize(
    "flags, served",
    [([1], [0, 1]), ([None], [0, 1]), ([1, None], [1]), ([2, None], [])],
)
def test_eligibility_with_single_flag_value_applies_to_both_flags(spark, flags, served):
    raw_df = input_table(
        spark, "office_eligibility", [office("A", 100, flag) for flag in flags]
    )
    eligibility = clean_eligibility(raw_df.drop("is_active"))
    assert collect_sorted_tuples(eligibility, "tracker_flag", "is_active") == [
        (flag, True) for flag in served
    ]


def test_clean_valid_offices_requires_office_code_column(spark):
    with pytest.raises(ValueError, match="office_code"):
        clean_valid_offices(input_table(spark, "valid_offices", []).drop("office_code"))


def test_sheets_missing_header_or_contract_id_column_are_reported(spark):
    lines = [(1, 0, ["numero contrato"]), (1, 1, ["7"]), (2, 1, ["8"]), (3, 0, ["cpf"])]
    df = spark.createDataFrame(
        lines, "sheet_id bigint, line_no int, texts array<string>"
    )
    problems = collect_sorted_tuples(
        standardize_sheets(df).problems, "sheet_id", "problem"
    )
    assert problems == [(2, "no_header_line"), (3, "no_contract_id_column")]
