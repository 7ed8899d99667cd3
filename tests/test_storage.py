"""Tests for input readers and atomic table writes."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from allotra.sources.handover import read_handover, write_handover
from allotra.sources.publishing import publish, read_published
from allotra.sources.tables import MissingInputError, read_table, read_tables
from tests.support import records, collect_sorted_tuples


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("stopped")).isNull())


def test_csv_columns_are_cast_to_schema_types(spark, tmp_path):
    csv_text = (
        'Número do Contrato,CPF,balance_cents,note\n007,012,5," a ""b""\nc"\n8,,many,\n'
    )
    (tmp_path / "contract_base.csv").write_text(csv_text, encoding="utf-8-sig")
    df = read_table(spark, str(tmp_path), "contract_base")
    assert collect_sorted_tuples(
        df, "contract_id", "party_id", "balance_cents", "note", "region"
    ) == [
        ("007", "012", 5, ' a "b"\nc', None),
        ("8", None, None, None, None),
    ]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "contract_base.csv").mkdir()
    for name, csv_text in {
        "a": "contract_id,cpf\n1,p\n",
        "b": "cpf,contract_id\nq,2\n",
    }.items():
        (tmp_path / "contract_base.csv" / name).write_text(csv_text)
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), "contract_base").collect()


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(MissingInputError, match="contract_base.*valid_offices"):
        read_tables(spark, str(tmp_path), ["contract_base", "valid_offices"])


def test_publish_replaces_previous_version_atomically(spark, tmp_path):
    def get_row_counts():
        return {
            name: df.count()
            for name, df in read_published(spark, str(tmp_path)).items()
        }

    assert get_row_counts() == {}
    publish({"a": spark.range(1), "b": spark.range(1)}, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(
            {"a": spark.range(2), "b": inject_failure(spark.range(2))}, str(tmp_path)
        )
    assert get_row_counts() == {"a": 1, "b": 1}
    publish({"a": spark.range(3)}, str(tmp_path))
    assert get_row_counts() == {"a": 3}


def test_handover_is_partitioned_by_office_and_replaced_on_rerun(spark, tmp_path):
    def build_export_df(*transfers):
        schema = "contract_id string, origin_code string, dest_code string"
        return spark.createDataFrame(transfers, schema).selectExpr(
            "*",
            "'0042' AS party_id",
            "'Auto' AS portfolio",
            "'South' AS region",
            "1 AS tracker_flag",
            "bigint(NULL) AS balance_cents",
            "' a;b,c ' AS note",
        )

    version_dir = write_handover(
        build_export_df(("01", "A", "B"), ("02", "A", "C")), str(tmp_path)
    )
    rows_by_partition = {}
    for csv_path in Path(version_dir).glob("*/*/*.csv"):
        with csv_path.open(newline="") as csv_file:
            partition_rows = rows_by_partition.setdefault(csv_path.parts[-3:-1], set())
            partition_rows |= {
                (row["office_code"], row["contract_id"])
                for row in csv.DictReader(csv_file)
            }
    assert rows_by_partition == {
        ("office=A", "direction=out"): {("A", "01"), ("A", "02")},
        ("office=B", "direction=in"): {("B", "01")},
        ("office=C", "direction=in"): {("C", "02")},
    }

    write_handover(build_export_df(("03", "D", "E")), str(tmp_path))
    csv_file = records(read_handover(spark, str(tmp_path)))
    assert {(row["office_code"], row["party_id"], row["note"]) for row in csv_file} == {
        (code, "0042", " a;b,c ") for code in "DE"
    }
