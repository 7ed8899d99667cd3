"""Tests for jobs: parameter validation, published outputs and release verification."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from allotra import AssignParams, cli, publish, read_published
from allotra.params import as_params
from allotra.plans import jobs
from allotra.plans.outputs import RunOutputs
from allotra.plans.verification import verify_and_release
from allotra.queries import reports
from allotra.queries.inputs import Inputs
from allotra.sources.tables import MissingInputError
from tests.support import (
    contract,
    office,
    records,
    collect_sorted_tuples,
    write_folder,
)

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def run_folder(spark, messy_folder, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    jobs.main_job(spark, messy_folder, output_dir, {"processed_at": NOON})
    return output_dir


def test_as_params_accepts_none_mapping_or_instance():
    assert as_params(None) == AssignParams(
        tolerance_pp=0.1, quota_min=0, algorithm_version="1.0.0"
    )
    assert as_params({"quota_min": 3}) == as_params(AssignParams(quota_min=3))


@pytest.mark.parametrize(
    "params, error",
    [
        ({"quota_minimum": 1}, ValueError),
        ({"quota_min": -1}, ValueError),
        ({"tolerance_pp": float("nan")}, ValueError),
        ({"remainder": "nearest"}, ValueError),
        ({"quota_min": "3"}, TypeError),
        ({"quota_min": True}, TypeError),
        ([("quota_min", 3)], TypeError),
    ],
)
def test_invalid_parameters_are_rejected_before_reading_data(params, error):
    with pytest.raises(error):
        jobs.main_job(None, "unread", "unwritten", params)


def test_missing_input_fails_job_before_writing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="shares_tracked"):
        jobs.operational_job(spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(MissingInputError, match="my_contracts"):
        jobs.stepwise_job(
            spark, str(tmp_path / "out"), {"contract_base": "my_contracts"}
        )
    assert not list(tmp_path.iterdir())


def test_run_failing_verification_is_not_released(
    spark, messy_folder, run_folder, tmp_path
):
    inputs = Inputs(spark, messy_folder).with_quotas()
    release_dir = str(tmp_path / "release")
    assert verify_and_release(run_folder, *inputs, release_dir).released
    assert "export" in read_published(spark, release_dir)

    tables = read_published(spark, run_folder)
    duplicates = tables["result"].withColumn("dest_code", F.lit("9"))
    invalid_tables = {
        "result": tables["result"].union(duplicates),
        "pending": tables["pending"].limit(0),
    }
    publish(tables | invalid_tables, str(tmp_path / "faulty"))
    verification = verify_and_release(str(tmp_path / "faulty"), *inputs, release_dir)

    violations = dict(
        collect_sorted_tuples(verification.report, "check_name", "violations")
    )
    assert len(violations) == 6 and all(violations.values())
    assert violations["one_destination"] == tables["result"].count()
    assert violations["complete"] == tables["pending"].count()
    assert {
        name for (name,) in collect_sorted_tuples(verification.findings, "check_name")
    } == set(violations)
    assert not verification.released and "export" not in read_published(
        spark, release_dir
    )


def test_export_files_are_ordered_by_line_number(
    spark, messy_folder, tmp_path, setting
):
    run = reports.stepwise_run(spark, messy_folder)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    publish({"export": run.export()}, str(tmp_path))
    files = sorted(tmp_path.glob("*/export/part-*"))
    line_numbers = [
        line_no
        for file in files
        for line_no in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert len(files) > 1 and line_numbers == list(range(1, len(line_numbers) + 1))


def test_cli_prints_published_output_path(spark, tmp_path, capsys):
    tables = {
        "contract_base": [contract("1", "p")],
        "office_eligibility": [office("A", 100)],
    }
    input_dir = write_folder(tmp_path / "in", tables)
    cli.main(["main", input_dir, str(tmp_path / "out"), "--quota-min", "5"])
    version_dir = Path(capsys.readouterr().out.strip())
    assert all((version_dir / name).is_dir() for name in RunOutputs._fields)
    assert pq.read_table(version_dir / "summary")["quota_total"].to_pylist() == [5]

    with pytest.raises(SystemExit):
        cli.main(["stepwise", str(tmp_path), str(tmp_path / "out")])
    assert "missing input" in capsys.readouterr().err
