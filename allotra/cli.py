"""Command-line interface: ``python -m allotra <run> INPUT OUTPUT [options]``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from allotra.params import CHOICES, AssignParams
from allotra.plans import jobs
from allotra.plans.resumable import ResumableRun
from allotra.session import session_builder
from allotra.sources.publishing import current_version
from allotra.sources.tables import (
    MAIN_INPUTS,
    OPERATIONAL_INPUTS,
    SHEET_INPUTS,
    MissingInputError,
    read_stepwise_inputs,
    read_tables,
)

_WAVE_RUNS = {
    "main": "assign by the hand-kept eligibility table",
    "operational": "assign by the office list and the two percent tables",
    "sheets": "assign the lines of uploaded sheets",
    "resumable": "the main run, stored stage by stage; run it again to continue after a stop",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected pipeline and print the path of its published tables."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    run_type, input_path, output_path = (
        options.pop(name) for name in ("run", "input", "output")
    )
    try:
        params = AssignParams(**options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("allotra").setLevel(logging.INFO)
    try:
        print(
            _run_pipeline(
                session_builder().getOrCreate(),
                run_type,
                input_path,
                output_path,
                params,
            )
        )
    except MissingInputError as error:
        parser.error(str(error))


def _run_pipeline(
    spark: SparkSession,
    run_type: str,
    input_path: str,
    output_path: str,
    params: AssignParams,
) -> str:
    match run_type:
        case "main":
            jobs.main_job(spark, input_path, output_path, params)
        case "operational":
            jobs.operational_job(spark, input_path, output_path, params)
        case "sheets":
            jobs.sheets_job(
                *read_tables(spark, input_path, SHEET_INPUTS), output_path, params
            )
        case "stepwise":
            tables = read_stepwise_inputs(spark, input_path)
            for name, table in zip(OPERATIONAL_INPUTS, tables):
                table.createOrReplaceTempView(name)
            jobs.stepwise_job(spark, output_path, processed_at=params.processed_at)
        case "resumable":
            resumable_run = ResumableRun(spark, output_path, params)
            if not resumable_run.started:
                resumable_run.start(*read_tables(spark, input_path, MAIN_INPUTS))
            resumable_run.finish()
            output_path = resumable_run.output
    return current_version(spark, output_path)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    common.add_argument("input", help="folder of input tables, as Parquet or CSV")
    common.add_argument("output", help="folder in which the outputs are published")
    common.add_argument(
        "--processed-at", type=datetime.fromisoformat, help="time to stamp, in UTC"
    )

    waves = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    waves.add_argument(
        "--tolerance-pp", type=float, help="allowed deviation in percentage points"
    )
    waves.add_argument(
        "--quota-min", type=int, help="least quota of a cell with a positive share"
    )
    waves.add_argument("--algorithm-version", help="label to stamp")
    for name, choices in CHOICES.items():
        waves.add_argument(f"--{name.replace('_', '-')}", choices=choices)
    for flag in (
        "undated-legacy-wins",
        "export-unknown-origin",
        "summarize-empty-cells",
    ):
        waves.add_argument(f"--{flag}", action="store_true")

    parser = argparse.ArgumentParser(
        "allotra", description="Assign contracts to offices."
    )
    subparsers = parser.add_subparsers(dest="run", required=True)
    for name, help_text in _WAVE_RUNS.items():
        subparsers.add_parser(name, parents=[common, waves], help=help_text)
    subparsers.add_parser(
        "stepwise", parents=[common], help="tracked contracts first, party by party"
    )
    return parser
