"""Scheduled jobs that read stored inputs, run an allocation and publish the outputs.

Each job validates its parameters and inputs up front, publishes the seven output tables as one
version and returns them read back from storage. It also publishes ``rejected``, the input rows
with a missing or duplicate contract id, and ``run``, a single row with the run's timestamp,
algorithm version and counts of placed and pending contracts.

``files`` maps an input name to its file name when the two differ.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from allotra.operators.contracts import get_rejected_contracts
from allotra.params import ParamsLike, as_params
from allotra.plans.assignment import eligibility_from_lists, run_stepwise, run_waves
from allotra.plans.outputs import RunOutputs
from allotra.plans.stepwise_outputs import StepwiseReports
from allotra.plans.wave_outputs import WaveReports
from allotra.sources.layouts import CONTRACTS
from allotra.sources.publishing import publish
from allotra.sources.sheets import standardize_sheets
from allotra.sources.tables import (
    MAIN_INPUTS,
    OPERATIONAL_INPUTS,
    read_tables,
    read_session_tables,
)
from allotra.staging import run_concurrently, stage, temporary_stages

log = logging.getLogger(__name__)


def main_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    params: ParamsLike = None,
    files: Mapping[str, str] | None = None,
) -> RunOutputs:
    """Run the wave allocation on contracts, history and manually maintained eligibility files."""
    params = as_params(params)
    inputs = read_tables(spark, input_dir, MAIN_INPUTS, files)
    return _publish_run(partial(run_waves, params=params), inputs, output_dir)


def operational_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    params: ParamsLike = None,
    files: Mapping[str, str] | None = None,
) -> RunOutputs:
    """Run the wave allocation with eligibility derived from the office list and share files."""
    params = as_params(params)
    contracts_df, history_df, *office_dfs = read_tables(
        spark, input_dir, OPERATIONAL_INPUTS, files
    )
    inputs = [contracts_df, history_df, eligibility_from_lists(*office_dfs)]
    return _publish_run(partial(run_waves, params=params), inputs, output_dir)


def sheets_job(
    lines: DataFrame,
    history: DataFrame,
    eligibility: DataFrame,
    output_dir: str,
    params: ParamsLike = None,
) -> RunOutputs:
    """Run the wave allocation on uploaded sheets, reporting invalid input in ``sheet_problems``."""
    params = as_params(params)
    sheets = standardize_sheets(lines)
    # Column order determines which row is kept when contracts are deduplicated.
    contracts_df = sheets.contracts.select(
        *CONTRACTS.core, "sheet_id", "line_no", "extras"
    )
    with temporary_stages(lines.sparkSession):
        return _publish_run(
            partial(run_waves, params=params),
            [stage(contracts_df, "sheet-contracts"), history, eligibility],
            output_dir,
            sheet_problems=sheets.problems,
        )


def stepwise_job(
    spark: SparkSession,
    output_dir: str,
    table_names: Mapping[str, str] | None = None,
    processed_at: datetime | None = None,
) -> RunOutputs:
    """Run the stepwise allocation on five session tables or views, e.g. from a notebook.

    ``table_names`` maps an input name to its session table name when the two differ.
    """
    inputs = read_session_tables(spark, table_names)
    return _publish_run(
        partial(run_stepwise, processed_at=processed_at), inputs, output_dir
    )


def _publish_run(
    run_fn: Callable[..., WaveReports | StepwiseReports],
    inputs: Sequence[DataFrame],
    output_dir: str,
    **extra_tables: DataFrame,
) -> RunOutputs:
    """Apply ``run_fn`` to the raw ``inputs`` and publish the outputs. Contracts must come first."""

    def build_output_tables() -> dict[str, DataFrame]:
        reports = run_fn(*inputs)
        outputs = reports.all()
        counts_df = outputs.audit.selectExpr(
            "count(dest_code) AS placed", "count_if(dest_code IS NULL) AS pending"
        )
        return {**outputs._asdict(), "run": counts_df.withColumns(reports.stamps)}

    spark = inputs[0].sparkSession
    with temporary_stages(spark):
        tables, rejected_df = run_concurrently(
            spark, build_output_tables, lambda: get_rejected_contracts(inputs[0])
        )
        published_tables = publish(
            {**tables, "rejected": rejected_df, **extra_tables}, output_dir
        )
    run_record = published_tables["run"].first()
    log.info("%d contracts placed, %d pending", run_record.placed, run_record.pending)
    return RunOutputs(*(published_tables[name] for name in RunOutputs._fields))
