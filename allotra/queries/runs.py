"""End-to-end runs. Each publishes all seven output tables and returns one of them."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.keys import CONTRACT_COLUMNS, GROUP_KEYS
from allotra.params import AssignParams, ParamsLike, as_params
from allotra.plans import jobs
from allotra.plans.resumable import ResumableRun
from allotra.queries.inputs import output_folder
from allotra.sources.tables import (
    MAIN_INPUTS,
    OPERATIONAL_INPUTS,
    SHEET_INPUTS,
    read_stepwise_inputs,
    read_tables,
)

# Guarantee a viable minimum volume for every office with a share, and relax the tolerance.
MIN_QUOTA_PARAMS = AssignParams(
    quota_min=25, tolerance_pp=0.5, algorithm_version="1.1.0"
)

_LAST_CONCENTRATION_STAGE = 3


def assign_contracts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the main run's result: concentration, then loyalty, then merit, under hard quotas."""
    return jobs.main_job(spark, folder, output_folder(spark, output)).result


def assign_from_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the main allocation on the office list and both share tables, and return the result."""
    return jobs.operational_job(spark, folder, output_folder(spark, output)).result


def assign_single_choice(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the result of a run that tries only one concentration office per party."""
    params = AssignParams(concentration="best")
    return jobs.main_job(spark, folder, output_folder(spark, output), params).result


def assign_with_parameters(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: ParamsLike = MIN_QUOTA_PARAMS,
) -> DataFrame:
    """Return target vs. actual allocation for every cell, applying a minimum quota by default."""
    params = replace(as_params(params), summarize_empty_cells=True)
    return jobs.main_job(
        spark, folder, output_folder(spark, output), params
    ).summary.select(
        *GROUP_KEYS,
        F.col("dest_code").alias("office_code"),
        "quota_total",
        "allocated",
        "deviation_pp",
        "within_tolerance",
        F.lit(params.algorithm_version).alias("algorithm_version"),
    )


def assign_uploaded_sheets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the main run's result for uploaded contract sheets, without run metadata columns."""
    inputs = read_tables(spark, folder, SHEET_INPUTS)
    result_df = jobs.sheets_job(*inputs, output_folder(spark, output)).result
    return result_df.drop("processed_at", "algorithm_version")


def assign_stepwise(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all stepwise layers on tracked, then untracked contracts, and return the result."""
    view_names = {name: f"{name}_{uuid.uuid4().hex}" for name in OPERATIONAL_INPUTS}
    try:
        for view_name, df in zip(
            view_names.values(), read_stepwise_inputs(spark, folder)
        ):
            df.createTempView(view_name)
        return jobs.stepwise_job(spark, output_folder(spark, output), view_names).result
    finally:
        for view_name in view_names.values():
            spark.catalog.dropTempView(view_name)


def assign_resume(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stop a main run after concentration, resume it from saved state and return the result."""
    run_dir = output_folder(spark, output)
    first_attempt = ResumableRun(spark, run_dir)
    first_attempt.start(*read_tables(spark, folder, MAIN_INPUTS))
    first_attempt.advance(through_stage=_LAST_CONCENTRATION_STAGE)

    result_df = ResumableRun(spark, run_dir).finish().result
    return result_df.select(
        *CONTRACT_COLUMNS,
        "dest_code",
        "final_rule",
        "sub_rule",
        "attempt",
        "processed_at",
    )
