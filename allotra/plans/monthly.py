"""Backfill monthly allocations for newly opened contracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.functions.clock import to_utc_date
from allotra.keys import CONTRACT_COLUMNS
from allotra.operators.lots import top_office_by_party
from allotra.operators.skew import min_row_per_key
from allotra.params import AssignParams, ParamsLike, as_params
from allotra.plans.wave_run import allocate, prepare
from allotra.sources.publishing import publish, read_published
from allotra.staging import new_folder, stage, temporary_stages, union_all

_OUTCOME_COLUMNS = ("dest_code", "final_rule", "sub_rule")


def run_monthly_cycles(
    events: DataFrame,
    legacy: DataFrame,
    eligibility: DataFrame,
    output_dir: str,
    params: ParamsLike = None,
) -> DataFrame:
    """Allocate new contracts month by month, upserting the assigned offices into ``legacy``.

    ``events`` must be valid feed events. Each month's ``result`` and ``legacy`` are published
    together under ``output_dir/<yyyy-MM>``. Published months are skipped, so an interrupted
    backfill resumes at the first incomplete month. Returns the union of all monthly results.
    """
    params = as_params(params)
    spark = events.sparkSession
    openings_df = _openings_by_month(events)
    months = openings_df.agg(F.sort_array(F.collect_set("cycle_month"))).first()[0]

    null_outcome_exprs = (f"string(NULL) AS {name}" for name in _OUTCOME_COLUMNS)
    result_dfs = [
        openings_df.limit(0).selectExpr(
            *CONTRACT_COLUMNS, "cycle_month", *null_outcome_exprs
        )
    ]
    for month in months:
        month_dir = f"{output_dir}/{month:%Y-%m}"
        cycle_tables = read_published(spark, month_dir)
        if not cycle_tables:
            contracts_df = openings_df.filter(F.col("cycle_month") == month)
            with temporary_stages(spark):
                cycle_tables = publish(
                    _run_cycle(contracts_df, legacy, eligibility, params), month_dir
                )
        result_dfs.append(cycle_tables["result"])
        legacy = cycle_tables["legacy"]
    return union_all(result_dfs)


def _openings_by_month(events: DataFrame) -> DataFrame:
    """Stage each contract's earliest open event, partitioned by month for partition pruning."""
    open_events_df = events.filter("change_kind = 'open'").select(
        "changed_at", "event_id", *CONTRACT_COLUMNS, "origin_code"
    )
    openings_df = min_row_per_key(open_events_df, ["contract_id"]).select(
        *CONTRACT_COLUMNS,
        "origin_code",
        F.trunc(to_utc_date("changed_at"), "month").alias("cycle_month"),
    )
    path = new_folder(events.sparkSession, "openings")
    openings_df.write.partitionBy("cycle_month").parquet(path)
    return events.sparkSession.read.schema(openings_df.schema).parquet(path)


def _run_cycle(
    contracts: DataFrame,
    legacy: DataFrame,
    eligibility: DataFrame,
    params: AssignParams,
) -> dict[str, DataFrame]:
    allocation = allocate(prepare(contracts, legacy, eligibility, params), params)
    result_df = stage(
        allocation.placements().select(
            *CONTRACT_COLUMNS, "cycle_month", *_OUTCOME_COLUMNS
        ),
        "cycle",
    )
    updated_legacy_df = legacy.join(
        top_office_by_party(result_df, "dest_code"), "party_id", "full"
    ).selectExpr("party_id", "coalesce(office_code, legacy_code) AS legacy_code")
    return {"result": result_df, "legacy": updated_legacy_df}
