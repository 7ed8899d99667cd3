"""Validate a published run against the assignment invariants before releasing its export."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.keys import CELL_KEYS, GROUP_KEYS
from allotra.operators.quotas import count_contracts_by_cell
from allotra.sources.publishing import publish, read_published
from allotra.staging import broadcast_if_small, stage, stage_with_metric, union_all


class VerificationResult(NamedTuple):
    """The result of :func:`verify_and_release`."""

    report: DataFrame
    """The ``checked`` and ``violations`` counts for each check."""
    findings: DataFrame
    """The records that failed each check, serialized as JSON."""
    released: bool
    """Whether the export was published with the report."""


def verify_and_release(
    run_folder: str, contracts: DataFrame, quotas: DataFrame, release_folder: str
) -> VerificationResult:
    """Validate a published run against its cleaned input ``contracts`` and ``quotas``.

    The report and findings are published to ``release_folder``. The run's export is included
    only if all checks pass.
    """
    spark = contracts.sparkSession
    run_tables = read_published(spark, run_folder)
    if not run_tables:
        raise FileNotFoundError(f"no run has been published in {run_folder}")

    checks = _build_checks(run_tables, contracts, quotas)
    # Passing rows get a null item and aggregate to one count per check, so one pass feeds both tables.
    check_results = union_all(
        check_df.select(
            F.lit(name).alias("check_name"),
            F.expr("if(ok, NULL, to_json(struct(* EXCEPT (ok))))").alias("item"),
        )
        for name, check_df in checks.items()
    )
    item_counts, finding_count = stage_with_metric(
        check_results.groupBy("check_name", "item").count(), "findings", F.count("item")
    )
    check_names = spark.range(1).select(
        F.explode(F.lit(list(checks))).alias("check_name")
    )
    report = (
        union_all([item_counts, check_names])
        .groupBy("check_name")
        .agg(
            F.expr("coalesce(sum(count), 0) AS checked"),
            F.expr("sum(if(item IS NULL, 0, count)) AS violations"),
        )
    )
    tables = {
        "report": report,
        "findings": item_counts.filter("item IS NOT NULL").drop("count"),
    }
    if not finding_count:
        tables["export"] = run_tables["export"]
    published = publish(tables, release_folder)
    return VerificationResult(
        published["report"], published["findings"], released=not finding_count
    )


def _build_checks(
    run_tables: dict[str, DataFrame], contracts: DataFrame, quotas: DataFrame
) -> dict:
    """Return a DataFrame per check, with one row per checked item and ``ok`` true if it passes."""
    result = run_tables["result"].withColumn("office_code", F.col("dest_code"))
    placed = result.groupBy("contract_id").agg(
        F.count("*").alias("result_rows"),
        F.min("office_code").alias("first_office"),
        F.max("office_code").alias("last_office"),
        F.bool_or(
            (F.col("final_rule") == labels.CONCENTRATION)
            & (F.col("sub_rule") != labels.GROUP_FALLBACK)
        ).alias("concentrated"),
    )
    pending = (
        run_tables["pending"].selectExpr("contract_id", "true AS pending").distinct()
    )
    input_contracts = contracts.selectExpr(
        "contract_id", "party_id", "tracker_flag", "true AS given"
    )
    outcomes = stage(
        input_contracts.join(pending, "contract_id", "left").join(
            placed, "contract_id", "full"
        ),
        "fates",
    )
    input_outcomes = outcomes.filter("given")
    cell_counts = broadcast_if_small(count_contracts_by_cell(result, "office_code"))
    active_cells = quotas.selectExpr(*CELL_KEYS, "true AS ok")

    return {
        "one_destination": outcomes.filter("result_rows IS NOT NULL").selectExpr(
            "contract_id", "result_rows", "result_rows = 1 AS ok"
        ),
        "complete": input_outcomes.selectExpr(
            "contract_id",
            "result_rows",
            "pending",
            "isnull(result_rows) != isnull(pending) AS ok",
        ),
        "within_quota": quotas.join(cell_counts, list(CELL_KEYS), "left").selectExpr(
            *CELL_KEYS,
            "quota_total",
            "contracts",
            "coalesce(contracts, 0) <= quota_total AS ok",
        ),
        "active_destination": result.select("contract_id", *CELL_KEYS).join(
            active_cells, list(CELL_KEYS), "left"
        ),
        "kept_together": input_outcomes.groupBy("party_id", "tracker_flag")
        .agg(
            F.bool_or("concentrated").alias("concentrated"),
            F.expr(
                "count(result_rows) = count(*) AND min(first_office) = max(last_office) AS ok"
            ),
        )
        .filter("concentrated"),
        "summary_totals": run_tables["summary"]
        .selectExpr(*GROUP_KEYS, "dest_code AS office_code", "allocated")
        .join(cell_counts, list(CELL_KEYS), "left")
        .selectExpr("*", "allocated = coalesce(contracts, 0) AS ok"),
    }
