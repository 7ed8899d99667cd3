"""Individual run reports. Each reruns the allocation and builds only the table it returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from allotra.analytics import outcomes
from allotra.keys import (
    MARKET_KEYS,
    CONTRACT_COLUMNS_WITH_OPERATOR,
    CONTRACT_COLUMNS_WITH_ORIGIN,
)
from allotra.operators.eligibility import get_listed_markets
from allotra.plans import outputs
from allotra.plans.assignment import eligibility_from_lists, run_stepwise, run_waves
from allotra.plans.stepwise_outputs import StepwiseReports
from allotra.plans.verification import verify_and_release
from allotra.plans.wave_outputs import WaveReports
from allotra.queries.inputs import Inputs, output_folder, build_and_publish
from allotra.sources.handover import read_handover, write_handover
from allotra.sources.publishing import publish
from allotra.sources.tables import (
    MAIN_INPUTS,
    OPERATIONAL_INPUTS,
    read_stepwise_inputs,
    read_tables,
)
from allotra.staging import run_concurrently, temporary_stages


def main_run(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> WaveReports:
    """Run the main allocation with defaults, keeping the given contract columns (all if empty)."""
    return run_waves(*read_tables(spark, folder, MAIN_INPUTS), columns=columns)


def stepwise_run(
    spark: SparkSession, folder: str, columns: Sequence[str] = ()
) -> StepwiseReports:
    """Run the stepwise allocation, keeping the given contract columns (all if empty)."""
    return run_stepwise(*read_stepwise_inputs(spark, folder), columns=columns)


def assignment_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each contract with its main run outcome and any concentration failure reason."""
    return build_and_publish(
        spark, output, "audit", lambda: main_run(spark, folder).audit()
    )


def assignment_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return target vs. actual share and the tolerance check for each non-empty quota cell."""
    return build_and_publish(
        spark,
        output,
        "summary",
        lambda: main_run(spark, folder, CONTRACT_COLUMNS_WITH_ORIGIN).summary(),
    )


def pending_contracts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the contracts that the main run could not assign, for manual handling."""
    return build_and_publish(
        spark, output, "pending", lambda: main_run(spark, folder).pending()
    )


def unmapped_groups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return (portfolio, region) pairs that have contracts but no row in the eligibility table."""
    inputs = Inputs(spark, folder)
    markets_df = get_listed_markets(inputs.raw("office_eligibility"))
    unmapped_df = outputs.unmapped_groups(inputs.contracts(*MARKET_KEYS), markets_df)
    return build_and_publish(spark, output, "unmapped_groups", lambda: unmapped_df)


def dispersed_parties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the contracts of parties that the main run split across multiple offices."""
    return build_and_publish(
        spark, output, "dispersed", lambda: main_run(spark, folder).dispersed()
    )


def export_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the contracts that the main run reassigns to another office."""
    return build_and_publish(
        spark, output, "export", lambda: main_run(spark, folder).export()
    )


def office_handover(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each office's incoming and outgoing contracts as CSV and return the written rows."""
    handover_dir = output_folder(spark, output)
    with temporary_stages(spark):
        run = main_run(
            spark, folder, [*CONTRACT_COLUMNS_WITH_ORIGIN, "balance_cents", "note"]
        )
        write_handover(run.export(), handover_dir)
    return read_handover(spark, handover_dir)


def verify_assignment(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the main run, validate the stored tables and return the verification report.

    The export is released only if every invariant holds.
    """
    output_dir = output_folder(spark, output)
    run = main_run(spark, folder)
    publish(run.all()._asdict(), f"{output_dir}/run")
    inputs = run.allocation.inputs
    verification = verify_and_release(
        f"{output_dir}/run", inputs.contracts, inputs.quotas, f"{output_dir}/release"
    )
    return verification.report


def capacity_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quota consumed per cell by each stage of the main run."""
    return main_run(spark, folder, CONTRACT_COLUMNS_WITH_ORIGIN).allocation.ledger()


def refused_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offers refused in the main run, per contract, with the refusal reason."""
    return main_run(
        spark, folder, CONTRACT_COLUMNS_WITH_ORIGIN
    ).allocation.refused_offers()


def rule_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contract count, party count and balance assigned by each rule, per portfolio."""
    run = main_run(spark, folder, [*CONTRACT_COLUMNS_WITH_ORIGIN, "balance_cents"])
    return outcomes.summarize_placements_by_rule(run.allocation.placements())


def office_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return contract and balance totals by origin and destination office."""
    run = main_run(spark, folder, [*CONTRACT_COLUMNS_WITH_ORIGIN, "balance_cents"])
    return outcomes.summarize_office_transfers(run.allocation.placements())


def party_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the main run kept each party in a single office and in its legacy office."""
    lots_df = main_run(spark, folder, CONTRACT_COLUMNS_WITH_ORIGIN).allocation.decided
    return outcomes.summarize_party_outcomes(lots_df)


def pending_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root cause for each contract that the main run left pending."""
    return outcomes.diagnose_pending_contracts(
        main_run(spark, folder, CONTRACT_COLUMNS_WITH_ORIGIN).allocation
    )


def stepwise_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the stepwise audit and pending tables, and return each contract with its outcome."""
    output_dir = output_folder(spark, output)
    with temporary_stages(spark):
        run = stepwise_run(spark, folder)
        return publish({"audit": run.audit(), "pending": run.pending()}, output_dir)[
            "audit"
        ]


def stepwise_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return target vs. actual share for every quota cell after the stepwise run."""
    return build_and_publish(
        spark,
        output,
        "summary",
        lambda: stepwise_run(spark, folder, CONTRACT_COLUMNS_WITH_OPERATOR).summary(),
    )


def stepwise_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return contracts the stepwise run moves from their operating office, sorted and numbered."""
    return build_and_publish(
        spark, output, "export", lambda: stepwise_run(spark, folder).export()
    )


def stepwise_dispersed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the contracts of parties that the stepwise run split across multiple offices."""
    return build_and_publish(
        spark, output, "dispersed", lambda: stepwise_run(spark, folder).dispersed()
    )


def stepwise_unmapped(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return (portfolio, region) pairs that have contracts but no office in either share table."""
    inputs = Inputs(spark, folder)
    unmapped_df = outputs.unmapped_groups(
        inputs.contracts(*MARKET_KEYS), inputs.shares()
    )
    return build_and_publish(spark, output, "unmapped_groups", lambda: unmapped_df)


def compare_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts whose wave and stepwise outcomes differ on the same inputs."""
    contracts_df, history_df, *office_dfs = read_tables(
        spark, folder, OPERATIONAL_INPUTS
    )
    eligibility_df = eligibility_from_lists(*office_dfs)
    results = run_concurrently(
        spark,
        lambda: run_waves(
            contracts_df,
            history_df,
            eligibility_df,
            columns=CONTRACT_COLUMNS_WITH_ORIGIN,
        ).result(),
        lambda: stepwise_run(spark, folder, CONTRACT_COLUMNS_WITH_OPERATOR).result(),
    )
    return outcomes.compare_flows(*results)
