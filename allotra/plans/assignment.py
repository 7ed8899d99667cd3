"""Entry points that clean raw input tables and run an allocation."""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from allotra import labels
from allotra.operators.contracts import clean_contracts, stage_contracts
from allotra.operators.eligibility import (
    build_eligibility,
    clean_eligibility,
    clean_shares,
    clean_valid_offices,
    get_listed_markets,
)
from allotra.operators.legacy import clean_legacy, latest_legacy
from allotra.operators.quotas import rescale_shares
from allotra.params import AssignParams, ParamsLike, as_params, resolve_run_time
from allotra.plans import stepwise_run, wave_run
from allotra.plans.outputs import RunOutputs, stamps
from allotra.plans.stepwise_outputs import StepwiseReports
from allotra.plans.wave_outputs import WaveReports
from allotra.sources.layouts import conform
from allotra.sources.tables import STEPWISE_LAYOUTS
from allotra.staging import PersistFn, run_concurrently, broadcast_if_small, stage


def assign(
    contracts: DataFrame,
    history: DataFrame,
    eligibility: DataFrame,
    params: ParamsLike = None,
) -> RunOutputs:
    """Assign contracts to offices under hard quotas and return the seven output tables.

    Accepts raw inputs: header variants are mapped, text is cleaned, rows are deduplicated,
    and any extra contract columns are passed through.
    """
    return run_waves(contracts, history, eligibility, params).all()


def run_waves(
    contracts: DataFrame,
    history: DataFrame,
    eligibility: DataFrame,
    params: ParamsLike = None,
    columns: Sequence[str] = (),
) -> WaveReports:
    """Run the same allocation as :func:`assign`, but build the output tables on demand.

    Pass ``columns`` to select a subset of contract columns; it must include ``origin_code``.
    """
    params = as_params(params)
    run_time = resolve_run_time(params.processed_at)
    inputs = prepare_raw_inputs(contracts, history, eligibility, params, columns)
    allocation = wave_run.allocate(inputs, params)
    return WaveReports(allocation, get_listed_markets(eligibility), params, run_time)


def prepare_raw_inputs(
    contracts: DataFrame,
    history: DataFrame,
    eligibility: DataFrame,
    params: AssignParams,
    columns: Sequence[str] = (),
    keep: PersistFn = stage,
) -> wave_run.RunInputs:
    """Clean the three raw tables concurrently and derive the inputs for the allocation stages.

    ``keep`` persists the two large tables, ``contracts`` and ``lots``.
    """
    cleaned_dfs = _clean_concurrently(
        clean_contracts(contracts, columns),
        latest_legacy(clean_legacy(history), undated_wins=params.undated_legacy_wins),
        lambda: broadcast_if_small(clean_eligibility(eligibility)),
        keep,
    )
    return wave_run.prepare(*cleaned_dfs, params, keep)


def run_stepwise(
    contracts: DataFrame,
    history: DataFrame,
    valid_offices: DataFrame,
    shares_tracked: DataFrame,
    shares_untracked: DataFrame,
    *,
    processed_at: datetime | None = None,
    algorithm_version: str = labels.STEPWISE_VERSION,
    undated_legacy_wins: bool = False,
    columns: Sequence[str] = (),
) -> StepwiseReports:
    """Clean the five raw inputs and allocate; call ``.all()`` to get the seven output tables.

    Pass ``columns`` to select a subset of contract columns; it must include ``operating_code``.
    """
    run_metadata = stamps(resolve_run_time(processed_at), algorithm_version)
    raw_dfs = (contracts, history, valid_offices, shares_tracked, shares_untracked)
    contracts, history, office_list_df, *shares = map(
        conform, raw_dfs, STEPWISE_LAYOUTS.values()
    )
    offices_df = clean_valid_offices(office_list_df)
    cleaned_shares_df = clean_shares(*shares, offices_df)

    def build_office_tables() -> tuple[DataFrame, DataFrame]:
        staged_shares_df = broadcast_if_small(cleaned_shares_df)
        return staged_shares_df, broadcast_if_small(
            rescale_shares(offices_df, staged_shares_df)
        )

    cleaned_contracts_df, legacy_df, (shares, rescaled_shares_df) = _clean_concurrently(
        clean_contracts(contracts, columns),
        latest_legacy(clean_legacy(history), undated_wins=undated_legacy_wins),
        build_office_tables,
    )
    inputs = stepwise_run.prepare_inputs(
        cleaned_contracts_df, legacy_df, rescaled_shares_df
    )
    return StepwiseReports(inputs, shares, stepwise_run.place_all(inputs), run_metadata)


def eligibility_from_lists(
    valid_offices: DataFrame, shares_tracked: DataFrame, shares_untracked: DataFrame
) -> DataFrame:
    """Build the eligibility input for :func:`assign` from the raw office list and share tables."""
    offices_df = clean_valid_offices(valid_offices)
    return build_eligibility(
        offices_df, clean_shares(shares_tracked, shares_untracked, offices_df)
    )


def _clean_concurrently(
    contracts: DataFrame,
    legacy: DataFrame,
    build_office_tables: Callable[[], Any],
    keep: PersistFn = stage,
) -> list[Any]:
    return run_concurrently(
        contracts.sparkSession,
        lambda: stage_contracts(contracts, keep),
        lambda: stage(legacy.drop("registered_at"), "legacy"),
        build_office_tables,
    )
