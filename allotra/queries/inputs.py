"""Load and clean the input tables used by the queries."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from allotra.keys import MARKET_KEYS
from allotra.operators import contracts, eligibility, legacy, quotas
from allotra.plans import stepwise_run
from allotra.sources.publishing import publish
from allotra.sources.tables import read_table
from allotra.staging import (
    run_concurrently,
    broadcast_if_small,
    new_folder,
    temporary_stages,
)


class Inputs:
    """Loads and cleans a folder's tables on demand. Use one instance per query."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return read_table(self._spark, self._folder, table_name)

    def contracts(self, *columns: str) -> DataFrame:
        """Return cleaned, deduplicated contracts. Pass ``columns`` to process only those columns."""
        return contracts.clean_contracts(self.raw("contract_base"), columns)

    def stored_contracts(self, *columns: str) -> DataFrame:
        """Materialize :meth:`contracts` for queries that read them more than once."""
        return contracts.stage_contracts(self.contracts(*columns))

    def history(self) -> DataFrame:
        """Return the cleaned placement history."""
        return legacy.clean_legacy(self.raw("legacy_history"))

    def legacy(self) -> DataFrame:
        """Return the latest office for each party."""
        return legacy.latest_legacy(self.history())

    def offices(self) -> DataFrame:
        """Return the cleaned list of valid offices."""
        return eligibility.clean_valid_offices(self.raw("valid_offices"))

    def shares(self) -> DataFrame:
        """Combine the two share tables, reading the office list only if a market key is missing."""
        tables = [self.raw("shares_tracked"), self.raw("shares_untracked")]
        has_market_keys = all(
            set(MARKET_KEYS) <= set(table.columns) for table in tables
        )
        return eligibility.clean_shares(
            *tables, None if has_market_keys else self.offices()
        )

    @cached_property
    def eligibility(self) -> DataFrame:
        """The manually maintained eligibility table, cleaned and broadcast if small."""
        return broadcast_if_small(
            eligibility.clean_eligibility(self.raw("office_eligibility"))
        )

    @cached_property
    def rescaled(self) -> DataFrame:
        """The rescaled shares of the active offices, broadcast if small."""
        return broadcast_if_small(quotas.rescale_shares(self.offices(), self.shares()))

    def with_eligibility(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the materialized contracts and the eligibility table, cleaned concurrently."""
        contracts_df, eligibility_df = run_concurrently(
            self._spark,
            lambda: self.stored_contracts(*columns),
            lambda: self.eligibility,
        )
        return contracts_df, eligibility_df

    def with_quotas(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the materialized contracts and their quotas, based on the eligibility table."""
        contracts_df, eligibility_df = self.with_eligibility(*columns)
        return contracts_df, broadcast_if_small(
            quotas.cell_quotas(eligibility_df, quotas.group_totals(contracts_df))
        )

    def with_score_quotas(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the materialized contracts and their quotas, based on the rescaled shares."""
        contracts_df, shares_df = run_concurrently(
            self._spark, lambda: self.stored_contracts(*columns), lambda: self.rescaled
        )
        return contracts_df, broadcast_if_small(
            quotas.quotas_by_score(shares_df, quotas.group_totals(contracts_df))
        )

    def for_stepwise_run(self, *columns: str) -> stepwise_run.StepwiseInputs:
        """Prepare the inputs for all layers of the stepwise run."""
        contracts_df, shares_df = run_concurrently(
            self._spark, lambda: self.stored_contracts(*columns), lambda: self.rescaled
        )
        return stepwise_run.prepare_inputs(contracts_df, self.legacy(), shares_df)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder under the shared directory."""
    return output or new_folder(spark, "output")


def build_and_publish(
    spark: SparkSession,
    output: str | None,
    table_name: str,
    build_table: Callable[[], DataFrame],
) -> DataFrame:
    """Build and publish a table, clean up its staging data, and return the published copy."""
    folder = output_folder(spark, output)
    with temporary_stages(spark):
        return publish({table_name: build_table()}, folder)[table_name]
