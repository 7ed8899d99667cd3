"""The seven output tables of the stepwise run."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.functions.names import rename_reserved_columns, quoted
from allotra.keys import GROUP_KEYS, MARKET_KEYS
from allotra.operators.lots import join_lots, party_holder_key, split_by_holder_match
from allotra.operators.skew import sort_and_number
from allotra.plans import outputs
from allotra.plans.outputs import RunOutputs, append_columns, extract_struct_fields
from allotra.plans.stepwise_run import Placement, StepwiseInputs
from allotra.staging import run_concurrently, broadcast_if_small, stage

_RULE_COLUMNS = ("final_rule", "sub_rule", "source_rule")
_PLACEMENT_COLUMNS = ("dest_code", "dest_name", *_RULE_COLUMNS)


@dataclass
class StepwiseReports:
    """Output tables of a stepwise allocation, each built on demand."""

    inputs: StepwiseInputs
    shares: DataFrame
    placement: Placement
    stamps: dict[str, Column]

    def all(self) -> RunOutputs:
        """Build all seven tables, first staging the contract outcomes that five of them reuse."""
        self._outcomes = stage(self._outcomes, "outcomes")
        dispersed_df, export_df = run_concurrently(
            self.shares.sparkSession, self.dispersed, self.export
        )
        return RunOutputs(
            self.result(),
            self.audit(),
            self.summary(),
            self.pending(),
            self.unmapped_groups(),
            dispersed_df,
            export_df,
        )

    def result(self) -> DataFrame:
        """Return placed contracts: input columns, then office, rule and run metadata columns."""
        return self._outcomes.filter("dest_code IS NOT NULL")

    def audit(self) -> DataFrame:
        """Return every contract with its outcome, or a ``pending_reason`` if unplaced."""
        reason = F.when(F.isnull("dest_code"), labels.NO_CAPACITY_OR_MAPPING)
        return append_columns(self._outcomes, {"pending_reason": reason})

    def summary(self) -> DataFrame:
        """Return target versus actual share for every cell, including empty cells."""
        return outputs.share_summary(self.inputs.quotas, self.placement.free).select(
            *GROUP_KEYS,
            "dest_code",
            "score",
            "quota_total",
            "total_contracts",
            "allocated",
            "target_pp",
            "real_pp",
            "deviation_pp",
        )

    def pending(self) -> DataFrame:
        """Return the contracts for which no office had capacity."""
        unplaced_df = self._outcomes.filter("dest_code IS NULL").drop(
            *_PLACEMENT_COLUMNS, *self.stamps
        )
        return append_columns(
            unplaced_df, {"reason": F.lit(labels.NO_CAPACITY_OR_MAPPING)}
        )

    def unmapped_groups(self) -> DataFrame:
        """Return the markets that have contracts but no office in either share table."""
        return outputs.unmapped_groups(self.inputs.contracts, self.shares)

    def dispersed(self) -> DataFrame:
        """Return the result rows of parties split across two or more offices."""
        holder_counts_df = (
            self.placement.contracts.dropna(subset=["party_id", "_office_code"])
            .groupBy(
                party_holder_key().alias("holder"),
                F.col("_office_code").alias("office_code"),
            )
            .agg(F.count("*").alias("contracts"))
        )
        split_parties_df = stage(
            outputs.with_holder_totals(holder_counts_df)
            .filter("party_in_office < party_total")
            .withColumnRenamed("office_code", "dest_code"),
            "split-parties",
        )
        dispersed_df = join_lots(
            split_by_holder_match(self.result(), split_parties_df).possible,
            split_parties_df,
            ["dest_code"],
        )
        count_cols = extract_struct_fields("_lot", ["party_total", "party_in_office"])
        return append_columns(dispersed_df, count_cols).drop("_lot")

    def export(self) -> DataFrame:
        """Return result rows whose operating office changed or was null, sorted by ``line_no``."""
        changed_df = self.result().filter("operating_code IS DISTINCT FROM dest_code")
        sort_cols = [
            *GROUP_KEYS,
            F.asc_nulls_last("party_id"),
            "dest_code",
            "contract_id",
        ]
        return sort_and_number(
            outputs.rename_conflicting_columns(changed_df, ["line_no"]),
            sort_cols,
            "line_no",
        )

    @cached_property
    def _outcomes(self) -> DataFrame:
        contracts_df = self.placement.contracts
        office_names_df = self.shares.groupBy(
            *MARKET_KEYS, F.col("office_code").alias("_office_code")
        ).agg(F.max_by("office_name", "tracker_flag").alias("_office_name"))
        is_placed = F.isnotnull("_office_code")
        outcome_cols = {
            "dest_code": F.col("_office_code"),
            "dest_name": F.col("_office_name"),
            **{name: F.col(f"_{name}") for name in _RULE_COLUMNS},
            **{name: F.when(is_placed, value) for name, value in self.stamps.items()},
        }
        input_cols = self.inputs.contracts.columns
        enriched_df = contracts_df.join(
            broadcast_if_small(office_names_df), [*MARKET_KEYS, "_office_code"], "left"
        )
        return enriched_df.select(
            *map(quoted, input_cols), *outcome_cols.values()
        ).toDF(*rename_reserved_columns(input_cols, outcome_cols), *outcome_cols)
