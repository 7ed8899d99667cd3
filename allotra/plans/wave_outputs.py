"""The seven output tables of a wave run."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra import labels
from allotra.functions.names import quoted
from allotra.keys import CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.eligibility import get_office_names
from allotra.params import AssignParams
from allotra.plans import outputs
from allotra.plans.outputs import RunOutputs, append_columns, extract_struct_fields
from allotra.plans.wave_run import Allocation
from allotra.staging import stage

_AUDIT_COLUMNS = (*CONTRACT_COLUMNS, "origin_code", "origin_name")


@dataclass
class WaveReports:
    """Builds the output tables of an allocation on demand.

    ``markets`` lists the portfolio and region pairs that count as mapped.
    """

    allocation: Allocation
    markets: DataFrame
    params: AssignParams
    processed_at: datetime

    def all(self) -> RunOutputs:
        """Build all seven tables, first materializing the contract-lot join that five share."""
        self._outcomes = stage(self._outcomes, "outcomes")
        return RunOutputs(
            self.result(),
            self.audit(),
            self.summary(),
            _with_reason(self._outcomes.filter("_lot.dest_code IS NULL").drop("_lot")),
            self.unmapped_groups(),
            self.dispersed(),
            self.export(),
        )

    def result(self) -> DataFrame:
        """Return the placed contracts with office, rule and run metadata columns appended."""
        return self._placed().drop("_lot")

    def audit(self) -> DataFrame:
        """Return every contract with its outcome, followed by extra input columns as ``orig_*``."""
        is_uncovered = F.col("_lot.uncovered")
        is_placed_or_uncovered = F.col("_lot.dest_code").isNotNull() | is_uncovered
        extra_columns = [
            name
            for name in self._outcomes.columns
            if name not in (*_AUDIT_COLUMNS, "_lot")
        ]
        return self._outcomes.select(
            *_AUDIT_COLUMNS,
            *self.allocation.placement.values(),
            F.when(is_uncovered, labels.NO_COVERING_OFFICE).alias(
                "not_concentrated_reason"
            ),
            *(
                F.when(is_placed_or_uncovered, value).alias(name)
                for name, value in self.stamps.items()
            ),
            *(F.col(quoted(name)).alias(f"orig_{name}") for name in extra_columns),
        )

    def summary(self) -> DataFrame:
        """Compare each cell's target and actual share, and flag whether it is within tolerance."""
        inputs = self.allocation.inputs
        cells = outputs.share_summary(inputs.quotas, self.allocation.free)
        if not self.params.summarize_empty_cells:
            cells = cells.filter("allocated > 0")
        return cells.join(
            get_office_names(inputs.eligibility), "dest_code", "left"
        ).select(
            *GROUP_KEYS,
            "dest_code",
            "dest_name",
            "allocated",
            "quota_total",
            "total_contracts",
            "target_pp",
            "real_pp",
            "deviation_pp",
            (F.abs("deviation_pp") <= self.params.tolerance_pp).alias(
                "within_tolerance"
            ),
        )

    def pending(self) -> DataFrame:
        """Return the contracts that no stage placed."""
        return _with_reason(self.allocation.pending())

    def unmapped_groups(self) -> DataFrame:
        """Return the markets that have contracts but are missing from the office tables."""
        return outputs.unmapped_groups(self.allocation.inputs.contracts, self.markets)

    def dispersed(self) -> DataFrame:
        """Return the result rows of parties split across two or more offices."""
        dispersed_contracts = self._placed().filter(
            "_lot.party_in_office < _lot.party_total"
        )
        count_columns = extract_struct_fields(
            "_lot", ["party_total", "party_in_office"]
        )
        return append_columns(dispersed_contracts, count_columns).drop("_lot")

    def export(self) -> DataFrame:
        """Return the result rows whose destination office differs from their origin."""
        if self.params.export_unknown_origin:
            return self.result().filter("origin_code IS DISTINCT FROM dest_code")
        return self.result().filter("origin_code != dest_code")

    @cached_property
    def stamps(self) -> dict[str, Column]:
        """The run metadata columns ``processed_at`` and ``algorithm_version``."""
        return outputs.stamps(self.processed_at, self.params.algorithm_version)

    @cached_property
    def _outcomes(self) -> DataFrame:
        return self.allocation.outcomes

    def _placed(self) -> DataFrame:
        placed = self._outcomes.filter("_lot.dest_code IS NOT NULL")
        return append_columns(placed, self.allocation.placement | self.stamps)


def _with_reason(pending: DataFrame) -> DataFrame:
    return append_columns(pending, {"reason": F.lit(labels.QUOTA_REACHED)})
