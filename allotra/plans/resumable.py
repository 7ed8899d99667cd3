"""The main run, checkpointed after every stage so that long runs can resume after a failure."""

import json
import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from allotra.operators.eligibility import get_listed_markets
from allotra.params import ParamsLike, as_params, resolve_run_time
from allotra.plans.assignment import prepare_raw_inputs
from allotra.plans.outputs import RunOutputs
from allotra.plans.wave_outputs import WaveReports
from allotra.plans.wave_run import STAGES, Allocation, RunInputs, StageResult
from allotra.sources.publishing import (
    complete_version,
    next_version,
    publish,
    read_published,
)
from allotra.staging import broadcast_if_small, store, temporary_stages

log = logging.getLogger(__name__)


class ResumableRun:
    """A single attempt at the run checkpointed in ``run_dir``.

    :meth:`start` persists the cleaned inputs, so a later attempt needs only the directory and
    the same parameters. Inputs, stages and outputs are each published atomically; partial writes
    from a failed attempt are ignored and recomputed. The result's ``attempt`` column records
    which attempt placed each contract.
    """

    def __init__(self, spark: SparkSession, run_dir: str, params: ParamsLike = None):
        self._spark = spark
        self._folder = run_dir
        self._params = as_params(params)
        self._settings = json.loads(json.dumps(asdict(self._params), default=str))
        self._saved = self._read("inputs")
        self._stages: list[StageResult] = []
        self._attempt = 1
        if self.started:
            self._restore()

    @property
    def started(self) -> bool:
        """Whether the inputs have been persisted by this attempt or an earlier one."""
        return bool(self._saved)

    @property
    def output(self) -> str:
        """The directory where the outputs are published."""
        return f"{self._folder}/outputs"

    def start(
        self, contracts: DataFrame, history: DataFrame, eligibility: DataFrame
    ) -> None:
        """Clean and persist the raw inputs. No-op if the run has already started."""
        if self.started:
            return
        run_time = resolve_run_time(self._params.processed_at).isoformat()
        version_dir = next_version(self._spark, f"{self._folder}/inputs")
        persisted_tables = {}

        def persist_table(df: DataFrame, name: str) -> DataFrame:
            persisted_tables[name] = store(df, f"{version_dir}/{name}")
            return persisted_tables[name]

        with temporary_stages(self._spark):
            inputs = prepare_raw_inputs(
                contracts, history, eligibility, self._params, keep=persist_table
            )
            tables = {
                "eligibility": inputs.eligibility,
                "quotas": inputs.quotas,
                "markets": get_listed_markets(eligibility),
                "run": self._record(
                    settings=json.dumps(self._settings), started=run_time
                ),
            }
            self._saved = persisted_tables | complete_version(
                self._spark, tables, version_dir
            )

    def advance(self, through_stage: int = len(STAGES)) -> Allocation:
        """Run and checkpoint the remaining stages up to ``through_stage`` (1-based, inclusive)."""
        inputs = self._inputs()
        for run_stage in STAGES[len(self._stages) : through_stage]:
            stage_number = len(self._stages) + 1
            log.info("attempt %d runs stage %d", self._attempt, stage_number)
            with temporary_stages(self._spark):
                result = run_stage(inputs, self._params, self._stages)
                tables = {
                    **result._asdict(),
                    "placed": result.placed.withColumn("attempt", F.lit(self._attempt)),
                    "run": self._record(attempt=self._attempt),
                }
                self._keep(publish(tables, f"{self._folder}/stage-{stage_number}"))
        return Allocation(inputs, tuple(self._stages), details=("attempt",))

    def finish(self) -> RunOutputs:
        """Complete the run and publish its outputs, or return them if already published."""
        published_tables = read_published(self._spark, self.output)
        if not published_tables:
            allocation = self.advance()
            run_time = datetime.fromisoformat(self._facts(self._saved).started)
            reports = WaveReports(
                allocation, self._saved["markets"], self._params, run_time
            )
            with temporary_stages(self._spark):
                published_tables = publish(reports.all()._asdict(), self.output)
        return RunOutputs(**published_tables)

    def _restore(self) -> None:
        saved_settings = json.loads(self._facts(self._saved).settings)
        if saved_settings != self._settings:
            raise ValueError(
                f"the run in {self._folder} has other parameters: {saved_settings}"
            )
        while checkpoint := self._read(f"stage-{len(self._stages) + 1}"):
            self._keep(checkpoint)
            self._attempt = self._facts(checkpoint).attempt + 1

    def _inputs(self) -> RunInputs:
        if not self.started:
            raise RuntimeError(f"no run has been started in {self._folder}")
        saved_inputs = self._saved
        lookup_dfs = (
            broadcast_if_small(saved_inputs[name]) for name in ("eligibility", "quotas")
        )
        return RunInputs(saved_inputs["contracts"], saved_inputs["lots"], *lookup_dfs)

    def _keep(self, checkpoint: dict[str, DataFrame]) -> None:
        self._stages.append(
            StageResult(*(checkpoint[name] for name in StageResult._fields))
        )

    def _read(self, subdir: str) -> dict[str, DataFrame]:
        return read_published(self._spark, f"{self._folder}/{subdir}")

    def _record(self, **metadata: str | int) -> DataFrame:
        columns = (F.lit(value).alias(name) for name, value in metadata.items())
        return self._spark.range(1, numPartitions=1).select(*columns)

    @staticmethod
    def _facts(checkpoint: dict[str, DataFrame]) -> Row:
        return checkpoint["run"].first()
