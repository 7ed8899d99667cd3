"""Materialize intermediate results so that they survive executor loss.

All staged data is stored under the shared directory configured in ``spark.checkpoint.dir``.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from allotra.sources import folders

# Maximum size of a broadcast lookup table, measured as serialized JSON.
BROADCAST_BYTES = 16 * 2**20

# Approximate maximum rows per task when the partition count is derived from the row count.
ROWS_PER_TASK = 500_000

# Persists a DataFrame under a name and reads it back, like :func:`stage`.
PersistFn = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="allotra-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared checkpoint directory."""
    path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    _staged_in_scope.get([]).append(path)
    return path


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by :func:`new_folder` within the block.

    Use this when the final output is written elsewhere, such as a published run or a micro-batch.
    """
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value and restore the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection and accumulate over a long job.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP, "true")


def non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Clone the session with AQE disabled, so a query is planned once and runs as a single job.

    Intended for iterative steps with known data sizes, which gain nothing from adaptive execution.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def num_partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses cores evenly, with at most ``ROWS_PER_TASK`` rows each."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return parallelism * max(math.ceil(rows / ROWS_PER_TASK / parallelism), 1)


def cluster_within_partitions(table: DataFrame, *columns: Column | str) -> DataFrame:
    """Sort each partition by the hash of ``columns`` to cluster equal values before writing.

    This improves compression in both the output files and downstream shuffles.
    """
    return table.sortWithinPartitions(F.hash(*columns)) if columns else table


def store(table: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def store_with_metric(
    table: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Write a table and compute an aggregate metric over it in the same pass."""
    observation = Observation()
    stored_df = store(table.observe(observation, metric.alias("measure")), path)
    return stored_df, observation.get["measure"]


def stage(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table as Parquet, truncating its lineage and allowing column pruning."""
    return store(table, new_folder(table.sparkSession, purpose))


def stage_with_metric(
    table: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Stage a table and compute an aggregate metric over it in the same pass."""
    return store_with_metric(table, new_folder(table.sparkSession, purpose), metric)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if its measured size is within the threshold.

    A table larger than ``BROADCAST_BYTES`` stays partitioned and uses a regular shuffle join.
    """
    shared_folder(table.sparkSession)
    observation = Observation()
    size_metric = F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0) AS bytes")
    checkpointed_df = table.observe(observation, size_metric).checkpoint()
    return (
        F.broadcast(checkpointed_df.coalesce(1))
        if observation.get["bytes"] <= BROADCAST_BYTES
        else checkpointed_df
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
