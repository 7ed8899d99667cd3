"""Atomic, versioned publishing of a set of tables.

Each version is written to a new numbered directory and then marked complete. Readers use the
latest complete version, so a rerun replaces all outputs at once and a failed run leaves the
previous version current. Versions are never deleted.
"""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from allotra.sources import folders
from allotra.staging import run_concurrently, store


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in folders.children(spark, folder)
        if re.fullmatch(r"v\d{8}", name)
    ]


def next_version(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version. Readers ignore it until it is marked complete."""
    version_numbers = [int(name[1:]) for name in _list_versions(spark, folder)]
    return f"{folder}/v{max(version_numbers, default=0) + 1:08d}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or ``None`` if there is none."""
    paths = (f"{folder}/{name}" for name in reversed(_list_versions(spark, folder)))
    return next((path for path in paths if folders.is_complete(spark, path)), None)


def publish(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables as Parquet, commit them as the current version and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return complete_version(spark, tables, next_version(spark, folder))


def complete_version(
    spark: SparkSession, tables: Mapping[str, DataFrame], version_path: str
) -> dict[str, DataFrame]:
    """Write the remaining tables to a :func:`next_version` path and commit the version."""
    write_jobs = (
        partial(store, df, f"{version_path}/{name}") for name, df in tables.items()
    )
    stored_dfs = run_concurrently(spark, *write_jobs)
    folders.mark_complete(spark, version_path)
    return dict(zip(tables, stored_dfs))


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the current version's tables by name, or an empty dict if nothing is published."""
    version_path = current_version(spark, folder)
    if version_path is None:
        return {}
    names = [
        name
        for name in folders.children(spark, version_path)
        if not name.startswith(("_", "."))
    ]
    return {name: spark.read.parquet(f"{version_path}/{name}") for name in names}
