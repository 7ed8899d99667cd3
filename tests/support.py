"""Helpers for building test inputs and comparing DataFrames."""

import os
from collections import Counter
from datetime import UTC, datetime
from fractions import Fraction
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from allotra.sources.tables import LAYOUTS
from tests.bruteforce import ReferenceModel

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema. Missing fields are null."""
    types = LAYOUTS[name].types
    return pa.Table.from_pylist(
        rows, pa.schema((k, ARROW_TYPES[v]) for k, v in types.items())
    )


def input_table(spark, name: str, rows: list[dict]):
    """Build a DataFrame with the named input's schema."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to the folder and return its path. Omitted tables are empty."""
    for name in LAYOUTS:
        add_input_file(folder, name, tables.get(name, []))
    return str(folder)


def add_input_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(name, rows), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def contract(contract_id, party_id, flag=1, portfolio="Auto", **overrides) -> dict:
    """Build a raw contract row."""
    group = dict(portfolio=portfolio, region="South", tracker_flag=str(flag))
    return dict(contract_id=contract_id, party_id=party_id, **group) | overrides


def office(code, pct, flag=1, portfolio="Auto", **overrides) -> dict:
    """Build a raw row for any of the office tables."""
    group = dict(portfolio=portfolio, region="South", tracker_flag=flag)
    share = dict(quota_pct=pct, pct_text=None if pct is None else str(pct))
    return (
        dict(office_code=code, office_name=f"Office {code}", **group, **share)
        | overrides
    )


def sample_folder(scale: str = "sf0.001") -> str:
    """Return the path to the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@cache
def model_of(folder: str) -> ReferenceModel:
    """Return the reference model that computes the expected tables for an input folder."""

    class LazyTables(dict):
        def __missing__(self, name):
            return self.setdefault(
                name, pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            )

    return ReferenceModel(LazyTables())


def run_duckdb_query(query: str, folder: str) -> list[dict]:
    """Run a DuckDB query over the folder's input tables and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in LAYOUTS:
            table_path = Path(folder, f"{name}.parquet")
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = conn.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def records(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_shuffle_stats(df) -> list[tuple[str, int]]:
    """Execute a DataFrame and return the schema and number of records written for each shuffle."""

    def walk_shuffles(node):
        name = node.getClass().getSimpleName()
        if name == "ShuffleExchangeExec":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield node.schema().catalogString(), records_written
        elif name == "AdaptiveSparkPlanExec":
            yield from walk_shuffles(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from walk_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from walk_shuffles(node.children().apply(i))

    fresh_df = df.select("*")
    fresh_df.collect()
    return list(walk_shuffles(fresh_df._jdf.queryExecution().executedPlan()))


def count_shuffled_text_rows(df) -> int:
    """Execute a DataFrame and count the rows written by shuffles that include a string column."""
    return sum(
        count for schema, count in collect_shuffle_stats(df) if ":string" in schema
    )


def schema_string(df) -> str:
    """Format a DataFrame's column names and types, in order, as a DDL-style string."""
    return ", ".join(map(" ".join, df.dtypes))


def assert_same_rows(df, expected_schema: str, *expected_results: list[dict]) -> None:
    """Assert the schema and rows (in any order) match, with at most one `processed_at` value."""
    assert schema_string(df) == expected_schema
    actual = records(df)
    columns = [name for name in df.columns if name != "processed_at"]
    assert len({row.get("processed_at") for row in actual} - {None}) <= 1
    actual_counts, *all_expected_counts = (
        Counter(tuple(_comparable(row[name]) for name in columns) for row in rows)
        for rows in (actual, *expected_results)
    )
    for expected_counts in all_expected_counts:
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        assert not extra and not missing, (
            f"{columns}\n{len(extra)} surplus: {sorted(extra, key=repr)[:3]}"
            f"\n{len(missing)} missing: {sorted(missing, key=repr)[:3]}"
        )


def _comparable(value):
    if isinstance(value, Fraction | float):
        return float(f"{float(value):.13g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value
