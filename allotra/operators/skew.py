"""Deduplication, joins and row numbering that stay parallel under heavy key skew.

A fleet owner can hold millions of contracts, and one group a third of all contracts. No operation
in this module sends all rows of a key to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.functions.names import to_comparable_sql, quoted
from allotra.staging import broadcast_if_small, shared_folder, stage

# A join key with more rows than this is salted across several tasks.
ROWS_PER_SLICE = 50_000

# Maximum number of hot keys to salt, largest first. Any other key holds less than
# 1 / MAX_SALTED_KEYS of the rows and is joined without salting.
MAX_SALTED_KEYS = 50_000


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, order: Sequence[str] = ()
) -> DataFrame:
    """Keep the smallest row per key, sorting by ``order`` and then the other columns, nulls last.

    ``order`` holds SQL expressions. Partial aggregation reduces duplicate keys before the shuffle.
    Any additional ``aggregates`` over the key's rows are appended as columns.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    sort_exprs = [
        to_comparable_sql(name, dtype) for name, dtype in df.dtypes if name not in keys
    ]
    sort_key = ", ".join(f"isnull({expr}), {expr}" for expr in (*order, *sort_exprs))
    min_row_sql = f"min(struct({sort_key}))"
    if sort_exprs != value_cols:
        min_row_sql = f"min_by(struct({', '.join(value_cols)}), struct({sort_key}))"
    aggregated = df.groupBy(*keys).agg(F.expr(min_row_sql).alias("_best"), *aggregates)
    return aggregated.selectExpr(
        *(name if name in keys else f"_best.{quoted(name)}" for name in df.columns),
        *aggregated.columns[len(keys) + 1 :],
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    *,
    spread_by: Column | str = "contract_id",
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the per-key ``lookup`` table, salting the hot keys.

    ``key_counts`` is a materialized table of the join keys followed by their row count. A hot key's
    lookup rows are replicated once per salt value, and its rows in ``df`` are salted by the hash of
    ``spread_by``. All other keys use salt 0.
    """
    *keys, count_col = key_counts.columns
    hot_keys = F.broadcast(
        key_counts.filter(f"{count_col} > {ROWS_PER_SLICE}")
        .orderBy(F.desc(count_col), *keys)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(*keys, f"int(ceil({count_col} / {ROWS_PER_SLICE})) AS _slices")
    )
    num_salts = F.expr("coalesce(_slices, 1)")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = join_null_safe(side, hot_keys, keys, "left")
        return with_salt_count.withColumn("_slice", salt).drop("_slices")

    return join_null_safe(
        add_salt(df, F.pmod(F.hash(spread_by), num_salts)),
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_slice"],
        how,
    ).drop("_slice")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``row_number()`` over (``keys``, ``order``) as a bigint, without one task per key.

    Rows are range-partitioned, sorted and numbered within each partition. Only the row counts per
    key and partition pass through a window, which yields the offset for each of them.
    ``order`` must be a total ordering within each key.
    """
    partitioned = stage(_range_partition(df, [*keys, *order]), "sorted")
    return _apply_partition_offsets(
        partitioned,
        broadcast_if_small(_partition_offsets(partitioned, keys)),
        output_col,
    )


def sort_and_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows by the total ordering ``order`` and number them from 1, using a single sort.

    Uses a checkpoint because, unlike a Parquet table, it preserves partition order. Only one row
    per shuffle partition is broadcast.
    """
    shared_folder(df.sparkSession)
    partitioned = _range_partition(df, order).checkpoint()
    return _apply_partition_offsets(
        partitioned, F.broadcast(_partition_offsets(partitioned, [])), output_col
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _partition_offsets(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the offset that converts ``_row`` to a row number, per key and partition."""
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last_row")
    )
    running_window = Window.partitionBy(*keys).orderBy("_range")
    return partition_stats.select(
        *keys,
        "_range",
        (F.sum("_rows").over(running_window) - F.col("_last_row")).alias("_shift"),
    )


def _apply_partition_offsets(
    partitioned: DataFrame, offsets: DataFrame, output_col: str
) -> DataFrame:
    return (
        join_null_safe(partitioned, offsets, offsets.columns[:-1])
        .withColumn(output_col, F.expr("_row + _shift"))
        .drop("_range", "_row", "_shift")
    )
