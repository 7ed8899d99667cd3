"""Normalize and deduplicate contracts, and report rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.functions.names import rename_reserved_columns, to_comparable_sql, quoted
from allotra.functions.parsing import parse_flag, trim_to_null
from allotra.keys import GROUP_KEYS
from allotra.operators.sieve import split_by_key_hash, split_duplicate_candidates
from allotra.operators.skew import join_salted, min_row_per_key
from allotra.sources.layouts import CONTRACTS, conform
from allotra.staging import (
    PersistFn,
    cluster_within_partitions,
    broadcast_if_small,
    stage,
)


def normalize_contracts(raw: DataFrame) -> DataFrame:
    """Trim core columns, parse the flag as 0 or 1 and default the origin to the operating office.

    No rows are dropped, and non-core columns pass through unchanged.
    """
    exprs = {name: trim_to_null(name) for name in CONTRACTS.core}
    exprs["tracker_flag"] = parse_flag(exprs["tracker_flag"])
    exprs["origin_code"] = F.coalesce(exprs["origin_code"], exprs["operating_code"])
    exprs["origin_name"] = F.coalesce(exprs["origin_name"], exprs["operating_name"])
    return conform(raw, CONTRACTS).withColumns(exprs)


def clean_contracts(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one normalized row per contract ID, independent of input order and duplicates.

    Keeps the minimum row per ID, comparing columns from left to right. If ``columns`` is given,
    columns to the right of those requested cannot affect the result and are not read.
    """
    normalized = normalize_contracts(raw).filter("contract_id IS NOT NULL")
    if not columns:
        return _dedup_by_id(normalized)
    last_index = max(map(normalized.columns.index, ("contract_id", *columns)))
    pruned = normalized.select(*map(quoted, normalized.columns[: last_index + 1]))
    return _dedup_by_id(pruned).select(*map(quoted, columns))


def _dedup_by_id(df: DataFrame) -> DataFrame:
    """Keep the minimum row per contract ID. For unique IDs, only the ID's hash is shuffled."""
    candidates, unique = split_duplicate_candidates(df, ["contract_id"])
    return unique.union(min_row_per_key(candidates, ["contract_id"]))


def stage_contracts(contracts: DataFrame, persist_fn: PersistFn = stage) -> DataFrame:
    """Stage cleaned contracts, clustered by group and origin within each partition."""
    cluster_keys = [
        name for name in (*GROUP_KEYS, "origin_code") if name in contracts.columns
    ]
    return persist_fn(cluster_within_partitions(contracts, *cluster_keys), "contracts")


def get_rejected_contracts(raw: DataFrame) -> DataFrame:
    """Return the normalized rows that :func:`clean_contracts` drops, each with a ``reason``.

    The reason is ``missing_id``, ``repeated_row`` for an exact duplicate of the retained row, or
    ``conflicting_row`` for a row with the same ID but different values.
    """
    normalized = normalize_contracts(raw)
    flagged_ids = broadcast_if_small(
        normalized.groupBy("contract_id")
        .count()
        .filter("count > 1 OR contract_id IS NULL")
    )
    id_hash = F.xxhash64("contract_id")
    candidates = split_by_key_hash(
        normalized, id_hash, flagged_ids.select(id_hash)
    ).possible
    # Exact duplicates differ only in their input location, so salt by partition ID. A unique row
    # ID then distinguishes the retained row from its duplicates.
    candidates = join_salted(
        candidates,
        flagged_ids,
        flagged_ids,
        spread_by=F.spark_partition_id(),
        how="semi",
    )
    candidates = stage(
        candidates.withColumn("_serial", F.monotonically_increasing_id()), "rivals"
    )

    row_struct = f"struct({', '.join(to_comparable_sql(name, dtype) for name, dtype in normalized.dtypes)})"
    retained = min_row_per_key(candidates, ["contract_id"]).selectExpr(
        "contract_id", "_serial AS _kept_serial", f"{row_struct} AS _kept_values"
    )
    reason = f"""
        CASE WHEN contract_id IS NULL THEN 'missing_id'
             WHEN {row_struct} = _kept_values THEN 'repeated_row'
             ELSE 'conflicting_row' END AS reason
    """
    return (
        join_salted(candidates, retained, flagged_ids, spread_by="_serial")
        .filter("contract_id IS NULL OR _serial != _kept_serial")
        .selectExpr(*map(quoted, normalized.columns), reason)
        .toDF(*rename_reserved_columns(normalized.columns, ["reason"]), "reason")
    )
