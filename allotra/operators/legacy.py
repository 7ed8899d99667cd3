"""Clean the placement history and find each party's most recent office."""

from pyspark.sql import Column, DataFrame

from allotra.functions.parsing import parse_utc_time, trim_to_null
from allotra.operators.skew import min_row_per_key
from allotra.sources.layouts import LEGACY, conform


def clean_legacy(raw: DataFrame) -> DataFrame:
    """Trim core columns and parse timestamps as UTC (null if invalid). No rows are dropped."""
    exprs = {name: trim_to_null(name) for name in LEGACY.core}
    exprs["registered_at"] = parse_utc_time(exprs["registered_at"])
    return conform(raw, LEGACY).withColumns(exprs)


def latest_legacy(
    history: DataFrame, *aggregates: Column, undated_wins: bool = False
) -> DataFrame:
    """Return ``legacy_code`` and ``registered_at`` from each party's latest cleaned history row.

    Null timestamps rank last, or first with ``undated_wins``; ties go to the smallest code. Extra
    ``aggregates`` over the party's rows are appended. Supports batch and streaming DataFrames.
    """
    newest_first = ["-unix_micros(registered_at)"]
    return min_row_per_key(
        history.filter("party_id IS NOT NULL").select(
            "party_id", "legacy_code", "registered_at"
        ),
        ["party_id"],
        *aggregates,
        order=(
            ["isnotnull(registered_at)", *newest_first]
            if undated_wins
            else newest_first
        ),
    )
