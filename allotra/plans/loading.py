"""Load the five operational files into typed tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.functions.clock import to_utc_date
from allotra.functions.parsing import parse_percent, parse_utc_time, trim_to_null
from allotra.plans.assignment import eligibility_from_lists
from allotra.sources.publishing import publish
from allotra.sources.tables import OFFICE_INPUTS, OPERATIONAL_INPUTS, read_tables
from allotra.staging import union_all

# Maps an input name to the string column to convert and its parser.
_COLUMN_PARSERS = {
    "legacy_history": ("registered_at", lambda text: to_utc_date(parse_utc_time(text))),
    "shares_tracked": ("pct_text", parse_percent),
    "shares_untracked": ("pct_text", parse_percent),
}


class LoadResult(NamedTuple):
    """The published tables and load report returned by :func:`load_input_folder`."""

    tables: dict[str, DataFrame]
    """The five inputs and ``eligibility``, keyed by name."""
    report: DataFrame
    """One row per table with its ``row_count`` and ``coerced_values`` (parse failure count)."""


def load_input_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files: Mapping[str, str] | None = None,
) -> LoadResult:
    """Parse dates and percentages, then publish the inputs and the derived eligibility table.

    Unparseable values are coerced to null and their rows are kept; nothing else is cleaned.
    """
    raw_tables = dict(
        zip(
            OPERATIONAL_INPUTS, read_tables(spark, input_dir, OPERATIONAL_INPUTS, files)
        )
    )
    typed_tables = {
        **raw_tables,
        "eligibility": eligibility_from_lists(
            *(raw_tables[name] for name in OFFICE_INPUTS)
        ),
    }
    count_dfs = []
    for name, (column, parse) in _COLUMN_PARSERS.items():
        trimmed_col = trim_to_null(column)
        typed_tables[name] = raw_tables[name].withColumn(column, parse(trimmed_col))
        unparseable_df = raw_tables[name].filter(
            trimmed_col.isNotNull() & parse(trimmed_col).isNull()
        )
        count_dfs.append(_count_rows(unparseable_df, name, "coerced_values"))

    published_tables = publish(typed_tables, output_dir)
    count_dfs += [
        _count_rows(df, name, "row_count") for name, df in published_tables.items()
    ]
    report_df = (
        union_all(count_dfs)
        .fillna(0)
        .groupBy("input_name")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "coerced_values")))
    )
    return LoadResult(published_tables, report_df)


def _count_rows(df: DataFrame, input_name: str, metric_name: str) -> DataFrame:
    return df.agg(
        F.lit(input_name).alias("input_name"), F.count("*").alias(metric_name)
    )
