"""Hand-made contract sheets, each with its own headers, brought into the one contract schema.

A sheet arrives as lines: (``sheet_id``, ``line_no``, ``texts``), line 0 being its header.
"""

from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.functions import names
from allotra.operators.contracts import normalize_contracts
from allotra.operators.skew import join_salted
from allotra.sources.layouts import CONTRACT_HEADERS
from allotra.staging import broadcast_if_small

# Ship the slug rule with the job, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(names)


class StandardizedSheets(NamedTuple):
    """What :func:`standardize_sheets` made of the uploads."""

    contracts: DataFrame
    """Per line of a sheet with a header: the normalized core columns, the rest as ``extras``."""
    problems: DataFrame
    """The sheets that yield no contracts, with their number of ``lines`` and the ``problem``."""


def header_map(lines: DataFrame) -> DataFrame:
    """Per sheet and header position: the ``slug``, and the core column that it feeds, if any.

    A core column takes one position per sheet: that of its best slug, and among equals the last.
    """
    meanings = ", ".join(
        f"'{slug}', struct('{column}' AS name, {rank} AS rank)"
        for column, slugs in CONTRACT_HEADERS.items()
        for rank, slug in enumerate(slugs)
    )
    best_first = Window.partitionBy("sheet_id", "meaning.name").orderBy(
        "meaning.rank", F.desc("column_no")
    )
    return (
        lines.where("line_no = 0")
        .dropDuplicates(["sheet_id"])
        .selectExpr("sheet_id", "posexplode(texts) AS (position, header)")
        .selectExpr("sheet_id", "position + 1 AS column_no", "header")
        .withColumn("slug", _slugify_headers("header"))
        .withColumn("meaning", F.expr(f"try_element_at(map({meanings}), slug)"))
        .withColumn(
            "target",
            F.when(F.row_number().over(best_first) == 1, F.col("meaning.name")),
        )
        .drop("meaning")
    )


def standardize_sheets(lines: DataFrame) -> StandardizedSheets:
    """Read every line by its own sheet's headers. Resent lines count once."""
    positions = (
        header_map(lines)
        .where("target IS NOT NULL")
        .groupBy("sheet_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(target, column_no))) AS positions"
            )
        )
    )
    sheets = broadcast_if_small(
        lines.groupBy("sheet_id")
        .agg(F.count("*").alias("lines"), F.expr("bool_or(line_no = 0) AS has_header"))
        .join(positions, "sheet_id", "left")
        .withColumn("positions", F.expr("coalesce(positions, map())"))
    )
    body = lines.where("line_no != 0").dropDuplicates(["sheet_id", "line_no"])
    laid_out = join_salted(
        body, sheets, sheets.select("sheet_id", "lines"), spread_by="line_no"
    )
    raw = laid_out.where("has_header").selectExpr(
        "sheet_id",
        "line_no",
        *(
            f"try_element_at(texts, positions['{name}']) AS {name}"
            for name in CONTRACT_HEADERS
        ),
        """filter(
            coalesce(texts, array()),
            (text, position) -> NOT array_contains(map_values(positions), position + 1)
        ) AS extras""",
    )
    problems = sheets.where("positions['contract_id'] IS NULL").selectExpr(
        "sheet_id",
        "lines",
        "if(has_header, 'no_contract_id_column', 'no_header_line') AS problem",
    )
    return StandardizedSheets(normalize_contracts(raw), problems)


def _slugify_headers(column: str) -> Column:
    """Unicode decomposition has no built-in, so header lines (and only those) visit Python."""
    slug = names.slug

    @F.pandas_udf("string")
    def slugs(headers: pd.Series) -> pd.Series:
        known = {header: slug(header) for header in headers.dropna().unique()}
        return pd.Series(map(known.get, headers), dtype=object)

    return slugs(column)
