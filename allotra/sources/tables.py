"""Read input tables by name from files, from the session catalog, or as a stream."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from allotra.sources import folders, layouts

LAYOUTS = {
    "contract_base": layouts.CONTRACTS,
    "legacy_history": layouts.LEGACY,
    "office_eligibility": layouts.ELIGIBILITY,
    "valid_offices": layouts.VALID_OFFICES,
    "shares_tracked": layouts.SHARES,
    "shares_untracked": layouts.SHARES,
    "contract_feed": layouts.FEED,
    "sheet_lines": layouts.SHEET_LINES,
}

# If a table has several office headers, the stepwise run prefers those of the operating office.
_PREFERRED_OPERATING_HEADERS = {
    "office_code": "cod_escritorio",
    "office_name": "escritorio",
}
STEPWISE_LAYOUTS = {
    "contract_base": layouts.CONTRACTS,
    "legacy_history": layouts.LEGACY.preferring(legacy_code="cod_escritorio"),
    "valid_offices": layouts.VALID_OFFICES.preferring(**_PREFERRED_OPERATING_HEADERS),
    "shares_tracked": layouts.SHARES.preferring(**_PREFERRED_OPERATING_HEADERS),
    "shares_untracked": layouts.SHARES.preferring(**_PREFERRED_OPERATING_HEADERS),
}

# Inputs for the main run, its uploaded-sheet variant, and runs that derive the eligibility table.
MAIN_INPUTS = ("contract_base", "legacy_history", "office_eligibility")
SHEET_INPUTS = ("sheet_lines", "legacy_history", "office_eligibility")
OFFICE_INPUTS = ("valid_offices", "shares_tracked", "shares_untracked")
OPERATIONAL_INPUTS = ("contract_base", "legacy_history", *OFFICE_INPUTS)

_EXTENSIONS = (".parquet", ".csv")

# RFC 4180 as exported by spreadsheets: doubled quotes, line breaks inside quoted values.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingInputError(LookupError):
    """Raised before processing starts if any input tables are missing."""

    def __init__(self, names: Iterable[str]):
        super().__init__(f"missing input: {', '.join(names)}")


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    file_overrides: Mapping[str, str] | None = None,
    table_layouts: Mapping[str, layouts.Layout] = LAYOUTS,
) -> list[DataFrame]:
    """Read each ``<name>.parquet``, falling back to ``<name>.csv``, and conform it to its layout.

    ``file_overrides`` maps an input to a custom file name, with or without the extension.
    A table may be a single file or a directory. CSV types come from the layout rather than schema
    inference, so IDs keep their leading zeros. CSV files with mismatched headers raise an error.
    """
    stems = _resolve_input_names(names, file_overrides)
    existing_files = set(folders.children(spark, folder))

    def find_file(stem: str) -> str | None:
        extensions = ("",) if stem.endswith(_EXTENSIONS) else _EXTENSIONS
        return next(
            (stem + ext for ext in extensions if stem + ext in existing_files), None
        )

    missing_paths = [
        f"{folder}/{stem}" for stem in stems.values() if find_file(stem) is None
    ]
    if missing_paths:
        raise MissingInputError(missing_paths)
    return [
        layouts.conform(
            _read_file(spark, f"{folder}/{find_file(stem)}"), table_layouts[name]
        )
        for name, stem in stems.items()
    ]


def read_stepwise_inputs(
    spark: SparkSession, folder: str, file_overrides: Mapping[str, str] | None = None
) -> list[DataFrame]:
    """Read the five operational inputs using the stepwise run's header priorities."""
    return read_tables(
        spark, folder, OPERATIONAL_INPUTS, file_overrides, STEPWISE_LAYOUTS
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; see :func:`read_tables`."""
    return read_tables(spark, folder, [name])[0]


def read_session_tables(
    spark: SparkSession, table_overrides: Mapping[str, str] | None = None
) -> list[DataFrame]:
    """Read the five stepwise inputs from tables or views in the session catalog.

    ``table_overrides`` maps an input to a custom table name. The default is the input's name.
    """
    tables = _resolve_input_names(OPERATIONAL_INPUTS, table_overrides)
    missing_tables = [
        table for table in tables.values() if not spark.catalog.tableExists(table)
    ]
    if missing_tables:
        raise MissingInputError(missing_tables)
    return [
        layouts.conform(spark.table(tables[name]), STEPWISE_LAYOUTS[name])
        for name in tables
    ]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream and conform it to its layout.

    If the path is a directory, new files are picked up in later micro-batches. Their columns must
    match the files present at startup, or the declared schema if the directory was empty.
    """
    path = f"{folder}/{name}.parquet"
    if not folders.exists(spark, path):
        raise MissingInputError([path])
    has_files = any(
        not file.startswith(("_", ".")) for file in folders.children(spark, path)
    )
    layout = LAYOUTS[name]
    reader = spark.readStream.schema(
        spark.read.parquet(path).schema if has_files else layout.ddl
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs, so match a single file with a glob.
    source_path = (
        path if folders.is_folder(spark, path) else f"{folder}/{{{name}}}.parquet"
    )
    return layouts.conform(reader.parquet(source_path), layout)


def _resolve_input_names(
    inputs: Iterable[str], overrides: Mapping[str, str] | None
) -> dict[str, str]:
    """Map each input to its override or default name, rejecting overrides for unknown inputs."""
    resolved_names = {name: (overrides or {}).get(name, name) for name in inputs}
    unknown_inputs = set(overrides or ()) - set(resolved_names)
    if unknown_inputs:
        raise ValueError(f"not an input: {', '.join(sorted(unknown_inputs))}")
    return resolved_names


def _read_file(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.options(**CSV_DIALECT).csv(path, enforceSchema=False)
    return spark.read.parquet(path)
