"""CSV export of each office's incoming and outgoing contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.keys import CONTRACT_COLUMNS, GROUP_KEYS
from allotra.operators.skew import number_rows
from allotra.sources import folders
from allotra.sources.publishing import current_version, next_version
from allotra.sources.tables import CSV_DIALECT
from allotra.staging import cluster_within_partitions, stage

COLUMNS = {
    "office_code": "string",
    "direction": "string",
    "line_no": "bigint",
    "contract_id": "string",
    "party_id": "string",
    "portfolio": "string",
    "region": "string",
    "tracker_flag": "int",
    "other_code": "string",
    "balance_cents": "bigint",
    "note": "string",
}

# Limit the file size: multiline CSV is not splittable on read, and each file should open in a
# spreadsheet.
LINES_PER_FILE = 1_000_000

# A fixed line separator keeps carriage returns inside notes from being normalized.
_CSV_OPTIONS = {**CSV_DIALECT, "lineSep": "\n", "quoteAll": True}


def handover_lines(export_df: DataFrame) -> DataFrame:
    """Return two numbered rows per change: ``in`` for the destination, ``out`` for the origin."""
    # Row numbering scans its input twice (first to sample), so stage the export to compute it once.
    columns = (*CONTRACT_COLUMNS, "origin_code", "dest_code", "balance_cents", "note")
    changes_df = stage(
        cluster_within_partitions(export_df.select(*columns), *GROUP_KEYS, "dest_code"),
        "changes",
    )
    lines_df = changes_df.selectExpr(
        """stack(2, dest_code, 'in', origin_code, origin_code, 'out', dest_code)
           AS (office_code, direction, other_code)""",
        *CONTRACT_COLUMNS,
        "balance_cents",
        "note",
    )
    order_by = [F.asc_nulls_last("party_id"), "contract_id"]
    return number_rows(
        lines_df, ["office_code", "direction"], order_by, "line_no"
    ).select(*COLUMNS)


def write_handover(export_df: DataFrame, folder: str) -> str:
    """Publish ``office=<code>/direction=<in|out>/*.csv`` and return the version's path.

    No data is carried over from earlier versions. Office codes are free text, so they are
    URL-encoded in partition paths.
    """
    version_path = next_version(export_df.sparkSession, folder)
    (
        handover_lines(export_df)
        .withColumn("office", F.url_encode("office_code"))
        .sortWithinPartitions("office", "direction", "line_no")
        .write.partitionBy("office", "direction")
        .options(**_CSV_OPTIONS, maxRecordsPerFile=LINES_PER_FILE)
        .csv(version_path)
    )
    folders.mark_complete(export_df.sparkSession, version_path)
    return version_path


def read_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current handover version with its declared schema."""
    version_path = current_version(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"no handover has been published in {folder}")
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in {**COLUMNS, "office": "string"}.items()
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(version_path, mode="FAILFAST").select(*COLUMNS)
