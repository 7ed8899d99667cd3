"""Spells: continuous intervals during which a party was assigned to one office.

History can be heavily skewed toward one party, so a party's timeline is never sorted in a single
task. It is partitioned into periods, and runs of the same office are found within each. Only the
first and last run of a period, which may extend into adjacent periods, are merged per party.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allotra.staging import stage

# A party has at most one registration per second, so this also caps its rows per period.
SECONDS_PER_PERIOD = 1_000_000


def build_legacy_spells(history: DataFrame) -> DataFrame:
    """Build one row per party and continuous office assignment from the cleaned history.

    A party's rows with the same timestamp are deduplicated, keeping the smallest office code.
    ``valid_to`` is the start of the next spell, or null for the last one.
    """
    runs = stage(_build_spells_per_period(history), "runs")
    is_boundary = F.expr("run_no = 1 OR valid_to IS NULL")

    party_window = Window.partitionBy("party_id").orderBy("valid_from")
    same_office = F.lag("legacy_code").over(party_window) == F.col("legacy_code")
    new_spells = (
        F.when(F.col("run_no") > 1, F.col("run_no") - 1)
        .when(same_office, 0)
        .otherwise(1)
    )
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumns(
            {
                "new_spells": new_spells,
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(party_window)
                ),
            }
        )
        .withColumn("spell_no", F.sum("new_spells").over(party_window))
    )
    merged_spells = boundary_runs.groupBy("party_id", "spell_no", "legacy_code").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("registrations").alias("registrations"),
    )

    first_spells = boundary_runs.filter("run_no = 1").select(
        "party_id", "period", "spell_no"
    )
    interior_spells = (
        runs.filter(~is_boundary)
        .join(first_spells, ["party_id", "period"])
        .withColumn("spell_no", F.expr("spell_no + run_no - 1"))
    )
    return merged_spells.union(interior_spells.select(*merged_spells.columns))


def _build_spells_per_period(history: DataFrame) -> DataFrame:
    """Build spells independently within each period, numbered by ``run_no``."""
    period_keys = ("party_id", "period")
    period_window = Window.partitionBy(*period_keys).orderBy("registered_at")
    same_office = F.lag("legacy_code").over(period_window) == F.col("legacy_code")
    return (
        history.dropna(subset=["party_id", "legacy_code", "registered_at"])
        .groupBy("party_id", "registered_at")
        .agg(F.min("legacy_code").alias("legacy_code"))
        .withColumn(
            "period",
            F.expr(f"floor(unix_seconds(registered_at) / {SECONDS_PER_PERIOD})"),
        )
        .withColumn("starts_run", F.when(same_office, 0).otherwise(1))
        .withColumn("run_no", F.sum("starts_run").over(period_window))
        .groupBy(*period_keys, "run_no", "legacy_code")
        .agg(
            F.min("registered_at").alias("registered_at"),
            F.count("*").alias("registrations"),
        )
        .withColumn("valid_to", F.lead("registered_at").over(period_window))
        .withColumnRenamed("registered_at", "valid_from")
    )
