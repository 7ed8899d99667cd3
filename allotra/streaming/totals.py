"""Streaming aggregations whose changed rows are upserted into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from allotra.functions.clock import to_utc_date
from allotra.keys import GROUP_KEYS
from allotra.operators.events import first_deliveries, valid_events
from allotra.operators.legacy import clean_legacy, latest_legacy
from allotra.sources.upserts import UpsertTable
from allotra.streaming.sinks import start_upserts

LATE_AFTER_HOURS = 24


class LiveLegacy:
    """Tracks each party's latest office and ``history_rows`` count, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = UpsertTable(spark, f"{folder}/parties", ["party_id"])

    def start(self, history: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of raw history rows."""
        parties = latest_legacy(
            clean_legacy(history), F.count("*").alias("history_rows")
        )
        return start_upserts(parties, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return one row per party seen so far."""
        return self._table.read()


class DailyArrivals:
    """Counts opens, updates and closes per UTC day and group; late events count by event time."""

    _KEYS = ("change_day", *GROUP_KEYS)

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = UpsertTable(spark, f"{folder}/days", self._KEYS)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of raw feed events."""
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        events = valid_events(feed).select(
            "event_id",
            to_utc_date("changed_at").alias("change_day"),
            *GROUP_KEYS,
            "change_kind",
            F.expr(
                "if(change_kind = 'open', coalesce(balance_cents, 0), 0) AS opened_cents"
            ),
            (delay_micros > LATE_AFTER_HOURS * 3_600_000_000).alias("late"),
        )
        daily_totals = (
            first_deliveries(events)
            .groupBy(*self._KEYS)
            .agg(
                F.expr("count_if(change_kind = 'open') AS opened"),
                F.expr("count_if(change_kind = 'update') AS updated"),
                F.expr("count_if(change_kind = 'close') AS closed"),
                F.sum("opened_cents").alias("opened_cents"),
                F.count_if("late").alias("late_events"),
            )
        )
        return start_upserts(daily_totals, self._table, self._folder, interval)

    def read(self) -> DataFrame:
        """Return one row per day and group with at least one event."""
        return self._table.read()
