"""Ingestion and alerting streams that validate each feed event independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from allotra.keys import GROUP_KEYS
from allotra.operators.events import first_deliveries, judged_events, valid_events
from allotra.sources.layouts import FEED
from allotra.staging import empty_table, broadcast_if_small
from allotra.streaming.sinks import start_stream


class FeedIntake:
    """Cleans and deduplicates the feed, quarantining invalid events."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = f"{folder}/events"

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Append valid and invalid events as partitions of one sink, so they commit atomically."""
        events = first_deliveries(judged_events(feed)).withColumn(
            "usable", F.isnull("reason")
        )
        writer = events.writeStream.format("parquet").partitionBy("usable")
        return start_stream(writer.option("path", self._path), self._folder, interval)

    def events(self) -> DataFrame:
        """Return the valid events ingested so far."""
        return self._stored().filter("usable").drop("usable", "reason")

    def quarantine(self) -> DataFrame:
        """Return the invalid events, each with its rejection ``reason``."""
        return self._stored().filter("NOT usable").drop("usable")

    def _stored(self) -> DataFrame:
        empty_events = judged_events(
            empty_table(self._spark, StructType.fromDDL(FEED.ddl))
        )
        schema = f"{empty_events.schema.toDDL()}, usable boolean"
        return self._spark.read.schema(schema).parquet(self._path)


class UnservedAlerts:
    """Alerts on events that leave a contract with no active office or with an ineligible one."""

    _SCHEMA = """
        event_id bigint, changed_at timestamp, contract_id string, portfolio string, region string,
        tracker_flag int, origin_code string, alert string
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._path = f"{folder}/alerts"

    def start(
        self, feed: DataFrame, eligibility: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Check opens and updates against cleaned ``eligibility``, keeping only alerts in state."""
        active_offices = broadcast_if_small(
            eligibility.filter("is_active")
            .groupBy(*GROUP_KEYS)
            .agg(F.collect_list("office_code").alias("offices"))
        )
        alert_expr = """
            CASE WHEN offices IS NULL THEN 'no_active_office'
                 WHEN NOT array_contains(offices, origin_code) THEN 'office_ineligible' END AS alert
        """
        alerts = (
            valid_events(feed)
            .filter("change_kind != 'close'")
            .join(active_offices, list(GROUP_KEYS), "left")
            .selectExpr(
                "event_id",
                "changed_at",
                "contract_id",
                *GROUP_KEYS,
                "origin_code",
                alert_expr,
            )
            .filter("alert IS NOT NULL")
        )
        writer = first_deliveries(alerts).writeStream.format("parquet")
        return start_stream(writer.option("path", self._path), self._folder, interval)

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._spark.read.schema(self._SCHEMA).parquet(self._path)
