"""Sync the contract book from the change feed and incrementally maintain its views.

An event can move a contract out of a party, group or office, and streaming aggregations do not
support retractions. The views therefore consume the book's change records, which carry both the old
and new values; their work per batch is proportional to the number of changed contracts.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from allotra.keys import CELL_KEYS, GROUP_KEYS
from allotra.operators.events import valid_events
from allotra.operators.quotas import cell_quotas
from allotra.plans.records import ContractBook
from allotra.sources.publishing import publish, read_published
from allotra.sources.upserts import UpsertTable
from allotra.streaming.sinks import start_batches


class BookView(Protocol):
    """An incrementally maintained materialized view of the contract book."""

    def create(self, contracts: DataFrame) -> None:
        """Create the view from the open contracts if it does not exist."""

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        """Apply one batch of book changes. Must be idempotent per ``batch_label``."""


def start_feed_sync(
    feed: DataFrame,
    book: ContractBook,
    views: Sequence[BookView] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of raw feed events to the book, and the resulting changes to the views."""
    for view in views:
        view.create(book.read())

    def apply_batch(events: DataFrame, batch_label: str) -> None:
        changes = book.apply_events(events, batch_label)
        for view in views:
            view.apply(changes, batch_label)

    return start_batches(valid_events(feed), apply_batch, book.folder, interval)


class _OpenContractCounts:
    """Maintains the number of open contracts per grouping key in a ``contracts`` column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        bucket_keys: int | None = None,
    ):
        self._keys = keys
        self.table = UpsertTable(
            spark, folder, keys, keep="contracts > 0", bucket_keys=bucket_keys
        )

    def create(self, contracts: DataFrame) -> None:
        self.table.create(
            contracts.groupBy(*self._keys).agg(F.count("*").alias("contracts"))
        )

    def apply(self, changes: DataFrame, batch_label: str) -> DataFrame:
        """Apply the changes once per batch label and return the counts for the affected keys."""
        committed_counts = self.table.change(batch_label)
        if committed_counts is not None:
            return committed_counts
        increments = changes.filter("NOT closed").selectExpr(
            *self._keys, "1L AS contracts"
        )
        preimages = changes.filter("was IS NOT NULL").select("was.*")
        deltas = increments.union(preimages.selectExpr(*self._keys, "-1L AS contracts"))
        previous_counts = self.table.read(among=deltas.select(*self._keys))
        grouped = previous_counts.unionByName(deltas).groupBy(*self._keys)
        return self.table.upsert(
            grouped.agg(F.sum("contracts").alias("contracts")), batch_label
        )


class LiveQuotas:
    """A view of each active cell's quota, contracts ``held`` and remaining ``headroom``."""

    def __init__(self, spark: SparkSession, folder: str, eligibility: DataFrame):
        self._spark = spark
        self._published = f"{folder}/quotas"
        self._eligibility = eligibility
        self._holdings = _OpenContractCounts(
            spark, f"{folder}/holdings", [*GROUP_KEYS, "origin_code"]
        )

    def create(self, contracts: DataFrame) -> None:
        """Initialize the contract counts if they do not exist, then publish the quotas."""
        self._holdings.create(contracts)
        self._refresh()

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        """Update the counts and recompute quotas, since one arrival can shift a group's quotas."""
        self._holdings.apply(changes, batch_label)
        self._refresh()

    def read(self) -> DataFrame:
        """Return the current quota table."""
        return read_published(self._spark, self._published)["quotas"]

    def _refresh(self) -> None:
        holdings = self._holdings.table.read().withColumnRenamed(
            "origin_code", "office_code"
        )
        totals = holdings.groupBy(*GROUP_KEYS).agg(
            F.sum("contracts").alias("total_contracts")
        )
        quotas = (
            cell_quotas(self._eligibility, totals)
            .join(holdings, list(CELL_KEYS), "left")
            .selectExpr(
                *CELL_KEYS,
                "total_contracts",
                "quota_total",
                "coalesce(contracts, 0) AS held",
            )
            .withColumn("headroom", F.expr("quota_total - held"))
        )
        publish({"quotas": quotas}, self._published)


class SplitParties:
    """A view of the parties whose open contracts are assigned to more than one office."""

    def __init__(self, spark: SparkSession, folder: str):
        keys = ["party_id", "origin_code"]
        self._holdings = _OpenContractCounts(
            spark, f"{folder}/holdings", keys, bucket_keys=1
        )
        self._list = UpsertTable(
            spark, f"{folder}/parties", ["party_id"], keep="offices > 1"
        )

    def create(self, contracts: DataFrame) -> None:
        """Create the view from the open contracts if it does not exist."""
        self._holdings.create(contracts)
        self._list.create(
            self._spread(self._holdings.table.read()).filter("offices > 1")
        )

    def apply(self, changes: DataFrame, batch_label: str) -> None:
        """Recompute the affected parties and delete those that are no longer split."""
        affected_parties = (
            self._holdings.apply(changes, batch_label).select("party_id").distinct()
        )
        party_stats = self._spread(self._holdings.table.read(among=affected_parties))
        self._list.upsert(
            affected_parties.join(party_stats, "party_id", "left"), batch_label
        )

    def read(self) -> DataFrame:
        """Return ``offices``, ``contracts``, ``main_code`` and ``stray_contracts`` per party."""
        return self._list.read()

    @staticmethod
    def _spread(holdings: DataFrame) -> DataFrame:
        return (
            holdings.dropna()
            .groupBy("party_id")
            .agg(
                F.count("*").alias("offices"),
                F.sum("contracts").alias("contracts"),
                F.expr("min(struct(-contracts, origin_code)).origin_code").alias(
                    "main_code"
                ),
                (F.sum("contracts") - F.max("contracts")).alias("stray_contracts"),
            )
        )
