"""Streaming jobs that process all available files in a folder and return their output table.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from allotra.keys import CONTRACT_COLUMNS_WITH_OPERATOR
from allotra.plans.records import ContractBook
from allotra.queries.inputs import Inputs, output_folder
from allotra.sources.tables import stream_table
from allotra.streaming.book import BookView, LiveQuotas, SplitParties, start_feed_sync
from allotra.streaming.intake import FeedIntake, UnservedAlerts
from allotra.streaming.placement import ArrivalPlacer
from allotra.streaming.totals import DailyArrivals, LiveLegacy


def sync_contract_book(
    spark: SparkSession, folder: str, output: str, views: Sequence[BookView] = ()
) -> ContractBook:
    """Seed the book in ``output`` from the contract base and apply all available feed events."""
    book = ContractBook(spark, f"{output}/book")
    book.create(Inputs(spark, folder).contracts())
    start_feed_sync(_read_feed_stream(spark, folder), book, views).awaitTermination()
    return book


def stream_feed_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return valid feed events, cleaned and deduplicated, and quarantine the invalid ones."""
    intake = FeedIntake(spark, output_folder(spark, output))
    intake.start(_read_feed_stream(spark, folder)).awaitTermination()
    return intake.events()


def stream_book_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert feed events into the contract book so that a run can start at any time."""
    book = sync_contract_book(spark, folder, output_folder(spark, output))
    return book.read().drop("previous_code", "reassigned")


def stream_latest_legacy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each party's latest office from history rows that may arrive out of order."""
    legacy = LiveLegacy(spark, output_folder(spark, output))
    legacy.start(stream_table(spark, folder, "legacy_history")).awaitTermination()
    return legacy.read()


def stream_daily_arrivals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count opened, updated and closed contracts per day and group, including late events."""
    arrivals = DailyArrivals(spark, output_folder(spark, output))
    arrivals.start(_read_feed_stream(spark, folder)).awaitTermination()
    return arrivals.read()


def stream_live_quotas(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each cell's quota, usage and remaining capacity as contracts open, move and close."""
    output_dir = f"{output_folder(spark, output)}/live-quotas"
    quotas = LiveQuotas(spark, output_dir, Inputs(spark, folder).eligibility)
    sync_contract_book(spark, folder, output_dir, [quotas])
    return quotas.read()


def stream_split_parties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the parties whose open contracts are split across multiple offices."""
    output_dir = f"{output_folder(spark, output)}/split-parties"
    parties = SplitParties(spark, output_dir)
    sync_contract_book(spark, folder, output_dir, [parties])
    return parties.read()


def stream_unserved_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Alert on events that leave a contract with no eligible office or with an ineligible one."""
    alerts = UnservedAlerts(spark, output_folder(spark, output))
    alerts.start(
        _read_feed_stream(spark, folder), Inputs(spark, folder).eligibility
    ).awaitTermination()
    return alerts.read()


def stream_merit_fill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign newly opened contracts on arrival to the top-ranked office with remaining capacity."""
    contracts_df, quotas_df = Inputs(spark, folder).with_score_quotas(
        *CONTRACT_COLUMNS_WITH_OPERATOR
    )
    placer = ArrivalPlacer(spark, output_folder(spark, output))
    placer.start(
        _read_feed_stream(spark, folder), contracts_df, quotas_df
    ).awaitTermination()
    return placer.read()


def _read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "contract_feed")
