"""Helpers for starting streaming queries and configuring their sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from allotra.sources.upserts import UpsertTable
from allotra.staging import empty_table, temporary_stages


def start_stream(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. "1 minute"), or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch label that is stable across replays."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            handler(batch_df, f"batch-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    return start_stream(writer, folder, interval)


def start_upserts(
    aggregates: DataFrame, table: UpsertTable, folder: str, interval: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation as they change.

    The rows hold totals rather than increments, so replaying a batch is idempotent.
    """
    table.create(empty_table(aggregates.sparkSession, aggregates.schema))
    return start_batches(aggregates, table.upsert, folder, interval)
