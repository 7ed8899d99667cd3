"""Tests for streaming queries across micro-batches and restarts."""

from collections import Counter
from datetime import UTC, datetime
from operator import itemgetter

import pytest

from allotra.queries import streams
from allotra.sources.tables import stream_table
from allotra.streaming.intake import FeedIntake
from allotra.streaming.placement import ArrivalPlacer
from allotra.streaming.totals import LiveLegacy
from tests.bruteforce.cleaning import distinct, trim
from tests.messy import generate_messy_tables
from tests.support import (
    contract,
    add_input_file,
    office,
    collect_sorted_tuples,
    write_folder,
)

STREAMS = [
    name
    for name in dir(streams)
    if name.startswith("stream_") and name != "stream_table"
]
STREAMED_INPUTS = ("contract_feed", "legacy_history")


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    (commits_dir,) = output_dir.glob("**/checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*")).name
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(spark, stream_name, base_dir):
    """Run the stream three times with new input each time, simulating a crash after the second run."""
    tables = generate_messy_tables()
    if stream_name == "stream_merit_fill":
        sorted_events = sorted(
            tables["contract_feed"], key=itemgetter("received_at", "event_id")
        )
        tables["contract_feed"] = sorted_events + sorted_events[:40]
    input_dir = write_folder(
        base_dir / "in", {k: v for k, v in tables.items() if k not in STREAMED_INPUTS}
    )
    output_dir = base_dir / "out"

    for batch_slice in (slice(0, 60), slice(60, 200), slice(200, None)):
        if batch_slice.stop is None:
            delete_last_commit(output_dir)
        for table_name in STREAMED_INPUTS:
            add_input_file(input_dir, table_name, tables[table_name][batch_slice])
        result_df = getattr(streams, stream_name)(spark, input_dir, str(output_dir))
    return result_df, input_dir


def test_running_stream_ingests_new_files(spark, tmp_path):
    def add_history_file(code, day):
        add_input_file(
            tmp_path,
            "legacy_history",
            [dict(party_id="p", legacy_code=code, registered_at=day)],
        )

    add_history_file("A", "2020-01-01")
    legacy = LiveLegacy(spark, str(tmp_path / "out"))
    history_df = stream_table(spark, str(tmp_path), "legacy_history", files_per_batch=1)
    query = legacy.start(history_df, interval="1 second")
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(legacy.read(), "legacy_code", "history_rows") == [
            ("A", 1)
        ]
        add_history_file("B", "2022-01-01")
        add_history_file("late and older", "2021-01-01")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(legacy.read(), "legacy_code", "history_rows") == [
        ("B", 3)
    ]


def test_invalid_events_are_quarantined_once_with_reason(spark, messy_folder, tmp_path):
    valid_count = streams.stream_feed_intake(spark, messy_folder, str(tmp_path)).count()
    events = distinct(generate_messy_tables()["contract_feed"])
    missing_id_count = sum(trim(event["contract_id"]) is None for event in events)
    assert Counter(
        collect_sorted_tuples(FeedIntake(spark, str(tmp_path)).quarantine(), "reason")
    ) == {
        ("missing_id",): missing_id_count,
        ("unknown_kind",): len(events) - valid_count - missing_id_count,
    }


def test_stream_maps_spreadsheet_headers(spark, tmp_path):
    history_df = spark.createDataFrame([("p", "A")], ["CPF", "Escritorio_legado_cod"])
    history_df.write.parquet(str(tmp_path / "legacy_history.parquet"))
    latest_df = streams.stream_latest_legacy(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(latest_df, "party_id", "legacy_code") == [("p", "A")]


def test_out_of_order_event_is_processed_and_reported(spark, tmp_path):
    offices = [office("A", 100)]
    tables = dict(
        contract_base=[contract("1", "p")],
        valid_offices=offices,
        shares_tracked=offices,
    )
    input_dir = write_folder(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    for contract_id, day in (("later", 20), ("earlier", 10)):
        event_time = datetime(2025, 1, day, tzinfo=UTC)
        event = dict(
            event_id=day,
            changed_at=event_time,
            received_at=event_time,
            change_kind="open",
        )
        add_input_file(
            input_dir, "contract_feed", [contract(contract_id, "q", **event)]
        )
        placements_df = streams.stream_merit_fill(spark, input_dir, output_dir)
    assert collect_sorted_tuples(placements_df, "contract_id", "dest_code") == [
        ("earlier", None),
        ("later", "A"),
    ]
    assert collect_sorted_tuples(
        ArrivalPlacer(spark, output_dir).out_of_order(), "contract_id"
    ) == [("earlier",)]
