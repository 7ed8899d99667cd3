"""WARC archive reader and writer, with support for segmented records.

A large record is stored as a first segment plus continuation records, which may span files. The
reader groups segments by origin id, sorts them, validates the total length and decodes the chunked
transfer encoding. Only segments are shuffled; unsegmented records are decoded in the task that
reads them.
"""

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from allotra.llm.batches import to_record_batches, iter_rows
from allotra.llm.warc_records import (
    build_capture_fields,
    extract_http_body,
    read_records,
    build_response_records,
    build_revisit_record,
    compute_warc_digest,
)
from allotra.operators.skew import join_salted
from allotra.sources import folders
from allotra.staging import eager_shuffle_cleanup, stage, temporary_stages

_MAX_SEGMENT_BYTES = 8 * 2**20


class _Segment(NamedTuple):
    """A physical WARC record. An unsegmented record is a single segment whose ``number`` is None."""

    record_id: str | None
    record_type: str | None
    url: str | None
    refers_to_record: str | None
    archive: str
    content_type: str
    declared_digest: str
    page_id: int | None
    number: int | None
    total_length: int | None
    block: bytes


_STRING_FIELDS = [(name, pa.string()) for name in _Segment._fields[:7]]
_INTEGER_FIELDS = [(name, pa.int64()) for name in _Segment._fields[7:10]]
_SEGMENTS_SCHEMA = pa.schema(
    [*_STRING_FIELDS, *_INTEGER_FIELDS, ("block", pa.binary())]
)
_CAPTURES_SCHEMA = pa.schema(
    [
        *_STRING_FIELDS[:5],
        ("page_id", pa.int64()),
        ("n_segments", pa.int64()),
        ("problem", pa.string()),
        ("payload", pa.binary()),
    ]
)
_MEMBERS_SCHEMA = pa.schema([("member", pa.binary())])


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_min_bytes: int = 1000,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4_096,
    file_bytes: int = 64 * 2**20,
    captured_at: datetime | None = None,
) -> None:
    """Write each page's HTML as a capture to a new folder of ``.warc.gz`` files.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest
    ``page_id`` (nulls sort lowest) becomes the response, and the others become revisit records. A
    null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Rows with the
    same id, URL and HTML produce a single capture.

    Each record is a separate gzip member, and each file holds at most ``file_bytes`` of blocks.
    """
    if not (0 < segment_bytes <= _MAX_SEGMENT_BYTES and chunk_bytes > 0):
        raise ValueError(
            f"sizes must be positive, and segments at most {_MAX_SEGMENT_BYTES} bytes"
        )
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for record_id, page_id, url, payload, digest, response_id in iter_rows(batches):
            fields = build_capture_fields(record_id, page_id, url, warc_date)
            if response_id:
                yield build_revisit_record(fields, digest, response_id)
            else:
                yield from build_response_records(
                    fields, digest, payload, chunk_bytes, segment_bytes
                )

    # Spark's text writer commits files safely on any storage, but appends a separator to each row.
    # A gzip member under 16 MB uncompressed ends in a zero byte, so use that byte as the separator.
    def build_gzip_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            (
                (_to_truncated_gzip_member(record),)
                for record in serialize_records(batches)
            ),
            _MEMBERS_SCHEMA,
        )

    with temporary_stages(spark), eager_shuffle_cleanup(spark):
        captures = _pages_to_captures(pages)
        (
            captures.dropDuplicates(["record_id"])
            .join(_find_revisits(captures, revisit_min_bytes), "record_id", "left")
            .select("record_id", "page_id", "url", "payload", "digest", "response_id")
            .mapInArrow(build_gzip_members, from_arrow_schema(_MEMBERS_SCHEMA))
            .select(F.col("member").cast("string"))
            .write.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes))
            .text(folder, compression="none", lineSep="\0")
        )
    for file_name in folders.children(spark, folder):
        if file_name.endswith(".txt"):
            file_system, source_path = folders.resolve_hadoop_path(
                spark, f"{folder}/{file_name}"
            )
            file_system.rename(
                source_path,
                folders.resolve_hadoop_path(
                    spark, f"{folder}/{file_name[:-4]}.warc.gz"
                )[1],
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``refers_to_record``, ``archive``,
    ``page_id``, ``n_segments``, ``problem`` and ``payload``. Revisit records have no payload, and
    duplicate segments count once. Corrupt records do not fail the job: they get a null payload and
    a ``problem`` of ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``,
    ``broken_chunks`` or ``wrong_digest``. The unreadable remainder of a file is reported as a
    single ``damaged_archive`` row.

    Each task holds one archive file and one reassembled record in memory at a time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
        .select("path", "content")
    )
    output_schema = from_arrow_schema(_CAPTURES_SCHEMA)
    unsegmented_df = files_df.mapInArrow(
        lambda batches: to_record_batches(
            _read_unsegmented_captures(batches), _CAPTURES_SCHEMA
        ),
        output_schema,
    )
    reassembled_df = (
        files_df.mapInArrow(
            lambda batches: to_record_batches(
                _read_numbered_segments(batches), _SEGMENTS_SCHEMA
            ),
            from_arrow_schema(_SEGMENTS_SCHEMA),
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id", "number", "archive")
        .mapInArrow(
            lambda batches: to_record_batches(
                _reassemble_segments(batches), _CAPTURES_SCHEMA
            ),
            output_schema,
        )
    )
    return unsegmented_df.union(reassembled_df)


def summarize_captures(captures: DataFrame) -> DataFrame:
    """Compute each capture's payload size and SHA-1, resolving revisits to their response's values.

    ``refers_to`` is the referenced response's ``page_id``. If that response is missing or corrupt,
    the revisit's ``problem`` is ``unresolved_revisit``.
    """
    payload_summary = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "page_id",
    )
    summaries_df = stage(
        captures.withColumn(
            "facts", F.when(F.isnotnull("payload"), payload_summary)
        ).drop("payload"),
        "captures",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = summaries_df.where(is_revisit).drop("facts")
    responses_df = (
        summaries_df.where(F.isnotnull("record_id"))
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.max("facts").alias("facts"))
    )
    key_counts_df = revisits_df.groupBy("refers_to_record").count()
    resolved_df = join_salted(
        revisits_df, responses_df, key_counts_df, spread_by="record_id", how="left"
    )
    revisit_problem = F.when(is_revisit & F.isnull("facts"), "unresolved_revisit")
    return resolved_df.unionByName(summaries_df.where(~is_revisit)).select(
        "page_id",
        "facts.payload_bytes",
        "facts.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("facts.page_id")).alias("refers_to"),
        "url",
        "n_segments",
        F.coalesce("problem", revisit_problem).alias("problem"),
    )


def _pages_to_captures(pages: DataFrame) -> DataFrame:
    return (
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", F.sha1("payload"))
        .withColumn("record_id", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Map each revisit's ``record_id`` to the ``response_id`` it refers to.

    Payloads are left out of the join, so heavily duplicated pages do not become a hot key.
    """
    candidates_df = captures.where(F.octet_length("payload") >= min_bytes)
    digests_df = stage(
        candidates_df.select("digest", "page_id", "record_id"), "digests"
    )
    response_id = F.max(F.struct("page_id", "record_id"))["record_id"]
    duplicates_df = stage(
        digests_df.groupBy("digest")
        .agg(response_id.alias("response_id"), F.count("*").alias("copies"))
        .where("copies > 1"),
        "copied-payloads",
    )
    responses_df = duplicates_df.drop("copies")
    key_counts_df = duplicates_df.drop("response_id")
    return (
        join_salted(digests_df, responses_df, key_counts_df, spread_by="record_id")
        .where("record_id != response_id")
        .select("record_id", "response_id")
        .dropDuplicates(["record_id"])
    )


def _to_truncated_gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member and drop the trailing zero byte."""
    if len(record) >= 2**24:
        raise ValueError("a record's fields are too long to be stored")
    return gzip.compress(record, compresslevel=1, mtime=0)[:-1]


def _parse_segments(archive_path: str, content: bytes) -> Iterator[_Segment]:
    for fields, block in read_records(content):
        int_values = (
            (
                int(raw_value)
                if re.fullmatch(r"-?[0-9]{1,19}", raw_value := fields.get(name, ""))
                else None
            )
            for name in ("page-id", "warc-segment-number", "warc-segment-total-length")
        )
        yield _Segment(
            fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
            fields.get("warc-type"),
            fields.get("warc-target-uri"),
            fields.get("warc-refers-to"),
            archive_path,
            fields.get("content-type", ""),
            fields.get("warc-payload-digest", ""),
            *(
                value if -(2**63) <= (value or 0) < 2**63 else None
                for value in int_values
            ),
            block,
        )


def _read_unsegmented_captures(
    file_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple]:
    for archive_path, content in iter_rows(file_batches):
        try:
            for record in _parse_segments(archive_path, content):
                if record.number is None:
                    yield _build_capture_row(
                        record, 1, *_extract_payload(record, record.block)
                    )
        except ValueError:
            yield None, None, None, None, archive_path, None, 0, "damaged_archive", None


def _read_numbered_segments(
    file_batches: Iterable[pa.RecordBatch],
) -> Iterator[_Segment]:
    for archive_path, content in iter_rows(file_batches):
        try:
            yield from (
                segment
                for segment in _parse_segments(archive_path, content)
                if segment.number is not None
            )
        except ValueError:
            # Corrupt archives are reported by _read_unsegmented_captures.
            continue


def _reassemble_segments(sorted_batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for _, record_segments in groupby(
        map(_Segment._make, iter_rows(sorted_batches)), attrgetter("record_id")
    ):
        segments = [
            next(duplicates)
            for _, duplicates in groupby(record_segments, attrgetter("number", "block"))
        ]
        segment_numbers = [segment.number for segment in segments]
        block = b"".join(segment.block for segment in segments)
        if len(set(segment_numbers)) < len(segment_numbers):
            result = "conflicting_segments", None
        elif (
            segment_numbers != list(range(1, len(segments) + 1))
            or segments[-1].total_length is None
        ):
            result = "missing_segment", None
        elif segments[-1].total_length != len(block):
            result = "wrong_total_length", None
        else:
            result = _extract_payload(segments[0], block)
        yield _build_capture_row(segments[0], len(set(segment_numbers)), *result)


def _build_capture_row(
    first_segment: _Segment,
    num_segments: int,
    problem: str | None,
    payload: bytes | None,
) -> tuple:
    metadata = (
        first_segment.record_id,
        first_segment.record_type,
        first_segment.url,
        first_segment.refers_to_record,
        first_segment.archive,
    )
    return *metadata, first_segment.page_id, num_segments, problem, payload


def _extract_payload(
    first_segment: _Segment, block: bytes
) -> tuple[str | None, bytes | None]:
    """Decode and validate a complete block, returning (problem, payload) with at most one set."""
    if first_segment.record_type == "revisit":
        return None, None
    try:
        is_http = first_segment.content_type.lower().startswith("application/http")
        payload = extract_http_body(block) if is_http else block
    except ValueError:
        return "broken_chunks", None
    expected_digest = first_segment.declared_digest.lower()
    if (
        expected_digest.startswith("sha1:")
        and expected_digest != compute_warc_digest(payload).lower()
        and expected_digest != f"sha1:{hashlib.sha1(payload).hexdigest()}"
    ):
        return "wrong_digest", None
    return None, payload
