"""Arrow batch utilities that limit memory usage in Python workers."""

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose text column holds at most ``target_bytes`` plus one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique(
            lengths_to_offsets(lengths)[:-1] // target_bytes, return_index=True
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size fits within ``max_bytes``."""

    def flush_buffer() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
        buffer.clear()
        return combined

    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > max_bytes:
            yield flush_buffer()
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield flush_buffer()


def release_memory() -> None:
    """Release freed memory to the OS so that a reused worker does not stay at its peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def values(column: pa.Array) -> Iterator:
    """Yield a column's values as Python objects, materializing only a few at a time."""
    for start in range(0, len(column), 64):
        yield from column.slice(start, 64).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def to_record_batches(
    records: Iterable[tuple], schema: pa.Schema, target_bytes: int = 4 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches of about ``target_bytes``.

    Record size is estimated from the last field, which is assumed to be the largest.
    """

    def build_batch() -> pa.RecordBatch:
        columns = [
            pa.array(column, dtype) for column, dtype in zip(zip(*buffer), schema.types)
        ]
        return pa.record_batch(columns, schema=schema)

    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += 256 + len(record[-1] or b"")
        if buffered_bytes >= target_bytes:
            yield build_batch()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def dictionary_encode_chunks(
    data: np.ndarray, offsets: np.ndarray, split_before: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded chunks so that each distinct chunk is processed once.

    Returns the encoded chunks in order and each text's offset into the chunk array.
    """
    is_start = np.append(split_before, True)
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(bounds, offsets)
