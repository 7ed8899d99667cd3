"""Feature extraction for the two document views used to train the quality classifiers.

The content view is derived from the words. The metadata view uses only content-independent
properties of a page: its source, size and line layout. Each feature is quantized to one byte.
"""

import operator
import string
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.functions.names import quoted
from allotra.llm.batches import to_bytes_and_offsets, values

# Symbols, punctuation, uppercase letters and digits.
_BYTE_CLASSES = (
    list(b"!#$%&*+<=>@[\\]^_`{|}~"),
    list(b",.:;?"),
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
)
_WORD_BUCKETS = 256
_NUM_WORD_STATISTICS = 5
_TAG_BUCKETS = 96
_NUM_LAYOUT_METRICS = 4
_NUM_BINS = 32

CONTENT_SLICE = slice(
    0, 256 + len(_BYTE_CLASSES) + _WORD_BUCKETS + _NUM_WORD_STATISTICS
)
METADATA_SLICE = slice(
    CONTENT_SLICE.stop,
    CONTENT_SLICE.stop + _TAG_BUCKETS + _NUM_LAYOUT_METRICS * _NUM_BINS,
)


def get_view_inputs(
    docs: DataFrame, metadata_columns: Sequence[str]
) -> tuple[Column, Column]:
    """Build the input columns for :func:`features`. Missing metadata columns are treated as null."""
    existing_columns = {name.lower() for name in docs.columns}
    tag_hashes = (
        (
            F.xxhash64(F.lit(name), F.expr(f"string({quoted(name)})"))
            if name.lower() in existing_columns
            else F.xxhash64(F.lit(name))
        )
        for name in metadata_columns
    )
    tag_buckets = F.array(
        *(F.pmod(tag_hash, F.lit(_TAG_BUCKETS)) for tag_hash in tag_hashes)
    ).cast("array<int>")
    return F.coalesce("text", F.lit("")).cast("binary"), tag_buckets


def features(texts: pa.Array, tags: pa.Array) -> pa.Array:
    """Extract content and metadata features from each full text and encode them as bytes."""
    encoded = [
        (
            255
            * np.concatenate(
                [
                    *_extract_content_features(text),
                    _extract_metadata_features(text, tag_buckets),
                ]
            )
        )
        .astype("u1")
        .tobytes()
        for text, tag_buckets in zip(values(texts), values(tags))
    ]
    return pa.array(encoded, pa.binary())


def decode_feature_matrix(encoded: pa.Array) -> np.ndarray:
    """Decode byte-encoded features into a matrix with one row per document and values in [0, 1]."""
    return to_bytes_and_offsets(encoded)[0].reshape(
        -1, METADATA_SLICE.stop
    ) / np.float32(255)


def _extract_content_features(text: bytes) -> list[np.ndarray]:
    """Compute byte, byte-class and hashed-word frequencies, plus word repetition and length stats."""
    words = text.lower().split()
    word_count = max(len(words), 1)
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    word_freqs = (
        np.bincount(word_hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS) / word_count
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_stats = [
        len(set(words)) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        word_freqs.max(),
        np.count_nonzero(word_lengths <= 3) / word_count,
        min(word_lengths.sum() / word_count / 20, 1),
    ]
    class_freqs = [
        min(3 * byte_freqs[byte_class].sum(), 1) for byte_class in _BYTE_CLASSES
    ]
    return [*map(np.sqrt, (byte_freqs, class_freqs, word_freqs)), np.array(word_stats)]


def _extract_metadata_features(text: bytes, tag_buckets: list[int]) -> np.ndarray:
    """Multi-hot encode the page's tags and its binned size, line count, and mean and max line length."""
    line_lengths = [len(line) for line in text.split(b"\n")]
    layout_metrics = [
        len(text),
        len(line_lengths),
        len(text) / len(line_lengths),
        max(line_lengths),
    ]
    bins = np.minimum(2 * np.log2(np.add(layout_metrics, 1)), _NUM_BINS - 1).astype(int)
    multi_hot = np.zeros(METADATA_SLICE.stop - METADATA_SLICE.start)
    multi_hot[tag_buckets] = 1
    multi_hot[_TAG_BUCKETS + _NUM_BINS * np.arange(_NUM_LAYOUT_METRICS) + bins] = 1
    return multi_hot
