"""Quality filtering based on word statistics and compression ratios.

Repetitive text compresses to almost nothing, while encoded or random data barely compresses. The
expected ratio depends on the type of prose and on text length (compression improves with more
context), so thresholds are fitted on the corpus itself. Fixed-size chunks are also checked, to
detect low-quality sections in documents whose overall ratio looks normal.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from allotra.llm.batches import values
from allotra.llm.columns import PassthroughColumns

_WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5

# Fixed zstd overhead (magic number, frame header and block header), excluded from the ratio.
_FRAME_BYTES = 9

# Approximate size of an entropy coding table, which zstd may or may not emit for a short text.
_TABLE_BYTES = 24

# Histogram resolution: bins per doubling of length, bins per unit of ratio, weight units per text.
_LENGTH_STEPS = 8
_RATIO_STEPS = 1_000
_TEXT_WEIGHT = 2**20

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE = 1.4826

Bands = tuple[tuple[float, float, float], ...]

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIO_COLUMNS = ("compression_ratio", "repetitive_share", "incompressible_share")
_METRICS_SCHEMA = pa.struct(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        *((name, pa.float64()) for name in (*_RATIO_COLUMNS, "lowest", "highest")),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``bands`` lists (UTF-8 bytes, min ratio, max ratio) in ascending order of length, where the
    ratio is compressed size over uncompressed size. Bounds are interpolated on log length and
    held constant outside the listed range. ``max_odd_share`` is the maximum fraction of a text's
    bytes allowed in chunks that fall outside their band.

    These bands are hard limits for any type of prose. :func:`fit_bands` narrows them to
    ``deviations`` robust standard deviations below and above the corpus median ratio, with
    ``margins`` setting the minimum distances as fractions of that median. The upper tolerance is
    wider because names, numbers and links raise the ratio of valid text. Each median is computed
    from at least ``min_texts`` texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Bands = (
        (64, 0.35, 1.00),
        (256, 0.30, 1.00),
        (512, 0.27, 0.88),
        (1_024, 0.24, 0.78),
        (4_096, 0.20, 0.72),
        (65_536, 0.14, 0.68),
        (1_048_576, 0.10, 0.68),
    )
    chunk_bytes: int = 2_048
    max_odd_share: float = 0.25
    level: int = 3
    deviations: tuple[float, float] = (4.0, 6.0)
    margins: tuple[float, float] = (0.08, 0.16)
    min_texts: int = 30


def fit_bands(docs: DataFrame, rules: QualityRules = QualityRules()) -> Bands:
    """Fit compression ratio bounds by length, using all texts that pass the word rules.

    Duplicate texts count once, and a text's chunks together carry the weight of one extra text.
    The corpus must be mostly prose, and writing systems that compress very differently should be
    fitted separately. Returns ``rules.bands`` if the corpus is too small to estimate a median.
    """
    pools = _pool_length_bins(
        _compute_ratio_histogram(docs, rules), rules.min_texts * _TEXT_WEIGHT
    )
    if not pools:
        return rules.bands
    pool_log_lengths = np.array(
        [_weighted_median(log_lengths, weights) for log_lengths, _, weights in pools]
    )
    pool_medians = _running_median(
        [_weighted_median(ratios, weights) for _, ratios, weights in pools]
    )
    pool_mads = _running_median(
        [
            _weighted_median(
                abs(ratios - np.interp(log_lengths, pool_log_lengths, pool_medians)),
                weights,
            )
            for log_lengths, ratios, weights in pools
        ]
    )

    lengths, min_ratios, max_ratios = np.array(rules.bands).T
    rule_log_lengths = np.log2(lengths)
    knots = np.union1d(
        rule_log_lengths,
        np.arange(
            0, max(rule_log_lengths[-1], pool_log_lengths[-1]) + 1, 1 / _LENGTH_STEPS
        ),
    )
    medians = np.interp(knots, pool_log_lengths, pool_medians)
    robust_std = _MAD_SCALE * np.interp(knots, pool_log_lengths, pool_mads)
    tolerances = np.maximum(
        np.outer(rules.deviations, robust_std), np.outer(rules.margins, medians)
    )
    # Widen the bands towards the hard limits at lengths far from those observed in the corpus.
    widening_factor = 1 + abs(knots[:, None] - pool_log_lengths).min(axis=1)
    lower_tolerance, upper_tolerance = widening_factor * np.maximum(
        tolerances, _TABLE_BYTES / 2**knots
    )
    lower_bounds = np.maximum(
        medians - lower_tolerance, np.interp(knots, rule_log_lengths, min_ratios)
    )
    upper_bounds = np.minimum(
        medians + upper_tolerance, np.interp(knots, rule_log_lengths, max_ratios)
    )
    return tuple(zip((2**knots).tolist(), lower_bounds.tolist(), upper_bounds.tolist()))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), bands: Bands | None = None
) -> DataFrame:
    """Add full-text quality metrics and a pass/fail result to each document, without shuffling text.

    If ``bands`` is omitted, :func:`fit_bands` fits them in an initial pass over all documents.

    - ``n_words`` (split on ASCII whitespace), their ``word_chars``, and ``n_symbols`` (``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once
    - ``compression_ratio``: ratio for the full text; null if the text is empty
    - ``repetitive_share``, ``incompressible_share``: fraction of bytes in chunks below and above
      their band
    - ``base_failed``: the text has too few words or too many repeated words
    - ``kept``, ``reject_reason``: whether the document passes and, if not, the first failed rule

    Null text is treated as empty and rejected for too few words. Thresholds are inclusive.
    """
    bands = bands or fit_bands(docs, rules)

    @F.arrow_udf(from_arrow_type(_METRICS_SCHEMA))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        checker = _CompressionChecker(rules, bands)
        rows = [
            (*_compute_text_counts(text), *checker.read(text)) for text in values(texts)
        ]
        return pa.array(rows, _METRICS_SCHEMA)

    passthrough = PassthroughColumns(docs, "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    # Mark the UDF nondeterministic so filtering on the result does not make Spark evaluate it twice.
    metrics_df = passthrough.table.withColumn(
        "found", compute_metrics.asNondeterministic()(text)
    )
    metrics = F.col("found")
    too_few_words = metrics.n_words < rules.min_words
    too_many_repeats = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    outlier_fraction = metrics.repetitive_share + metrics.incompressible_share
    reject_reason = (
        F.when(too_few_words, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(metrics.compression_ratio < metrics.lowest, "repetitive")
        .when(metrics.compression_ratio > metrics.highest, "incompressible")
        .when(outlier_fraction > rules.max_odd_share, "odd_chunks")
    )
    return passthrough.restore(
        metrics_df,
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=too_few_words | too_many_repeats,
        kept=reject_reason.isNull(),
        reject_reason=reject_reason,
        **{name: metrics[name] for name in _RATIO_COLUMNS},
    )


def _compute_ratio_histogram(docs: DataFrame, rules: QualityRules) -> np.ndarray:
    """Return sorted (log2 length, ratio, weight) rows. Binning bounds the number of rows collected."""

    @F.arrow_udf("array<struct<length_step: long, ratio_step: long, weight: long>>")
    def assign_bins(texts: pa.Array) -> pa.Array:
        checker = _CompressionChecker(rules, rules.bands)
        bin_type = pa.struct(
            [(name, pa.int64()) for name in ("length_step", "ratio_step", "weight")]
        )
        bins = [
            checker.cells(text) if _passes_word_rules(text, rules) else []
            for text in values(texts)
        ]
        return pa.array(bins, pa.list_(bin_type))

    text = F.coalesce("text", F.lit("")).cast("binary")
    histogram_df = (
        docs.select(F.xxhash64(text).alias("version"), assign_bins(text).alias("cells"))
        .distinct()
        .select(F.inline_outer("cells"))
        .groupBy("length_step", "ratio_step")
        .agg(F.sum("weight").alias("weight"))
    )
    bins = sorted(tuple(row) for row in histogram_df.collect() if row.weight)
    return np.array(bins, float).reshape(-1, 3) / (_LENGTH_STEPS, _RATIO_STEPS, 1)


def _pool_length_bins(histogram: np.ndarray, min_weight: int) -> list[np.ndarray]:
    """Merge adjacent length bins into pools with a weight of at least ``min_weight``.

    Each pool unpacks to (log2 lengths, ratios, weights). Returns an empty list if the total weight
    is too low.
    """
    _, counts = np.unique(histogram[:, 0], return_counts=True)
    cumulative_weights = np.cumsum(histogram[:, 2])
    split_indices, pooled_weight = [], 0
    for end in np.cumsum(counts):
        if cumulative_weights[end - 1] - pooled_weight >= min_weight:
            split_indices.append(end)
            pooled_weight = cumulative_weights[end - 1]
    return (
        [pool.T for pool in np.split(histogram, split_indices[:-1])]
        if split_indices
        else []
    )


def _weighted_median(samples: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(samples, 0.5, weights=weights, method="inverted_cdf")


def _running_median(samples: list[float]) -> np.ndarray:
    """Smooth values with a running median.

    This preserves trends while preventing many near duplicates of one length from skewing its band.
    """
    radii = (min(3, i, len(samples) - 1 - i) for i in range(len(samples)))
    return np.array(
        [
            np.median(samples[i - radius : i + radius + 1])
            for i, radius in enumerate(radii)
        ]
    )


def _passes_word_rules(text: bytes, rules: QualityRules) -> bool:
    words = text.split()
    has_min_words = len(words) >= max(rules.min_words, 1)
    return has_min_words and 100 * _count_repeated_words(
        words
    ) <= rules.max_repeat_percent * len(words)


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_BYTES + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _REPEAT_WINDOW + int(
        np.minimum(np.diff(repeat_starts), _REPEAT_WINDOW).sum()
    )


class _CompressionChecker:
    """Computes compression ratios and checks them against the bands."""

    def __init__(self, rules: QualityRules, bands: Bands):
        self._compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        self._chunk = rules.chunk_bytes
        lengths, self._lowest, self._highest = np.array(bands).T
        self._scale = np.log(lengths)

    def read(self, text: bytes) -> tuple[float | None, ...]:
        """Compute the compression metrics for a text.

        Returns the overall ratio, the fractions of bytes in chunks below and above their band, and
        the lower and upper bounds for the full text.
        """
        if not text:
            return None, 0.0, 0.0, None, None
        raw_sizes, ratios = self._ratios(text)
        lower_bounds = np.interp(np.log(raw_sizes), self._scale, self._lowest)
        upper_bounds = np.interp(np.log(raw_sizes), self._scale, self._highest)
        bytes_below, bytes_above = (
            raw_sizes[1:] @ is_outlier[1:]
            for is_outlier in (ratios < lower_bounds, ratios > upper_bounds)
        )
        return (
            ratios[0],
            bytes_below / len(text),
            bytes_above / len(text),
            lower_bounds[0],
            upper_bounds[0],
        )

    def cells(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return (length bin, ratio bin, weight) for the text and, if it has several, its chunks."""
        raw_sizes, ratios = self._ratios(text)
        bin_indices = np.rint(
            [np.log2(raw_sizes) * _LENGTH_STEPS, ratios * _RATIO_STEPS]
        ).astype(int)
        weights = np.maximum(raw_sizes * _TEXT_WEIGHT // len(text), 1)
        bins = list(zip(*bin_indices.tolist(), weights.tolist()))
        return bins if len(text) > self._chunk else bins[:1]

    def _ratios(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return uncompressed sizes and compression ratios for the full text, then for each chunk."""
        parts = [
            text,
            *(
                text[offset : offset + self._chunk]
                for offset in range(0, len(text), self._chunk)
            ),
        ]
        raw_sizes = np.array([len(part) for part in parts])
        compressed_sizes = np.array(
            [len(self._compressor.compress(part)) for part in parts]
        )
        return raw_sizes, np.minimum((compressed_sizes - _FRAME_BYTES) / raw_sizes, 1.0)
