"""Encode words as integers that sort by ascending corpus frequency.

A word's *code* holds its frequency level in the high bits and 56 bits of its hash in the low bits.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.llm.columns import optimization_barrier

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 3
_TOP_LEVEL = 127

# Each counting task shuffles one row per bucket it sees, so coalesce several partitions per task.
_PARTITIONS_PER_COUNT = 8

_OTHER_WHITESPACE = "\t\x0b\x0c\r"


def min_common_code(count: int) -> int:
    """Return a threshold code: any word with a lower code occurs fewer than ``count`` times."""
    return math.floor(math.log2(count) * _LEVELS_PER_DOUBLING) << _HASH_BITS


def build_word_sets(lines: DataFrame) -> DataFrame:
    """Return ``place`` and the sorted, distinct word hashes (``words``) of each non-blank line."""
    distinct_hashes = F.array_remove(F.array_distinct("words"), F.xxhash64(F.lit("")))
    # Use separate projections: everything in a projection with a lambda runs without codegen.
    return (
        lines.select(
            "place",
            optimization_barrier(_split_on_whitespace(F.col("line"))).alias("words"),
        )
        .select("place", _hash_words(F.col("words")).alias("words"))
        .select(
            "place", optimization_barrier(F.sort_array(distinct_hashes)).alias("words")
        )
        .filter(F.size("words") > 0)
    )


def compute_frequency_levels(
    lines: DataFrame, num_buckets: int, hashes: Column | None = None
) -> DataFrame:
    """Return a single row with an array of log-scaled word counts, one per hash bucket.

    Counts all ``hashes`` of every row, defaulting to the hashes of all words in ``line``. Bucket
    collisions can overestimate a word's frequency but never underestimate it. The array takes one
    byte per bucket regardless of vocabulary size.
    """
    spark = lines.sparkSession
    hashes = _hash_words(_tokenize(F.col("line"))) if hashes is None else hashes
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = num_cores * max(
        num_partitions // (_PARTITIONS_PER_COUNT * num_cores), 1
    )
    words = lines.coalesce(num_tasks).select(F.explode(hashes).alias("word"))
    counts = words.groupBy(
        _bucket_index(F.col("word"), num_buckets).alias("bucket")
    ).count()
    all_buckets = spark.range(num_buckets).toDF("bucket")
    dense_counts = all_buckets.join(
        counts.hint("shuffle_hash"), "bucket", "left"
    ).fillna(0)
    level = F.least(
        F.floor(F.log2(F.col("count") + 1) * _LEVELS_PER_DOUBLING), F.lit(_TOP_LEVEL)
    )
    entries = F.sort_array(F.collect_list(F.shiftleft("bucket", 8) + level))
    levels = F.transform(entries, lambda entry: entry.bitwiseAND(255).cast("tinyint"))
    return dense_counts.agg(levels.alias("levels"))


def build_sorted_codes(
    lines: DataFrame, levels: DataFrame, num_buckets: int, hashes: Column | None = None
) -> DataFrame:
    """Return ``place`` and the distinct word ``codes``, rarest first, of each row that has words.

    Words are read from ``line`` unless their distinct ``hashes`` are provided.
    """

    def encode_word(word_hash: Column) -> Column:
        level = F.col("levels")[_bucket_index(word_hash, num_buckets).cast("int")].cast(
            "long"
        )
        truncated_hash = F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        # Spark sorts an array without boxing only if its element type is non-nullable.
        return F.coalesce(
            F.shiftleft(level, _HASH_BITS).bitwiseOR(truncated_hash), F.lit(0)
        )

    hashes = hash_distinct_words(F.col("line")) if hashes is None else hashes
    # The levels must be inlined into the lambda: as a column they would be copied into every row.
    return (
        lines.withColumn("levels", levels.scalar())
        .select("place", F.transform(hashes, encode_word).alias("codes"))
        .select("place", optimization_barrier(F.sort_array("codes")).alias("codes"))
        .filter(F.size("codes") > 0)
    )


def hash_distinct_words(line: Column) -> Column:
    """Return the 64-bit hashes of a line's distinct lowercased words."""
    return F.array_distinct(_hash_words(_tokenize(line)))


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _tokenize(line: Column) -> Column:
    return F.array_remove(_split_on_whitespace(line), "")


def _split_on_whitespace(line: Column) -> Column:
    """Split a line into lowercased words; extra whitespace produces empty strings.

    Most lines contain only plain spaces, which can be split without a regular expression.
    """
    has_other_ws = reduce(operator.or_, map(line.contains, _OTHER_WHITESPACE))
    normalized = F.when(
        has_other_ws, F.regexp_replace(line, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    return F.split(F.lower(normalized), " ")


def _bucket_index(word_hash: Column, num_buckets: int) -> Column:
    return word_hash.bitwiseAND(num_buckets - 1)
