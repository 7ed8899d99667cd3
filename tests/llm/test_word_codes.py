"""Test word hashes and frequency-ordered codes against pure-Python tokenization and counting."""

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from allotra.llm.word_codes import (
    min_common_code,
    compute_frequency_levels,
    build_sorted_codes,
    hash_distinct_words,
)


def line_table(spark, lines):
    return spark.createDataFrame(pa.table({"place": range(len(lines)), "line": lines}))


def test_hashes_are_equal_only_for_equal_words(spark):
    varied_lengths = " ".join(
        "x" * count + suffix for count in range(40) for suffix in ("a", "b", "\0")
    )
    swapped_halves = "aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"
    lines = [
        varied_lengths,
        None,
        "",
        "a\tb\x0bc\x0cd\re  ä ö",
        swapped_halves,
        "y" * 100_000,
        varied_lengths,
    ]
    words = [re.findall(r"\S+", line or "", re.ASCII) for line in lines]
    hashed_df = line_table(spark, lines).select(
        "place", hash_distinct_words(F.col("line"))
    )
    hashes = [line_hashes or [] for _, line_hashes in sorted(hashed_df.collect())]

    assert list(map(len, hashes)) == list(map(len, words))
    all_words = sum(words, [])
    all_hashes = sum(hashes, [])
    assert (
        len(set(zip(all_words, all_hashes)))
        == len(set(all_words))
        == len(set(all_hashes))
    )


def test_codes_are_distinct_and_sorted_by_frequency_across_partitions(spark):
    corpus = ["Often\tOFTEN often" + " seldom" * (i < 5) for i in range(50)]
    levels_df = compute_frequency_levels(
        line_table(spark, [*corpus, "once", None]).repartition(5), 4096
    )
    lines_df = line_table(
        spark, ["once", "seldom", "often", " ", "often once often seldom"]
    )
    codes = dict(build_sorted_codes(lines_df, levels_df, 4096).collect())

    assert {i: len(line_codes) for i, line_codes in codes.items()} == {
        0: 1,
        1: 1,
        2: 1,
        4: 3,
    }
    assert codes[0] + codes[1] + codes[2] == codes[4]
    assert codes[1][0] < min_common_code(150) <= codes[2][0]
    level_counts = Counter(level for level in levels_df.first().levels if level)
    assert level_counts == {int(3 * math.log2(count + 1)): 1 for count in (1, 5, 150)}
