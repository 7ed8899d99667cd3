"""Test winnowing against a pure-Python rolling hash and sliding-window scan."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from allotra.llm.winnowing import (
    CHARACTER_TOKEN_PATTERN,
    WORD_TOKEN_PATTERN,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    prose,
    has_no_python_udfs,
)
from tests.support import records


def rotate_left(value, shift):
    shift %= 64
    return (value << shift | value >> (64 - shift)) % 2**64


def expected_fingerprint(text, k, window, pattern):
    tokens = re.findall(pattern, (text or "").lower(), re.ASCII)
    hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    if not hashes:
        return []
    hashes += [0] * (k - len(hashes))
    kgram_hashes, rolling_hash = [], 0
    for i, token_hash in enumerate(hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (rotate_left(hashes[i - k], k) if i >= k else 0)
        )
        if i >= k - 1:
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    selected_positions = {
        min(
            range(start, min(start + window, len(kgram_hashes))),
            key=lambda i: (kgram_hashes[i], -i),
        )
        for start in range(max(len(kgram_hashes) - window + 1, 1))
    }
    return [
        {"position": i, "hash": kgram_hashes[i]} for i in sorted(selected_positions)
    ]


@pytest.mark.parametrize(
    "k, window, pattern",
    [
        (5, 8, WORD_TOKEN_PATTERN),
        (1, 1, WORD_TOKEN_PATTERN),
        (6, 5, CHARACTER_TOKEN_PATTERN),
    ],
)
def test_fingerprints_match_reference_implementation(spark, k, window, pattern):
    rows = [*((size, prose(size, size)) for size in range(20)), *edge_case_rows()]
    result_df = fingerprint_documents(
        make_documents_df(spark, rows, fingerprint="mine"), k, window, pattern
    )
    actual = records(result_df)
    assert len(actual) == len(rows) and has_no_python_udfs(result_df)
    for row in actual:
        assert row["fingerprint"] == expected_fingerprint(
            row["text"], k, window, pattern
        )
        assert row["orig_fingerprint"] == "mine"


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    passage = prose(99, 5 + 8 - 1)
    rows = [
        (offset, f"{prose(offset, offset)} {passage} {prose(100 + offset, 30)}")
        for offset in range(30)
    ]
    rows_by_id = collect_by_id(fingerprint_documents(make_documents_df(spark, rows)))
    aligned_fingerprints = [
        {(entry["position"] - offset, entry["hash"]) for entry in row["fingerprint"]}
        for offset, row in rows_by_id.items()
    ]
    assert set.intersection(*aligned_fingerprints)


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    text_a, text_b = prose(1, 400), prose(2, 400)
    pairs = [
        (text_a, text_a.upper()),
        (None, ""),
        (text_a, text_b),
        (text_a, ""),
        (text_a, f"{text_a} {text_b}"),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity_df = pairs_df.select(
        jaccard_similarity(winnow(F.col("a")), winnow(F.col("b")))
    )
    similarities = [row[0] for row in similarity_df.collect()]
    assert similarities[:4] == [1, 1, 0, 0] and 0.4 < similarities[4] < 0.6


def test_handles_empty_input(spark):
    assert records(fingerprint_documents(make_documents_df(spark, []))) == []
