"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from allotra.llm import simhash
from allotra.llm.components import find_component_roots
from allotra.operators import skew
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    prose,
)
from tests.support import records, collect_sorted_tuples


def expected_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def expected_components(fingerprints, max_distance=4):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {}
    for value in set(fingerprints):
        adjacent = (
            components[other]
            for other in components
            if (value ^ other).bit_count() <= max_distance
        )
        merged = frozenset({value}).union(*adjacent)
        components |= dict.fromkeys(merged, merged)
    return components


ROWS = [
    *(
        (doc_id, replace_random_words(prose(doc_id % 5, 300), doc_id, doc_id % 4))
        for doc_id in range(80)
    ),
    *edge_case_rows(),
]


def test_groups_match_pairwise_comparison(spark):
    fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in ROWS]
    components = expected_components(value for _, value in fingerprints)

    def min_doc_id(value):
        ids = (doc_id for doc_id, other in fingerprints if other in components[value])
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual = collect_sorted_tuples(
        simhash.find_near_duplicate_groups(
            make_documents_df(spark, ROWS, fingerprint="mine")
        )
    )
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in actual
    ) == Counter((doc_id, value, min_doc_id(value)) for doc_id, value in fingerprints)
    assert max(map(len, components.values())) > 3


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    components = expected_components(expected_fingerprint(text) for _, text in ROWS)
    deduplicated = records(
        simhash.drop_near_duplicates(make_documents_df(spark, ROWS, doc="mine"))
    )
    assert Counter(
        components[expected_fingerprint(row["text"])] for row in deduplicated
    ) == Counter(set(components.values()))
    assert {0, 1, 2, 3, 4} <= {row["doc_id"] for row in deduplicated}
    assert {row["doc"] for row in deduplicated} == {"mine"}


def test_skewed_buckets_are_tiled_without_losing_edges(spark, monkeypatch, setting):
    monkeypatch.setattr(simhash, "ROWS_PER_SLICE", 16)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 8)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    rng = random.Random(7)
    values = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 6)) for _ in range(120)
    ]
    signed_rows = [
        ((doc_id,), value - (value >> 63 << 64)) for doc_id, value in enumerate(values)
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc struct<doc_id:long>, fingerprint long"
    )
    components = expected_components(values)
    assert 5 < len(set(components.values())) < 100
    assert collect_sorted_tuples(
        simhash.group_fingerprints(fingerprints_df, 4).selectExpr(
            "doc.*", "keeper.doc_id k"
        )
    ) == [
        (doc_id, min(map(values.index, components[value])))
        for doc_id, value in enumerate(values)
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_near_duplicates_match_under_some_block_mask_at_any_corpus_size(fingerprints):
    masks = simhash._choose_block_masks(fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_finds_connected_components_of_randomly_ordered_chain(spark):
    nodes = random.Random(2).sample(range(-12, 12), 24)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 70), (81, 80), (80, 81)]
    )
    assert collect_sorted_tuples(find_component_roots(edges_df)) == [
        *((node, -12) for node in range(-11, 12)),
        (81, 80),
    ]


def test_handles_empty_input(spark):
    assert records(simhash.drop_near_duplicates(make_documents_df(spark, []))) == []
