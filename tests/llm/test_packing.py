"""Test sequence packing: lossless token ID round trips and sum-of-squares bin placement."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from allotra.llm.byte_pairs import BytePairEncoder
from allotra.llm.fill_levels import SumOfSquaresPacker
from allotra.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, edge_case_rows, prose
from tests.support import records, collect_sorted_tuples


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    rng = random.Random(3)
    parts = [*"    \n\n\t\ra1.é漢🙂  　\x1c\x85", "'s", "'ll", "the", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n % 14)) for n in range(6000)),
    ]
    texts += [f"a{char}b {char}1{char}. '{char}" for char in map(chr, range(0x500))]
    encoded = BytePairEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(5), 24
    packer, level_counts = SumOfSquaresPacker(capacity, max_open=10_000), Counter()

    def counts_after_add(level, size):
        updated = level_counts + Counter([level + size]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated.items() if fill < capacity}
        )

    for item in range(1500):
        size = rng.randint(1, capacity - 1)
        candidates = [level for level in [0, *level_counts] if level + size <= capacity]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in counts_after_add(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best
        assert len(list(packer.add(item, np.zeros(size)))) == (best + size == capacity)
        level_counts = counts_after_add(best, size)


def test_open_windows_are_bounded_when_no_two_items_fit_together():
    packer = SumOfSquaresPacker(10, max_open=5)
    windows = [window for item in range(20) for window in packer.add(item, np.zeros(6))]
    assert [sum(len(piece.ids) for piece in window) for window in windows] == [10] * 12


def test_packs_each_token_exactly_once_and_fills_sequences(spark, tokenizer):
    rows = [
        *((doc_id, prose(doc_id, 3 * doc_id)) for doc_id in range(120)),
        *edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows, shard="mine", length="also mine")
    packed_df = pack_documents(docs_df, sequence_length=256, docs_per_shard=50)
    pieces = records(packed_df)

    token_counts = Counter()
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"] > 0
        assert 4 * piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += piece["ids"]
        doc_key = piece["doc_id"], piece["doc_tokens"]
        token_counts.update(
            (*doc_key, *entry) for entry in enumerate(ids, piece["start"])
        )
    encoded_docs = [
        (doc_id, [*encode_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )
    sizes = sorted(len(ids) // 4 for ids in sequences.values())
    assert set(sizes[3:]) == {256}

    for row in records(assemble_sequences(packed_df, 256, pad_id=7)):
        padding = 0 if row["n_tokens"].bit_count() == 1 else 256 - row["n_tokens"]
        assert row["ids"] == sequences[row["sequence_id"]] + b"\7\0\0\0" * padding
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]), sequence_length=256, docs_per_shard=50
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert records(pack_documents(make_documents_df(spark, []))) == []
    assert collect_sorted_tuples(
        pack_documents(make_documents_df(spark, [(1, None)])), "length"
    ) == [(1,)]
    with pytest.raises(ValueError, match="byte-level"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        pack_documents(make_documents_df(spark, []), path)
