"""Test quality rule counts against a reference implementation, and reject reasons on known text."""

import base64
import random
import re
import string
from collections import Counter

import pytest

from allotra.llm.quality_rules import QualityRules, fit_bands, evaluate_quality
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    physical_plan,
    prose,
)
from tests.support import records


def random_base64_text(num_bytes):
    """Return synthetic random bytes as base64, split by spaces so the chunks count as words."""
    encoded = base64.b64encode(random.Random(0).randbytes(num_bytes)).decode()
    return " ".join(re.findall(".{1,60}", encoded))


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_counts_match_reference_implementation(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "é ", "#", "\n", "\r\n"], k=n)) for n in range(90)
    ]
    boundary_texts = [f"a b c d e {prose(3, n, 99)} a b c d e" for n in (39, 40)]
    rows = [*enumerate(boundary_texts + random_texts), *edge_case_rows()]
    actual = records(
        evaluate_quality(make_documents_df(spark, rows, KEPT="mine", found="also mine"))
    )
    assert len(actual) == len(rows)
    assert [row["base_failed"] for row in actual[:2]] == [True, False]
    for row in actual:
        assert row.items() >= expected_counts(row["text"]).items()
        assert row["kept"] == (row["reject_reason"] is None)
        assert not (row["kept"] and row["base_failed"])
        assert (row["orig_KEPT"], row["found"]) == ("mine", "also mine")


CASES = [
    *((prose(size, size), None) for size in (10, 30, 100, 1_000, 30_000)),
    (" ".join(f"{'-' * 40}{i}" for i in range(200)), "repetitive"),
    (random_base64_text(3_000), "incompressible"),
    (prose(5, 2_500) + " " + random_base64_text(8_000), "odd_chunks"),
    (prose(6, 2_500) + " " + "ab" * 6_000, "odd_chunks"),
    (prose(7, 9_000) + " " + random_base64_text(3_000), None),
    (None, "too_few_words"),
    ("buy now " * 50, "repeated_words"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_by_id(
        evaluate_quality(
            make_documents_df(spark, [(i, c[0]) for i, c in enumerate(CASES)])
        )
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_bands_reject_junk_and_keep_prose_of_any_length(verdicts, case):
    assert verdicts[case]["reject_reason"] == CASES[case][1]


def clean_texts(count=600):
    return [prose(seed, round(10 * 400 ** (seed / count))) for seed in range(count)]


def subtle_junk_cases():
    """Map synthetic junk texts that pass the word-count rules to their expected reject reasons."""
    rng = random.Random(11)
    keywords = prose(12, 60).split()
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(1_400)
    )
    spam = " ".join(rng.choices(keywords, k=1_500))
    suffixed_words = (
        word + rng.choice(["***", "&&&"]) for word in prose(14, 1_000).split()
    )
    return {
        spam: "repetitive",
        " ".join(f"{word} {word}" for word in prose(13, 800).split()): "repetitive",
        " ".join(suffixed_words): "repetitive",
        gibberish: "incompressible",
        f"{prose(15, 1_300)} {spam[:4_000]} {gibberish[:3_000]}": "odd_chunks",
    }


def get_reject_reasons(spark, texts, **options):
    rows_by_id = collect_by_id(
        evaluate_quality(make_documents_df(spark, list(enumerate(texts))), **options)
    )
    return [rows_by_id[doc_id]["reject_reason"] for doc_id in range(len(texts))]


def test_rejects_corpus_outliers_and_keeps_all_prose(spark):
    junk, clean = subtle_junk_cases(), clean_texts()
    assert get_reject_reasons(spark, [*junk, *clean]) == [
        *junk.values(),
        *[None] * len(clean),
    ]


def test_exact_and_near_duplicates_do_not_skew_bands(spark):
    # Synthetic text with every word doubled.
    doubled = " ".join(f"{word} {word}" for word in prose(16, 110).split())
    duplicates = [f"{doubled} {i}" for i in range(700)] + [
        next(iter(subtle_junk_cases()))
    ] * 700
    clean = clean_texts()
    assert get_reject_reasons(spark, duplicates + clean) == ["repetitive"] * len(
        duplicates
    ) + [None] * len(clean)


def test_small_batch_can_reuse_bands_fitted_on_corpus(spark):
    junk = subtle_junk_cases()
    assert (
        fit_bands(make_documents_df(spark, list(enumerate(junk))))
        == QualityRules().bands
    )
    bands = fit_bands(make_documents_df(spark, list(enumerate(clean_texts()))))
    assert get_reject_reasons(spark, [*junk, prose(17, 60_000)], bands=bands) == [
        *junk.values(),
        None,
    ]


@pytest.mark.parametrize("usual", [12, 60, 300, 3_000])
def test_keeps_prose_with_length_atypical_for_corpus(spark, usual):
    sizes = [*[usual] * 80, 10, 30, 100, 1_000, 30_000]
    assert not any(
        get_reject_reasons(
            spark, [prose(seed, size) for seed, size in enumerate(sizes)]
        )
    )


def test_filter_evaluates_udf_once_and_handles_empty_input(spark):
    filtered_df = evaluate_quality(make_documents_df(spark, [(1, "a")])).filter("kept")
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert records(evaluate_quality(make_documents_df(spark, []))) == []
