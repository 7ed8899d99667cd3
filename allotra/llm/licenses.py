"""Detect license notices using MinHash LSH for candidates and exact containment to verify them.

A notice is a tiny part of a document, so signatures are computed over short overlapping windows.
Even a window shares few shingles with a template, and at such low Jaccard similarity, single-hash
bands are the cheapest way to meet the recall guarantee of :func:`compute_num_bands`.

Only built-in Spark functions are used. Signature computation, band lookup and partial deduplication
of hits run in one codegen stage. Only documents with a hit are shuffled for verification.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.llm.columns import PassthroughColumns, doc_key, index_range, let
from allotra.llm.license_templates import TEMPLATES, Template
from allotra.operators.sieve import split_by_key_hash
from allotra.staging import broadcast_if_small, stage, union_all

SHINGLE_WORDS = 3

# Sliding window size and stride, in shingles.
WINDOW_SIZE = 8
WINDOW_STRIDE = 6

_MATCHES_SCHEMA = "array<struct<license:string,template_no:int,containment:double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Add ``licenses``, a sorted array of the licenses detected, and ``license_matches``.

    A template matches if the text contains at least ``min_containment`` of its three-word shingles
    and its entire ``required`` phrase, ignoring case and punctuation. Each match records the
    license, the template index and the exact containment. There are no false positives, and the
    false negative probability per match is at most ``miss_chance``.

    Null or empty text yields empty arrays. Each template must have at least three words.
    """
    if not (0 < min_containment <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_containment must be in (0, 1] and miss_chance in (0, 1)")
    templates_df = _build_template_table(docs.sparkSession, templates)
    template_sizes = [
        size for (size,) in templates_df.select(F.size("shingles")).collect()
    ]
    if min(template_sizes) == 0:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    num_bands = compute_num_bands(template_sizes, min_containment, miss_chance)

    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = passthrough.table.withColumn("doc", doc_key())
    template_struct = F.struct("license", "template_no", "shingles", "required")
    candidates = stage(
        _compute_window_bands(keyed_docs, num_bands)
        .join(
            broadcast_if_small(_compute_template_bands(templates_df, num_bands)), "band"
        )
        .select("doc", "template_no")
        .distinct()
        .join(templates_df, "template_no")
        .groupBy("doc")
        .agg(F.collect_list(template_struct).alias("candidates")),
        "license-candidates",
    )
    verified_matches = F.when(
        F.isnotnull("candidates"), _verify_candidates(min_containment)
    )
    key_hash = F.xxhash64("doc")
    candidate_docs, unmatched_docs = split_by_key_hash(
        keyed_docs, key_hash, candidates.select(key_hash)
    )
    # Avoid a broadcast join: the candidates are far larger in memory than their file size suggests.
    joined_docs = candidate_docs.join(candidates.hint("merge"), "doc", "left")
    annotated_docs = union_all([joined_docs, unmatched_docs]).withColumn(
        "matches", F.coalesce(verified_matches, F.array().cast(_MATCHES_SCHEMA))
    )
    return passthrough.restore(
        annotated_docs,
        licenses=F.array_distinct("matches.license"),
        license_matches=F.col("matches"),
    )


def compute_num_bands(
    template_sizes: Iterable[int], min_containment: float, miss_chance: float
) -> int:
    """Return the number of bands needed to retrieve each match with probability ``1 - miss_chance``.

    A band collides if a shared shingle has the minimum hash among the template's ``m`` shingles and
    the rest of its window. For each shared shingle, the probability of this is at least
    ``1 / (m + WINDOW_SIZE - 1)``. These events are mutually exclusive, so their probabilities add
    up regardless of where the shingles occur in the text.
    """
    collision_probability = min(
        math.ceil(min_containment * m - 1e-9) / (m + WINDOW_SIZE - 1)
        for m in template_sizes
    )
    return math.ceil(math.log(miss_chance) / math.log1p(-collision_probability))


def _tokenize(text: Column | str = "text") -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _join_with_padding(words: Column) -> Column:
    """Join words with spaces and pad both ends with a space. An empty array yields one space."""
    padding = F.array(F.lit(""))
    return F.array_join(F.concat(padding, words, padding), " ")


def _distinct_shingles() -> Column:
    """Return the distinct word shingles of the ``text`` column."""

    def build_shingles(words: Column) -> Column:
        return F.transform(
            index_range(0, F.size(words) - SHINGLE_WORDS + 1),
            lambda start: F.concat_ws(
                " ", *(words[start + offset] for offset in range(SHINGLE_WORDS))
            ),
        )

    return F.array_distinct(let(_tokenize(), build_shingles))


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if not templates:
        raise ValueError("there must be at least one template")
    columns = zip(*(Template(*template) for template in templates))
    licenses, texts, phrases = (F.lit(list(column)) for column in columns)
    templates_df = spark.range(1).select(
        F.posexplode(texts).alias("template_no", "text")
    )
    license_id = licenses[F.col("template_no")].alias("license")
    required_phrase = _join_with_padding(
        _tokenize(phrases[F.col("template_no")])
    ).alias("required")
    return broadcast_if_small(
        templates_df.select(
            "template_no",
            license_id,
            _distinct_shingles().alias("shingles"),
            required_phrase,
        )
    )


def _explode_band_seeds(num_bands: int) -> Column:
    """Generate one row per band with the ``seed`` for its hash function."""
    seeds = ", ".join(f"xxhash64({band})" for band in range(num_bands))
    return F.expr(f"explode(array({seeds})) AS seed")


def _shingle_hash(word_hashes: Column, start: Column) -> Column:
    return F.xxhash64(*(word_hashes[start + offset] for offset in range(SHINGLE_WORDS)))


def _band_hash(shingle_hash: Column) -> Column:
    return F.xxhash64(shingle_hash.bitwiseXOR(F.col("seed")))


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _compute_template_bands(templates_df: DataFrame, num_bands: int) -> DataFrame:
    def hash_with_seed(shingle: Column) -> Column:
        return _band_hash(_shingle_hash(_hash_words(F.split(shingle, " ")), F.lit(0)))

    min_hash = F.array_min(F.transform("shingles", hash_with_seed))
    return templates_df.select("*", _explode_band_seeds(num_bands)).select(
        "template_no", min_hash.alias("band")
    )


def _compute_window_bands(keyed_docs: DataFrame, num_bands: int) -> DataFrame:
    """Return one MinHash row per window and band, padding short windows with the last shingle."""
    last_shingle_index = F.size("hashes") - SHINGLE_WORDS
    window_starts = F.when(
        last_shingle_index >= 0,
        F.sequence(F.lit(0), last_shingle_index, F.lit(WINDOW_STRIDE)),
    )
    shingle_columns = {
        f"shingle_{offset}": _shingle_hash(
            F.col("hashes"), F.least(F.col("start") + offset, last_shingle_index)
        )
        for offset in range(WINDOW_SIZE)
    }
    return (
        keyed_docs.select("doc", _hash_words(_tokenize()).alias("hashes"))
        .withColumn("start", F.explode(window_starts))
        .withColumns(shingle_columns)
        .select("doc", *shingle_columns, _explode_band_seeds(num_bands))
        .select(
            "doc",
            F.least(*(_band_hash(F.col(name)) for name in shingle_columns)).alias(
                "band"
            ),
        )
    )


def _verify_candidates(min_containment: float) -> Column:
    """Return the candidates that pass the required phrase and exact shingle containment checks."""

    def filter_by_required_phrase(text: Column) -> Column:
        return F.filter(
            "candidates", lambda template: text.contains(template["required"])
        )

    def score_candidates(shingles: Column) -> Column:
        def score_template(template: Column) -> Column:
            num_shared = F.size(F.array_intersect(shingles, template["shingles"]))
            return F.struct(
                template["license"].alias("license"),
                template["template_no"].alias("template_no"),
                (num_shared / F.size(template["shingles"])).alias("containment"),
            )

        return F.transform(
            let(_join_with_padding(_tokenize()), filter_by_required_phrase),
            score_template,
        )

    matches = let(_distinct_shingles(), score_candidates)
    return F.sort_array(
        F.filter(matches, lambda match: match["containment"] >= min_containment)
    )
