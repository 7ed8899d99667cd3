"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Implements an exact set-similarity join with built-in functions, in four steps:

1. Deduplicate identical word sets, keeping the first occurrence (map-side where possible).
2. Apply prefix, length and positional filters to find *candidates*: lines with a possible match.
3. Re-read the words of the candidates only, to verify their Jaccard similarity.
4. Rebuild the documents from the remaining lines.

One earlier match is enough to remove a line, so its search stops there. Each line is compared with
the earliest line under each of its keys, then with all candidates in samples of increasing size.
This keeps the pair count linear in the number of near duplicates, while a line is still retained
only after every possible match has been checked.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allotra.llm.columns import (
    PassthroughColumns,
    optimization_barrier,
    doc_key,
    index_range,
    let,
)
from allotra.llm.line_signatures import SignatureScheme
from allotra.llm.word_codes import (
    compute_frequency_levels,
    build_sorted_codes,
    hash_distinct_words,
    build_word_sets,
)
from allotra.staging import (
    broadcast_if_small,
    new_folder,
    eager_shuffle_cleanup,
    session_setting,
    stage,
    stage_with_metric,
    store,
    temporary_stages,
)

# Size ratio between consecutive candidate samples.
_SAMPLE_GROWTH = 16

# Number of a line's preceding keys stored per posting, used to skip pairs already generated.
_REMEMBERED_KEYS = 4

# The vocabulary overflows the small first-level aggregate map, so rare words would need two lookups.
_TWO_LEVEL_AGGREGATE_CONF = "spark.sql.codegen.aggregate.map.twolevel.enabled"


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    bucket_bits: int = 20,
    skew_threshold: int = 1024,
) -> DataFrame:
    """Remove from ``text`` every line that matches an earlier one; add ``n_lines``, ``n_removed``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first, ties broken by text hash),
    then by position. Two lines match if their sets of lowercased words, compared by hash, have a
    Jaccard similarity of at least ``threshold``. An earlier line counts as a match even if it is
    itself removed. Blank lines are kept, a null text stays null and has zero lines, and a document
    whose lines are all removed is kept with an empty text.

    The other parameters only affect performance: word frequencies use ``2 ** bucket_bits`` buckets,
    and a join key with at least ``skew_threshold`` lines is never processed by a single task.
    """
    spark = docs.sparkSession
    signatures = SignatureScheme(threshold, skew_threshold)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_docs = passthrough.table.withColumn("doc", doc_key())

    folder = new_folder(spark, "kept-lines")
    with temporary_stages(spark), eager_shuffle_cleanup(spark):
        with session_setting(spark, _TWO_LEVEL_AGGREGATE_CONF, "false"):
            word_sets = stage(
                dedup_word_sets(keyed_docs, signatures, 2**bucket_bits), "sets"
            )
        postings = _find_candidate_postings(word_sets, signatures, skew_threshold)
        candidates = stage(_with_line_positions(postings, word_sets), "suspects")
        duplicate_ids = _find_duplicate_line_ids(
            candidates, _get_candidate_words(keyed_docs, candidates), signatures
        )
        kept_lines = store(
            _collect_kept_lines(word_sets.join(duplicate_ids, "line_id", "left_anti")),
            folder,
        )

    rebuilt_docs = (
        keyed_docs.join(kept_lines.hint("shuffle_hash"), "doc", "left")
        .withColumn("outcome", let(_split_lines(), _rebuild_text))
        .withColumn(
            "text", F.when(F.isnotnull("text"), F.array_join("outcome.lines", "\n"))
        )
    )
    n_lines = F.col("outcome.n_lines").cast("long")
    return passthrough.restore(
        rebuilt_docs, n_lines=n_lines, n_removed=n_lines - F.size("outcome.lines")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def dedup_word_sets(
    keyed_docs: DataFrame, signatures: SignatureScheme, num_buckets: int
) -> DataFrame:
    """Return one row per distinct word set, with a new ``line_id``, its first ``place`` and sketch.

    Word frequency is counted over distinct sets, since only those are joined on the word's key.
    Counting and sorting the words reuse the same shuffle, so the text is tokenized only once.
    """
    lines = keyed_docs.select(
        "doc", F.posexplode(_split_lines()).alias("line_no", "line")
    ).select(F.struct("doc", "line_no").alias("place"), "line")
    word_sets = (
        build_word_sets(lines)
        .groupBy(F.xxhash64("words"), F.xxhash64(F.size("words"), "words"))
        .agg(F.min(F.struct("place", "words")).alias("first"))
        .select("first.*")
    )
    words = F.col("words")
    encoded_sets = build_sorted_codes(
        word_sets,
        compute_frequency_levels(word_sets, num_buckets, words),
        num_buckets,
        words,
    )
    return signatures.sketches(encoded_sets).withColumn(
        "line_id", F.monotonically_increasing_id()
    )


def _find_candidate_postings(
    word_sets: DataFrame, signatures: SignatureScheme, skew_threshold: int
) -> DataFrame:
    """Return postings that pass the filters against another line, plus all postings of hot keys."""
    rare_postings = _prune_postings(signatures.word_postings(word_sets), signatures)
    postings = stage(
        signatures.pair_postings(word_sets).unionByName(rare_postings), "postings"
    )
    hot_keys = broadcast_if_small(
        postings.groupBy("key")
        .count()
        .filter(f"count >= {skew_threshold}")
        .select("key")
    )
    unskewed_postings = postings.join(hot_keys, "key", "left_anti")
    filtered_postings = _filter_postings_with_partner(
        unskewed_postings, unskewed_postings, signatures
    )
    return filtered_postings.unionByName(
        postings.join(hot_keys, "key", "left_semi")
    ).drop("key_before")


def _prune_postings(postings: DataFrame, signatures: SignatureScheme) -> DataFrame:
    """Keep only the few postings whose key and size allow a pair of lines to pass the filters."""
    size_bounds = broadcast_if_small(
        stage(compute_size_bounds(postings, signatures), "size-spans")
    )
    in_bounds = postings.join(size_bounds, "key").filter(
        "greatest(size, longest) >= least AND size <= most"
    )
    return in_bounds.drop("least", "most")


def compute_size_bounds(postings: DataFrame, signatures: SignatureScheme) -> DataFrame:
    """Compute per-key size bounds (``least``, ``most``) for the longer line of any candidate pair.

    The shorter line's posting must allow a match of its own size. This holds only for the first
    half of a prefix (its rarest words), so probing just those postings avoids most comparisons.
    """
    # Keep the filter and join from being pushed below the shuffle, so both sides can reuse it.
    partitioned = postings.repartition("key").withColumn(
        "longest", optimization_barrier(F.col("longest"))
    )
    longer_postings = _filter_postings_with_partner(
        partitioned, partitioned.filter("longest >= size"), signatures
    )
    return longer_postings.groupBy("key").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )


def _filter_postings_with_partner(
    postings: DataFrame, other_postings: DataFrame, signatures: SignatureScheme
) -> DataFrame:
    """Semi-join with ``other_postings`` on key and filters, skipping pairs with equal previous keys."""
    join_condition = (
        F.expr("one.key = other.key")
        & signatures.may_match("one", "other")
        & F.expr("one.line_id != other.line_id")
        & F.expr("coalesce(one.key_before != other.key_before, true)")
    )
    return postings.alias("one").join(
        other_postings.alias("other").hint("merge"), join_condition, "left_semi"
    )


def _with_line_positions(postings: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Add the line's position (``place``) and preceding keys (``keys_before``) to each posting.

    Similar lines share most of their keys. A pair that passes the filters on one key also passes
    on any key that precedes it in both lines, so it can be skipped for the later key.
    """
    line_window = Window.partitionBy("line_id").orderBy(F.desc("longest"), "key")
    preceding_keys = F.collect_list("key").over(
        line_window.rowsBetween(-_REMEMBERED_KEYS, -1)
    )
    positions = word_sets.select("line_id", "place")
    return postings.join(positions, "line_id").withColumn("keys_before", preceding_keys)


def _get_candidate_words(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the full word set of each candidate line."""
    candidates_by_doc = candidates.groupBy("place.doc").agg(
        F.collect_set(F.struct("line_id", "place.line_no")).alias("wanted")
    )

    def extract_word_sets(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: F.struct(
                line["line_id"].alias("line_id"),
                hash_distinct_words(lines[line["line_no"]]).alias("words"),
            ),
        )

    candidate_words = keyed_docs.join(
        broadcast_if_small(candidates_by_doc), "doc"
    ).select(F.inline(let(_split_lines(), extract_word_sets)))
    return stage(candidate_words.dropDuplicates(["line_id"]), "suspect-words")


def _find_duplicate_line_ids(
    candidates: DataFrame, words: DataFrame, signatures: SignatureScheme
) -> DataFrame:
    """Return the ``line_id`` of every candidate that matches an earlier line."""
    first_posting = F.min(F.struct("place", *candidates.drop("key", "place").columns))
    key_stats = candidates.groupBy("key").agg(
        first_posting.alias("first"), F.count("*").alias("lines")
    )
    earliest_lines, max_lines_per_key = stage_with_metric(
        key_stats, "earliest-lines", F.max("lines")
    )
    max_sample_id = int(math.log(max_lines_per_key or 1, _SAMPLE_GROWTH))
    uniform_hash = (F.shiftrightunsigned(F.xxhash64("place"), 11) + 1) / 2**53
    sample_id = F.least(
        F.floor(-F.log(float(_SAMPLE_GROWTH), uniform_hash)), F.lit(max_sample_id)
    )
    join_condition = (
        F.expr("line.key = partner.key")
        & signatures.may_match("line", "partner")
        & F.expr("partner.place < line.place")
        & ~F.arrays_overlap("line.keys_before", "partner.keys_before")
    )
    is_match = signatures.is_enough(
        F.size(F.array_intersect("words", "partner_words")).cast("long"),
        F.size("words").cast("long") + F.size("partner_words"),
    )

    samples = (candidates.filter(sample_id == i) for i in range(max_sample_id, -1, -1))
    duplicate_ids = candidates.select("line_id").limit(0)
    for partners in (earliest_lines.select("key", "first.*"), *samples):
        lines = candidates.join(duplicate_ids, "line_id", "left_anti").alias("line")
        pairs = broadcast_if_small(
            lines.join(partners.alias("partner"), join_condition)
            .select("line.line_id", F.col("partner.line_id").alias("partner_id"))
            .distinct()
        )
        verified_pairs = (
            words.toDF("partner_id", "partner_words")
            .join(pairs, "partner_id")
            .join(words.join(pairs, "line_id", "left_semi"), "line_id")
            .filter(is_match)
        )
        duplicate_ids = broadcast_if_small(
            duplicate_ids.union(verified_pairs.select("line_id").distinct())
        )
    return duplicate_ids


def _collect_kept_lines(word_sets: DataFrame) -> DataFrame:
    """Collect ``kept`` line numbers per ``doc``, using flat keys as they sort faster than a struct."""
    lines = word_sets.select("place.doc.*", "place.line_no").repartition(
        "version", "doc_id"
    )
    lines_by_doc = lines.groupBy("version", "doc_id").agg(
        F.collect_list("line_no").alias("kept")
    )
    return lines_by_doc.select(F.struct("doc_id", "version").alias("doc"), "kept")


def _rebuild_text(lines: Column) -> Column:
    """Return a struct of the original line count and the ``kept`` and blank lines, in order."""
    n_lines = F.coalesce(F.array_size(lines), F.lit(0))
    blank_indices = F.filter(index_range(0, n_lines), lambda i: ~lines[i].rlike(r"\S"))
    output_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("kept", F.array()))
    )
    output_lines = F.transform(output_indices, lambda i: lines[i])
    return F.struct(n_lines.alias("n_lines"), output_lines.alias("lines"))
