"""Near-duplicate detection using SimHash and pivot distance tables.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Hamming distances to
the pivots are then computed for each distinct fingerprint. A pivot table alone would require an
all-pairs comparison, so fingerprints are bucketed by blocks of bits. This misses no matches:
fingerprints within ``d`` bits differ in at most ``d`` blocks. Oversized buckets are split into
bounded-size tiles, and :mod:`allotra.llm.pivot_search` prunes and verifies the candidate pairs in
each tile.
"""

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.llm.batches import values
from allotra.llm.columns import PassthroughColumns, doc_key
from allotra.llm.components import find_component_roots
from allotra.llm.pivot_search import find_tile_links
from allotra.operators.skew import join_salted
from allotra.staging import (
    broadcast_if_small,
    new_folder,
    eager_shuffle_cleanup,
    stage,
    stage_with_metric,
    store,
    temporary_stages,
)

NUM_PIVOTS = 24

# Buckets with more fingerprints than this are split into slices. Each tile covers a pair of slices.
ROWS_PER_SLICE = 1_024

_SEED = 42
_SHINGLE_BATCH_SIZE = 32_768

# Shuffling one row costs about as much as checking this many pairs against the pivot table.
_PAIRS_PER_SHUFFLED_ROW = 32


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle, and null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in values(texts)],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if every id in
    the component is null.
    """
    return _group_documents(docs, shingle_words, max_distance).select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per :func:`find_near_duplicate_groups` group.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    canonical_df = (
        _group_documents(docs, shingle_words, max_distance)
        .filter("doc = keeper")
        .select("doc")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    deduplicated_df = passthrough.table.withColumn("doc", doc_key()).dropDuplicates(
        ["doc"]
    )
    return passthrough.restore(
        deduplicated_df.join(canonical_df.distinct().hint("merge"), "doc")
    )


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, len(words), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8").view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8")[0]
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        doc_key().alias("doc"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``keeper`` column to (``doc``, ``fingerprint``) rows.

    ``keeper`` is the canonical document of the row's connected component: the smallest ``doc``,
    with null ids ordered last.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    spark = fingerprints.sparkSession
    output_folder = new_folder(spark, "near-duplicates")
    with temporary_stages(spark), eager_shuffle_cleanup(spark):
        fingerprints = stage(fingerprints, "fingerprints")
        min_doc = F.min(F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc"))
        pivots = [F.xxhash64(F.lit(i)) for i in range(NUM_PIVOTS)]
        distances = [
            F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots
        ]
        pivot_table, num_fingerprints = stage_with_metric(
            fingerprints.groupBy("fingerprint")
            .agg(F.count("*").alias("copies"), min_doc.alias("first"))
            .withColumn("distances", F.array(*distances).cast("array<tinyint>")),
            "pivot-table",
            F.count("*"),
        )
        edges_df = (
            _assign_tiles(
                pivot_table, _choose_block_masks(num_fingerprints, max_distance)
            )
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                lambda batches: find_tile_links(batches, max_distance),
                "one long, other long",
            )
        )
        canonical_df = _select_canonical_docs(
            pivot_table, find_component_roots(edges_df).toDF("fingerprint", "root")
        )
        key_counts_df = pivot_table.select("fingerprint", "copies")
        return store(
            join_salted(fingerprints, canonical_df, key_counts_df, spread_by="doc"),
            output_folder,
        )


def _choose_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks mean more masks but smaller buckets, so the block count is chosen to minimize the
    estimated cost for the number of fingerprints.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            64 * (num_blocks - max_distance) / num_blocks
        )
        return math.comb(num_blocks, max_distance) * (
            _PAIRS_PER_SHUFFLED_ROW + bucket_size / 2
        )

    num_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    unsigned_masks = map(sum, combinations(block_masks, num_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def _assign_tiles(pivot_table: DataFrame, masks: list[int]) -> DataFrame:
    """Replicate each pivot table row to every tile in which it must be compared."""
    mask = F.col("mask")
    bucketed_df = pivot_table.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    ).withColumn("bucket", F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint"))))
    oversized_buckets_df = broadcast_if_small(
        bucketed_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("slices"))
        .filter("slices > 1")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    row_slice = F.pmod(F.xxhash64("fingerprint"), num_slices)
    paired_slice = F.col("met")
    return (
        bucketed_df.join(oversized_buckets_df, "bucket", "left")
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(
            F.xxhash64(
                "bucket",
                F.least(row_slice, paired_slice),
                F.greatest(row_slice, paired_slice),
            ).alias("tile"),
            F.when(row_slice < paired_slice, 1)
            .when(row_slice > paired_slice, 2)
            .otherwise(0)
            .cast("tinyint")
            .alias("side"),
            "fingerprint",
            "distances",
        )
    )


def _select_canonical_docs(pivot_table: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each distinct fingerprint to the canonical document of its connected component."""
    membership_df = pivot_table.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    components_df = stage(
        membership_df.groupBy("root").agg(
            F.count("*").alias("size"), F.min("first").doc.alias("keeper")
        ),
        "components",
    )
    return join_salted(
        membership_df,
        components_df.drop("size"),
        components_df.drop("keeper"),
        spread_by="fingerprint",
    ).select("fingerprint", "keeper")
