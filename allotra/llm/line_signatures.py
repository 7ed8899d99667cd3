"""Signatures and filters for an exact Jaccard similarity join on the word sets of lines.

Given a global word order, two similar lines must share a word among their first few, the *prefix*
(Xiao, Wang, Lin and Yu, WWW 2008). Any fixed order gives exact results; rare words are sorted
first because they generate few candidate pairs.

A rare prefix word is used directly as a join key. A common word would match a fraction of the whole
corpus, so common words are keyed in pairs: with words partitioned into ``m`` classes, two of the
first ``m + 1`` words shared by two lines must be in the same class (based on Wang et al., SIGMOD
2016). Since ``m`` grows with line length, a line has at most about one key per word.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.llm.columns import index_range, let
from allotra.llm.word_codes import min_common_code

# Lines with more words than this get 64 additional parity bits.
_LONG_LINE_THRESHOLD = 64

_WORDS_PER_CLASS = 8


class SignatureScheme:
    """Join keys and filters for a given similarity threshold.

    Words that occur at least ``skew_threshold`` times are treated as common.
    """

    def __init__(self, threshold: float, skew_threshold: int):
        if not 0.5 < threshold <= 1:
            raise ValueError("the threshold must be above 0.5 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._above, self._below = ratio.as_integer_ratio()
        self._first_common = min_common_code(skew_threshold)

    def sketches(self, encoded_sets: DataFrame) -> DataFrame:
        """Compute the size, parity bitmaps and prefix of each (``place``, sorted ``codes``) row."""
        size, codes = F.size("codes"), F.col("codes")
        parity_template = "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft({}, int(code >> 48)))"
        half_parity = F.expr(parity_template.format("code & 1"))
        prefix_length = self._prefix_length(size)
        # A prefix that ends in a common word needs one extra word per class to build pair keys.
        needs_pairs = F.element_at(codes, prefix_length) >= self._first_common
        extra_length = F.when(
            needs_pairs, F.pow(2, _class_bits(size)).cast("int")
        ).otherwise(0)
        return encoded_sets.select(
            "place",
            size.alias("size"),
            F.expr(parity_template.format("1L")).alias("parity"),
            F.when(size > _LONG_LINE_THRESHOLD, half_parity).alias("half_parity"),
            F.slice(codes, 1, prefix_length + extra_length).alias("prefix"),
        )

    def word_postings(self, word_sets: DataFrame) -> DataFrame:
        """Return one posting per rare prefix word. Each key has fewer than ``skew_threshold``."""
        exploded = word_sets.select("*", F.posexplode("prefix").alias("skipped", "key"))
        rare_words = exploded.filter(F.col("key") < self._first_common)
        return self._postings(
            rare_words, key_before=F.get("prefix", F.col("skipped") - 1)
        )

    def pair_postings(self, word_sets: DataFrame) -> DataFrame:
        """Return one posting per pair of common prefix words in the same class.

        The shorter of two lines determines the number of classes, so keys are generated for every
        class count that the line or a shorter match can have.
        """
        size = F.col("size")
        prefix = F.col("prefix")
        num_classes = F.col("classes")
        prefix_length = self._prefix_length(size)
        common_indices = F.filter(
            index_range(0, F.least(prefix_length + num_classes, size)),
            lambda i: prefix[i] >= self._first_common,
        )
        entries = F.transform(
            common_indices,
            lambda i: F.struct((prefix[i] % num_classes).alias("class"), i.alias("at")),
        )

        def build_posting(first: Column, second: Column) -> Column:
            # Up to ``num_classes - 1`` of the words before the pair may also be shared.
            return F.struct(
                F.greatest(first["at"] - num_classes + 1, F.lit(0)).alias("skipped"),
                F.xxhash64(
                    num_classes, prefix[first["at"]], prefix[second["at"]]
                ).alias("key"),
            )

        class_bits = F.sequence(
            _class_bits(size - prefix_length + 1), _class_bits(size)
        )
        return self._postings(
            word_sets.filter(F.element_at(prefix, prefix_length) >= self._first_common)
            .withColumn("bits", F.explode(class_bits))
            .withColumn("classes", F.expr("shiftleft(1, bits)"))
            .select("*", F.inline(_class_pairs(F.sort_array(entries), build_posting))),
            key_before=F.lit(None).cast("long"),
        )

    def may_match(self, left_alias: str, right_alias: str) -> Column:
        """Build the length, positional and parity filter condition for two aliased postings."""

        def get_columns(name: str) -> tuple[Column, Column]:
            return F.col(f"{left_alias}.{name}"), F.col(f"{right_alias}.{name}")

        sizes, max_sizes, parities, half_parities = map(
            get_columns, ("size", "longest", "parity", "half_parity")
        )
        total_size = sizes[0].cast("long") + sizes[1]
        # Each differing parity bit implies a word that appears in only one of the two lines.
        half_diff = F.coalesce(half_parities[0].bitwiseXOR(half_parities[1]), F.lit(0))
        other_half_diff = parities[0].bitwiseXOR(parities[1]).bitwiseXOR(half_diff)
        hamming_distance = F.bit_count(half_diff) + F.bit_count(other_half_diff)
        return (
            (sizes[0] <= max_sizes[1])
            & (sizes[1] <= max_sizes[0])
            & self.is_enough(F.shiftright(total_size - hamming_distance, 1), total_size)
        )

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes.

        Both arguments must be 64-bit integer columns.
        """
        return overlap * self._below >= (total_size - overlap) * self._above

    def _postings(self, keyed_sets: DataFrame, key_before: Column) -> DataFrame:
        """Build postings with ``longest``, the maximum size of a match first sharing this key.

        Such a match shares none of the ``skipped`` words. Checking this bound in both directions
        applies both the length filter and the positional filter.
        """
        size = F.col("size")
        max_overlap = (size - F.col("skipped")).cast("long")
        max_total_size = F.call_function(
            "div", max_overlap * (self._above + self._below), F.lit(self._above)
        )
        max_match_size = (max_total_size - size).cast("int").alias("longest")
        sketch_columns = ("line_id", "size", "parity", "half_parity")
        return keyed_sets.select(
            *sketch_columns, max_match_size, "key", key_before.alias("key_before")
        )

    def _prefix_length(self, size: Column) -> Column:
        scaled_slack = size.cast("long") * (self._below - self._above)
        return F.call_function("div", scaled_slack, F.lit(self._below)).cast("int") + 1


def _class_bits(size: Column) -> Column:
    """Return log2 of the number of classes for a line of the given size."""
    return F.length(F.bin(F.floor(size / _WORDS_PER_CLASS))) - 1


def _class_pairs(sorted_entries: Column, combine) -> Column:
    """Apply ``combine`` to every pair of entries in the same class."""

    def build_pairs(entries: Column) -> Column:
        def is_class_boundary(i: Column) -> Column:
            return ~F.get(entries, i)["class"].eqNullSafe(
                F.get(entries, i - 1)["class"]
            )

        def pair_within_range(start: Column, stop: Column) -> Column:
            def pair_with_following(i: Column) -> Column:
                return F.transform(
                    index_range(i + 1, stop), lambda j: combine(entries[i], entries[j])
                )

            return F.flatten(
                F.transform(index_range(start, stop - 1), pair_with_following)
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(entries)), is_class_boundary),
            lambda starts: F.flatten(
                F.transform(
                    starts,
                    lambda start, i: pair_within_range(start, F.get(starts, i + 1)),
                )
            ),
        )

    return let(sorted_entries, build_pairs)
