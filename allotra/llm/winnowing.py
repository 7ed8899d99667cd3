"""Document fingerprinting with winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each k-gram of tokens is hashed, and the minimum of every ``window`` consecutive hashes is selected
with its position, breaking ties by the rightmost. Two texts that share ``window + k - 1``
consecutive tokens are guaranteed to share a selected hash, at the same offset in that passage.

Everything is a per-row column expression, with no shuffles or Python UDFs. Both sliding-window
steps combine shifted copies of an array, so each token costs ``log k + log window`` operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allotra.llm.columns import PassthroughColumns, let

# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿"

WORD_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
CHARACTER_TOKEN_PATTERN = r"\S"


def fingerprint_documents(
    docs: DataFrame,
    k: int = 5,
    window: int = 8,
    token_pattern: str = WORD_TOKEN_PATTERN,
) -> DataFrame:
    """Add a ``fingerprint`` column by applying :func:`winnow` to each document's full text."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        passthrough.table, fingerprint=winnow(F.col("text"), k, window, token_pattern)
    )


def winnow(
    text: Column, k: int = 5, window: int = 8, token_pattern: str = WORD_TOKEN_PATTERN
) -> Column:
    """Return the selected (``position``, ``hash``) structs, ordered by zero-based token position.

    Tokens are the matches of the pattern in the lowercased text. Fewer than ``k`` tokens form a
    single k-gram, and fewer than ``window`` k-grams form a single window. A null text, or one
    without tokens, has an empty fingerprint.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(token_pattern), 0
    )
    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    kgrams = _rolling_hashes(_pad_array(hashes, k, lambda _: F.lit(0).cast("long")), k)
    # Negate the position so that ties between equal hashes resolve to the rightmost.
    ranked = F.transform(
        kgrams, lambda kgram, i: F.struct(kgram.alias("hash"), (-i).alias("back"))
    )
    minima = _sliding_minima(_pad_array(ranked, window, lambda arr: arr[0]), window)
    selected = let(
        minima, lambda arr: F.filter(arr, lambda x, i: _minimum_differs(x, arr, i - 1))
    )
    return F.transform(
        selected,
        lambda x: F.struct((-x["back"]).alias("position"), x["hash"].alias("hash")),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(entries, " ")


def _minimum_differs(minimum: Column, minima: Column, other_index: Column) -> Column:
    return ~minimum["back"].eqNullSafe(F.get(minima, other_index)["back"])


def _pad_array(values: Column, length: int, fill_fn) -> Column:
    """Right-pad a non-empty array to ``length`` with ``fill_fn(array)``."""

    def pad(arr: Column) -> Column:
        padding = F.array_repeat(fill_fn(arr), length - F.size(arr))
        return F.when(
            F.size(arr).between(1, length - 1), F.concat(arr, padding)
        ).otherwise(arr)

    return let(values, pad)


def _zip_shifted(left: Column, right: Column, shift: int, combine) -> Column:
    """Return ``combine(left[i], right[i + shift])`` for each ``i`` where ``right`` is in bounds."""
    length = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(
        F.slice(left, 1, length), F.slice(right, shift + 1, length), combine
    )


def _rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Compute each k-gram's cyclic polynomial hash: the XOR of its position-rotated token hashes."""

    def make_rotate_xor(bits: int):
        rotation = bits % 64
        return lambda left, right: (
            F.shiftleft(left, rotation).bitwiseOR(
                F.shiftrightunsigned(left, 64 - rotation)
            )
        ).bitwiseXOR(right)

    def hash_ngrams(unigrams: Column, span: int) -> Column:
        if span == 1:
            return unigrams
        if span % 2:
            return _zip_shifted(
                hash_ngrams(unigrams, span - 1), unigrams, span - 1, make_rotate_xor(1)
            )
        half = span // 2
        return let(
            hash_ngrams(unigrams, half),
            lambda arr: _zip_shifted(arr, arr, half, make_rotate_xor(half)),
        )

    return let(token_hashes, lambda unigrams: hash_ngrams(unigrams, k))


def _sliding_minima(values: Column, span: int) -> Column:
    """Compute the minimum of each window of ``span`` values from two subwindows that cover it."""
    if span == 1:
        return values
    return let(
        _sliding_minima(values, span - span // 2),
        lambda arr: _zip_shifted(
            arr, arr, span // 2, lambda left, right: F.least(left, right)
        ),
    )
