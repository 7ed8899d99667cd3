"""Pivot-based similarity search for fingerprints within small tiles.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. Pairs whose largest bound exceeds the maximum distance are
pruned, and only the rest are verified. The output is a spanning forest of the verified links.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_LINKS_SCHEMA = pa.schema([("one", pa.int64()), ("other", pa.int64())])


def find_tile_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield links connecting the similar fingerprints in each tile.

    Input rows are (``tile``, ``side``, ``fingerprint``, ``distances``) and must be sorted by tile.
    Two rows in a tile are compared unless both are on side 1 or both are on side 2.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = [rows.slice(last_tile_start)]
        if last_tile_start:
            yield _build_spanning_forest(rows.slice(0, last_tile_start), max_distance)
    for rows in pending:
        yield _build_spanning_forest(rows, max_distance)


def _build_spanning_forest(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tiles, sides, fingerprints = (
        rows[name].to_numpy() for name in ("tile", "side", "fingerprint")
    )
    distances = rows["distances"].flatten().to_numpy().reshape(len(rows), -1)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    roots = np.arange(len(rows))
    # Vectorized across tiles: each iteration pairs every row with the one ``offset`` rows ahead.
    active = np.arange(len(rows))
    for offset in range(1, int((tile_ends - active).max())):
        active = active[active + offset < tile_ends[active]]
        left = active[(sides[active] & sides[active + offset]) == 0]
        left = left[roots[left] != roots[left + offset]]
        left = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_pairs(roots, left, left + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch(
        [fingerprints[non_roots], fingerprints[roots[non_roots]]], schema=_LINKS_SCHEMA
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return each row's updated root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
