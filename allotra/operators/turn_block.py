"""Sequential placement of one block of parties within a task; see :mod:`allotra.operators.turns`.

A party's placement depends on earlier ones only when a cell reaches capacity. Each chunk of parties
is therefore placed speculatively in one vectorized step, using the capacity at the start of the
chunk. Cumulative sums then determine the prefix of parties whose placements are valid.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from allotra.keys import GROUP_KEYS
from allotra.operators.packed import (
    columns_by_name,
    serialize_table,
    deserialize_tables,
)

_INT64_MAX = 2**63 - 1
_MIN_CHUNK_SIZE = 16

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def enter(parties: pa.Table, order: Sequence[str]) -> list[dict]:
    """Sort and serialize the block's parties into one ``packed`` row, plus one row per group."""
    block = parties["block"][0]
    lots = pa.Table.from_struct_array(pc.list_flatten(parties["lots"].combine_chunks()))
    groups = lots.group_by(list(GROUP_KEYS), use_threads=False).aggregate([])
    queue = parties.drop_columns("block").combine_chunks()
    queue = queue.sort_by([(name, "ascending") for name in order])
    group_rows = {"block": pa.repeat(block, len(groups)), **columns_by_name(groups)}
    return [
        {"block": pa.repeat(block, 1), "packed": serialize_table(queue)},
        group_rows,
    ]


def play(queue: pa.Table, rooms: pa.Table, fallback: bool) -> list[dict]:
    """Place the block's parties and return the decisions, followed by the usage per cell.

    The decisions are one ``packed`` row holding the lots with ``office_code`` and ``whole``. The
    usage rows extend ``rooms`` with the capacity ``used`` and with ``tipping``, the capacity
    threshold below which every rejection still holds.
    """
    parties = deserialize_tables(queue["packed"])
    lots = pa.Table.from_struct_array(pc.list_flatten(parties["lots"]))
    party_indices = pc.list_parent_indices(parties["lots"].combine_chunks()).to_numpy()
    candidates, num_options = _candidate_cells(
        parties, lots, party_indices, rooms, fallback
    )
    choices, used, thresholds = _choose_cells(
        candidates,
        num_options,
        party_indices,
        lots["contracts"].to_numpy(),
        rooms["room"].to_numpy(),
    )
    chosen_cells = candidates[np.arange(len(lots)), choices]
    decisions = {
        **columns_by_name(
            parties.drop_columns(["lots", "options"]).take(party_indices)
        ),
        **columns_by_name(lots),
        "office_code": rooms["office_code"].take(
            pa.array(chosen_cells, mask=chosen_cells == len(rooms))
        ),
        "whole": choices < num_options,
    }
    usage = {**columns_by_name(rooms), "used": used, "tipping": thresholds}
    return [
        {"block": queue["block"], "packed": serialize_table(pa.table(decisions))},
        usage,
    ]


def _candidate_cells(
    parties: pa.Table,
    lots: pa.Table,
    party_indices: np.ndarray,
    rooms: pa.Table,
    fallback: bool,
) -> tuple[np.ndarray, int]:
    """Return each lot's ordered candidate cells and how many of them are its party's options.

    A cell is identified by its row index in ``rooms``. The sentinel ``len(rooms)`` means no cell
    and terminates every candidate list.
    """
    sentinel = len(rooms)

    def index_of(values, value_set) -> np.ndarray:
        return (
            pc.index_in(values, value_set=value_set)
            .fill_null(sentinel)
            .to_numpy()
            .astype(np.int64)
        )

    def group_key(table: pa.Table) -> pa.Array:
        codes = [index_of(table[name], rooms[name]) for name in GROUP_KEYS]
        return pa.array(np.ravel_multi_index(codes, [sentinel + 1] * len(GROUP_KEYS)))

    cell_groups, lot_groups = (
        index_of(group_key(table), group_key(rooms)) for table in (rooms, lots)
    )
    offices = rooms["office_code"]
    options = parties["options"].combine_chunks()
    office_indices = index_of(options.flatten(), offices)
    lot_options = _to_padded_matrix(
        options.value_parent_indices().to_numpy(),
        office_indices,
        len(parties),
        sentinel,
    )[party_indices]
    cell_keys = pa.array(cell_groups * (sentinel + 1) + index_of(offices, offices))
    option_cells = index_of(
        (lot_groups[:, None] * (sentinel + 1) + lot_options).ravel(), cell_keys
    )

    merit_order = np.lexsort([rooms["merit_rank"].to_numpy(), cell_groups])[
        : sentinel * fallback
    ]
    fallback_cells = _to_padded_matrix(
        cell_groups[merit_order], merit_order, sentinel + 1, sentinel
    )[lot_groups]
    candidates = [
        option_cells.reshape(lot_options.shape),
        fallback_cells,
        np.full((len(lots), 1), sentinel),
    ]
    return np.hstack(candidates), lot_options.shape[1]


def _to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int, fill_value: int
) -> np.ndarray:
    """Arrange ``values`` in a padded matrix. ``row_indices`` must be sorted in ascending order."""
    col_indices = np.arange(len(row_indices)) - np.searchsorted(
        row_indices, row_indices
    )
    matrix = np.full((num_rows, col_indices.max(initial=0) + 1), fill_value)
    matrix[row_indices, col_indices] = values
    return matrix


def _choose_cells(
    candidates, num_options: int, party_indices, sizes, capacity
) -> tuple[np.ndarray, ...]:
    """Return each lot's chosen candidate index, and each cell's usage and ``tipping`` threshold."""
    capacity = np.append(capacity, 0)
    sentinel = len(capacity) - 1
    used = np.zeros_like(capacity)
    thresholds = np.full_like(capacity, _INT64_MAX)
    choices = np.zeros(len(sizes), np.int64)
    start, chunk_size = 0, _MIN_CHUNK_SIZE
    while start < len(sizes):
        chunk = slice(
            start, np.searchsorted(party_indices, party_indices[start] + chunk_size)
        )
        chunk_cells = candidates[chunk]
        chunk_parties = party_indices[chunk] - party_indices[start]
        required = used[chunk_cells] + sizes[chunk, None]
        fits = required <= capacity[chunk_cells]
        party_offsets = np.flatnonzero(np.diff(chunk_parties, prepend=-1))
        feasible = fits.copy()
        feasible[:, :num_options] = np.logical_and.reduceat(
            fits[:, :num_options], party_offsets
        )[chunk_parties]
        feasible[:, -1] = True
        chunk_choices = feasible.argmax(axis=1)
        chosen_cells = chunk_cells[np.arange(len(chunk_cells)), chunk_choices]

        over_capacity = (chosen_cells != sentinel) & (
            cumsum_by_key(chosen_cells, sizes[chunk]) > (capacity - used)[chosen_cells]
        )
        num_valid = (
            party_offsets[chunk_parties[over_capacity.argmax()]]
            if over_capacity.any()
            else len(chunk_cells)
        )
        rejected = ~fits[:num_valid] & (
            np.arange(chunk_cells.shape[1]) < chunk_choices[:num_valid, None]
        )
        np.minimum.at(
            thresholds,
            chunk_cells[:num_valid][rejected],
            required[:num_valid][rejected],
        )
        np.add.at(used, chosen_cells[:num_valid], sizes[chunk][:num_valid])
        choices[start : start + num_valid] = chunk_choices[:num_valid]
        start = start + num_valid
        chunk_size = max(2 * chunk_parties[num_valid - 1], _MIN_CHUNK_SIZE)
    return choices, used[:sentinel], thresholds[:sentinel]


def cumsum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``values`` within each key."""
    order = np.argsort(keys, kind="stable")
    prefix_sums = np.concatenate([[0], np.cumsum(values[order])])
    result = np.empty_like(values)
    result[order] = (
        prefix_sums[1:] - prefix_sums[np.searchsorted(keys[order], keys[order])]
    )
    return result
