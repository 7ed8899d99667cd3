"""Wave-based admission of one holder block within a task; see :mod:`allotra.operators.admission`.

The block's offers are sorted by holder and integer-encoded once. Each wave then reads only the
encoded offers that are still pending, and decisions are joined back to lots after the last wave.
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
from allotra.operators.turn_block import cumsum_by_key

# A cell's free quota is stored as negative demand in an opening-balance row. That row uses this
# block id so that it sorts before every holder in the cell's queue.
INITIAL_WAVE = -1

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def initialize_block(lots: pa.Table, unit_keys: Sequence[str]) -> list[dict]:
    """Serialize the block's ``lots`` and pending ``offers``, and compute its first-wave demand."""
    block = lots["block"][0].as_py()
    holders = lots["holder"].combine_chunks()
    lots = lots.take(pc.array_sort_indices(holders, null_placement="at_start"))
    offer_maps = lots["offers"].combine_chunks()
    lot_ids = np.repeat(
        np.arange(len(lots), dtype=np.int32), np.diff(offer_maps.offsets.to_numpy())
    )
    group_ids = _factorize_rows(*(lots[name].combine_chunks() for name in GROUP_KEYS))
    cell_ids = _factorize_rows(pa.array(group_ids[lot_ids]), offer_maps.items)
    offer_index_by_cell = np.zeros(cell_ids.max(initial=-1) + 1, np.int64)
    offer_index_by_cell[cell_ids] = np.arange(len(cell_ids))
    cells = lots.select(GROUP_KEYS).take(lot_ids[offer_index_by_cell])
    cells = cells.append_column(
        "office_code", offer_maps.items.take(offer_index_by_cell)
    )
    unit_ids = _factorize_rows(*(lots[name].combine_chunks() for name in unit_keys))
    offers = pa.table(
        {
            "lot": lot_ids,
            "cell": cell_ids,
            "priority": offer_maps.keys.cast(pa.int32()),
            "unit": np.where(lots["holder"].is_valid().to_numpy(), unit_ids + 1, 0)[
                lot_ids
            ],
            "contracts": lots["contracts"].cast(pa.int64()).take(lot_ids),
        }
    )
    stored = {
        "block": [block],
        "lots": serialize_table(lots.drop_columns("offers")),
        "offices": serialize_table(cells.select(["office_code"])),
        "verdicts": _serialize_decisions(offers.slice(0, 0), np.zeros(0, bool)),
    }
    return [stored, *_pending_offer_rows(block, offers, cells)]


def evaluate_offers(
    pending: pa.Table, prior_demand: pa.Table, priority: int
) -> list[dict]:
    """Evaluate the offers at ``priority``; return the ``verdicts``, quota used and pending offers.

    ``prior_demand`` has, per cell, the ``contracts`` queued before this block minus the free quota.
    """
    if not len(pending):
        return [columns_by_name(prior_demand)]
    block = pending["block"][0].as_py()
    offers = deserialize_tables(pending["offers"])
    cells = deserialize_tables(pending["cells"])
    unit_ids = offers["unit"].to_numpy()
    in_wave = offers["priority"].to_numpy() == priority
    wave_offers = offers.filter(in_wave)
    wave_cells, wave_units, sizes = (
        wave_offers[name].to_numpy() for name in ("cell", "unit", "contracts")
    )

    capacity = np.zeros(len(cells), np.int64)
    capacity[prior_demand["cell"].to_numpy()] = -prior_demand["contracts"].to_numpy()
    admitted = np.zeros(unit_ids.max() + 1, bool)
    admitted[wave_units] = True
    admitted[wave_units[cumsum_by_key(wave_cells, sizes) > capacity[wave_cells]]] = (
        False
    )
    # Unit 0 is reserved for lots with a null holder. They get no decision and leave the queue.
    admitted[0] = False

    decisions = _serialize_decisions(
        wave_offers.filter(wave_units > 0), admitted[wave_units[wave_units > 0]]
    )
    used_quota = _demand_by_cell(
        INITIAL_WAVE, wave_offers.filter(admitted[wave_units]), cells
    )
    remaining = offers.filter(~in_wave & ~admitted[unit_ids] & (unit_ids > 0))
    return [
        {"block": [block], "verdicts": decisions},
        used_quota,
        *_pending_offer_rows(block, remaining, cells),
    ]


def decided_lots(stored: pa.Table) -> pa.Table:
    """Return every lot with its admitted offer's ``priority`` and ``office_code``, null if none."""
    lots = deserialize_tables(stored["lots"])
    decisions = deserialize_tables(stored["verdicts"])
    admitted = decisions.filter(decisions["admitted"]).sort_by("cell")
    is_unplaced = np.ones(len(lots), bool)
    is_unplaced[admitted["lot"].to_numpy()] = False
    parts = [_with_offers(lots, admitted, stored), lots.filter(is_unplaced)]
    return pa.concat_tables(parts, promote_options="default")


def refused_lots(stored: pa.Table) -> pa.Table:
    """Return one row per rejected offer, with the lot's columns, ``priority`` and ``office_code``."""
    decisions = deserialize_tables(stored["verdicts"])
    rejected = decisions.filter(pc.invert(decisions["admitted"]))
    return _with_offers(deserialize_tables(stored["lots"]), rejected, stored)


def _with_offers(lots: pa.Table, offers: pa.Table, stored: pa.Table) -> pa.Table:
    offices = deserialize_tables(stored["offices"])["office_code"].take(offers["cell"])
    offered_lots = lots.take(offers["lot"]).append_column(
        "priority", offers["priority"]
    )
    return offered_lots.append_column("office_code", offices)


def _serialize_decisions(offers: pa.Table, admitted: np.ndarray) -> pa.Array:
    offer_keys = offers.select(["lot", "cell", "priority"])
    return serialize_table(offer_keys.append_column("admitted", pa.array(admitted)))


def _pending_offer_rows(block: int, offers: pa.Table, cells: pa.Table) -> list[dict]:
    """Return the pending offers as one row, plus per-cell demand at the lowest priority value."""
    if not len(offers):
        return []
    next_offers = offers.filter(
        pc.equal(offers["priority"], pc.min(offers["priority"]))
    )
    demand = _demand_by_cell(block, next_offers, cells)
    demand["priority"] = pa.repeat(next_offers["priority"][0], len(demand["cell"]))
    num_lots = 1 + np.count_nonzero(np.diff(offers["lot"].to_numpy()))
    queue = {
        "block": [block],
        "queued": [num_lots],
        "offers": serialize_table(offers),
        "cells": serialize_table(cells),
    }
    return [queue, demand]


def _demand_by_cell(block: int, offers: pa.Table, cells: pa.Table) -> dict:
    totals = np.zeros(len(cells), np.int64)
    np.add.at(totals, offers["cell"].to_numpy(), offers["contracts"].to_numpy())
    cell_ids = np.flatnonzero(totals)
    cell_cols = columns_by_name(cells.take(cell_ids))
    return {
        **cell_cols,
        "block": np.full(len(cell_ids), block),
        "cell": cell_ids,
        "contracts": totals[cell_ids],
    }


def _factorize_rows(*columns: pa.Array) -> np.ndarray:
    """Encode each distinct row of the columns as an integer from 0, treating null as a value."""
    codes = np.zeros(len(columns[0]), np.int32)
    for column in columns:
        encoded = pc.dictionary_encode(column, null_encoding="encode")
        composite_codes = (
            codes.astype(np.int64) * len(encoded.dictionary)
            + encoded.indices.to_numpy()
        )
        codes = pc.dictionary_encode(pa.array(composite_codes)).indices.to_numpy()
    return codes
