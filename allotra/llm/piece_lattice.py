"""Segmentation sampling over the lattice of a SentencePiece vocabulary (Kudo, ACL 2018).

Uses forward filtering and backward sampling. The forward pass sums the weights of all segmentations
of every prefix of a word. The backward pass starts at the end of the word and repeatedly samples
the preceding piece in proportion to its weight, which samples whole segmentations exactly.

Pieces never cross word boundaries, so each batch runs the forward pass once per distinct word and
vectorizes the backward pass over all occurrences.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from allotra.llm.batches import (
    dictionary_encode_chunks,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

# SentencePiece's whitespace marker. Literal occurrences in a text are encoded with byte fallback.
_SPACE_MARK = "▁"


class PieceModel:
    """A vocabulary with byte fallback, holding each id's bytes and log-probability, and a trie."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        is_special = (
            np.array(model.is_control(ids))
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        piece_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if is_byte_piece
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece, is_byte_piece in zip(model.id_to_piece(ids), is_byte)
        ]
        normal_ids = np.flatnonzero(~is_byte & ~is_special)
        if is_byte.sum() != 256 or any(
            re.search(rb"[^ ] ", piece_bytes[i]) for i in normal_ids
        ):
            raise ValueError(
                "the model needs byte fallback and pieces that stay within a word"
            )

        self._spellings = pc.if_else(
            is_special, b"", pa.array(piece_bytes, pa.large_binary())
        )
        self._byte_ids = np.array(
            sorted(np.flatnonzero(is_byte), key=piece_bytes.__getitem__)
        )
        self.log_probs = np.zeros(len(ids))
        self.log_probs[normal_ids] = _log_probs(
            np.array(model.get_score(ids))[normal_ids]
        )
        self.log_probs[is_byte] = self.log_probs.min()

        # Trie nodes are the prefixes of pieces. Node n + 1 is reached by edge n: (parent, byte).
        piece_to_id = {piece_bytes[i]: i for i in normal_ids}
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pa.array(
            [prefix_to_node[p[:-1]] << 8 | p[-1] for p in prefixes[1:]], pa.int32()
        )
        self._node_ids = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability to the power ``alpha``."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_bytes_and_offsets(prefixed_texts)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        words, first_word_indices = dictionary_encode_chunks(
            data, offsets, is_word_start
        )
        word_bytes, word_offsets = to_bytes_and_offsets(words.dictionary)
        lattice = _Lattice(word_offsets, *self._arcs(word_bytes, word_offsets))
        lattice.filter_forward(alpha * self.log_probs)

        word_ids = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_ids]
        ends = np.cumsum(lengths)
        # Random draws depend only on the text's seed and the offset within it, not on batching.
        salts = np.repeat(seeds - offsets[:-1], np.diff(first_word_indices))
        id_ending_at = np.full(len(data) + 1, -1, np.int32)
        nodes = word_offsets[1:][word_ids]
        starts = ends - lengths
        while len(nodes):
            ids, widths = lattice.draw(nodes, _uniform(salts + ends))
            id_ending_at[ends] = ids
            nodes, ends = nodes - widths, ends - widths
            active = np.flatnonzero(ends > starts)
            nodes = nodes[active]
            ends = ends[active]
            starts = starts[active]
            salts = salts[active]
        piece_ends = np.flatnonzero(id_ending_at >= 0)
        list_offsets = np.searchsorted(piece_ends, offsets, side="right").astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, id_ending_at[piece_ends], mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        piece_bytes = self._spellings.take(ids.flatten())
        data, offsets = to_bytes_and_offsets(piece_bytes)
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            data[a:b].tobytes().removeprefix(b" ")
            for a, b in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.binary(), mask=np.array(ids.is_null()))

    def _arcs(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find all piece occurrences in the words, as arrays of (end offset, byte width, id)."""
        is_char_start = data & 0xC0 != 0x80
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[word_offsets] = True
        char_starts = np.flatnonzero(is_char_start).astype(np.int32)
        char_widths = np.zeros(len(data), np.int8)
        char_widths[char_starts] = np.diff(char_starts, append=len(data))
        is_piece = np.zeros(len(data), bool)

        arcs = []
        positions = char_starts
        nodes = np.zeros(len(char_starts), np.int32)
        width = 0
        while len(positions):
            edges = pc.index_in(nodes << 8 | data[positions], value_set=self._edges)
            positions = positions + 1
            nodes = edges.fill_null(-1).to_numpy() + 1
            width = width + 1
            ids = self._node_ids[nodes]
            ends = positions[ids >= 0]
            arcs.append((ends, np.full(len(ends), width, np.int32), ids[ids >= 0]))
            is_piece[ends - width] |= char_widths[ends - width] == width
            active = np.flatnonzero((nodes > 0) & ~is_word_boundary[positions])
            positions = positions[active]
            nodes = nodes[active]

        # Add byte fallback arcs for characters that have no single-character piece.
        fallback_positions = np.flatnonzero(
            ~is_piece[char_starts][np.cumsum(is_char_start) - 1]
        )
        arcs.append(
            (
                fallback_positions + 1,
                np.ones(len(fallback_positions)),
                self._byte_ids[data[fallback_positions]],
            )
        )
        return tuple(
            np.concatenate(part, dtype=np.int32, casting="unsafe")
            for part in zip(*arcs)
        )


class _Lattice:
    """Segmentation lattice over concatenated words. Node ``n`` is the position after byte ``n - 1``."""

    def __init__(self, word_offsets, ends, widths, ids):
        order = np.argsort(ends, kind="stable")
        self._word_offsets = word_offsets
        self._ends = ends[order]
        self._widths = widths[order]
        self._ids = ids[order]
        self._first_arcs = lengths_to_offsets(
            np.bincount(ends, minlength=word_offsets[-1] + 1)
        )
        self._chance_before = np.zeros(len(ends), np.float32)

    def filter_forward(self, log_weights: np.ndarray) -> None:
        """Compute, for each arc, the cumulative probability of the shorter arcs into its node."""
        log_mass = np.zeros(self._word_offsets[-1] + 1)
        starts = self._word_offsets[:-1]
        stops = self._word_offsets[1:]
        for depth in range(1, int(np.max(stops - starts, initial=0)) + 1):
            is_active = starts + depth <= stops
            starts = starts[is_active]
            stops = stops[is_active]
            nodes = starts + depth
            nodes = nodes[self._first_arcs[nodes] < self._first_arcs[nodes + 1]]
            first_arcs = self._first_arcs[nodes]
            counts = self._first_arcs[nodes + 1] - first_arcs
            arc_offsets = lengths_to_offsets(counts)
            arcs = np.arange(arc_offsets[-1]) + np.repeat(
                first_arcs - arc_offsets[:-1], counts
            )
            widths = self._widths[arcs]
            prefix_log_mass = np.where(
                widths < depth, log_mass[self._ends[arcs] - widths], 0.0
            )
            scores = prefix_log_mass + log_weights[self._ids[arcs]]
            max_scores = np.maximum.reduceat(scores, arc_offsets[:-1])
            # Fixed-point weights keep cumulative sums exact, and so independent of other words.
            weights = (np.exp(scores - np.repeat(max_scores, counts)) * 2**32).astype(
                np.int64
            )
            cum_weights = lengths_to_offsets(weights)
            totals = np.diff(cum_weights[arc_offsets])
            log_mass[nodes] = max_scores + np.log(totals / 2**32)
            preceding_weights = cum_weights[:-1] - np.repeat(
                cum_weights[arc_offsets[:-1]], counts
            )
            self._chance_before[arcs] = preceding_weights / np.repeat(totals, counts)

    def draw(
        self, nodes: np.ndarray, uniform: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one incoming arc per node and return the piece ids and widths."""
        arcs = self._first_arcs[1:][nodes] - 1
        active = np.flatnonzero(uniform < self._chance_before[arcs])
        while len(active):
            arcs[active] -= 1
            active = active[uniform[active] < self._chance_before[arcs[active]]]
        return self._ids[arcs], self._widths[arcs]


def _log_probs(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log-probabilities by Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.arange(len(scores)) + 10)
    return np.log(weights / weights.sum())


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each counter using SplitMix64."""
    mixed = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return (mixed >> np.uint64(40)).astype(np.float32) / 2**24
