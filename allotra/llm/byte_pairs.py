"""Batched byte-level BPE tokenization that encodes each distinct word once per batch."""

import json
import re
from array import array
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from allotra.llm.batches import (
    dictionary_encode_chunks,
    lengths_to_offsets,
    to_bytes_and_offsets,
    values,
)

# Leading bytes of UTF-8 characters that cannot be whitespace.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True

# The byte-level pre-tokenizer pattern for ASCII and the Latin, Greek and Cyrillic letters, which
# are stable across Unicode versions. Words with other characters fall back to the full tokenizer.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ"
_PLAIN_TEXT_PATTERN = re.compile(f"[\n -~{_LETTERS}]*")
_PRETOKENIZE_PATTERN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+"
)

# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if a word's token ids could depend on the surrounding words."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without normalizer or prefix space"
        )


class BytePairEncoder:
    """Batch encoder equivalent to tokenizing each text with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
        escaped_tokens = (re.escape(token.content) for token in added_tokens.values())
        self._added = re.compile("|".join(escaped_tokens) or "(?!)")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids as little-endian uint32. Nulls are treated as empty."""
        data, offsets = to_bytes_and_offsets(texts)
        # The pre-tokenizer always splits before a space that is followed by a word.
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= _STARTS_WORD[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        words, word_offsets = dictionary_encode_chunks(data, offsets, is_word_start)
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids_by_word.offsets.to_numpy()[word_offsets]
        return np.split(ids_by_word.values.to_numpy(), token_offsets[1:-1])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        apply_bpe = self._tokenizer.model.tokenize

        @cache
        def encode_pretoken(pretoken: str) -> bytes:
            byte_level_text = (
                pretoken.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            return array(
                "I", [token.id for token in apply_bpe(byte_level_text)]
            ).tobytes()

        # Bypass the full tokenizer where possible: it spends most of its time on unused offsets.
        id_buffer = array("I")
        for word in values(words):
            if _PLAIN_TEXT_PATTERN.fullmatch(word) and not self._added.search(word):
                id_buffer.frombytes(
                    b"".join(map(encode_pretoken, _PRETOKENIZE_PATTERN.findall(word)))
                )
            else:
                id_buffer.extend(
                    self._tokenizer.encode(word, add_special_tokens=False).ids
                )
        token_ids = np.asarray(id_buffer, "<u4")
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            to_bytes_and_offsets(words)[1],
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)
