"""Document tokenization and packing into fixed-length training sequences.

Documents are hash-partitioned into shards. Each shard is sorted, then tokenized and packed in a
single streaming pass, so the text is shuffled once, a task buffers only its open sequences, and a
retried task produces the same output.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from allotra.llm.batches import (
    to_record_batches,
    split_batches,
    coalesce_batches,
    release_memory,
)
from allotra.llm.byte_pairs import BytePairEncoder, validate_byte_level_tokenizer
from allotra.llm.fill_levels import SumOfSquaresPacker
from allotra.llm.vocabularies import read_vocabulary

_TEXT_BATCH_BYTES = 16 * 2**20

# Maximum total capacity, in tokens, of a task's open sequences.
_MAX_BUFFERED_TOKENS = 16 * 2**20

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    eos_id: int = 1,
    docs_per_shard: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Each document is encoded with a byte-level ``tokenizers`` file and terminated with ``eos_id``;
    a null or empty text yields only that token. Every input row is packed, including duplicates
    and rows with a null ``doc_id``, and every token belongs to exactly one piece.

    A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers.
    A document is split only if it exceeds the sequence length or to fill the last gaps in its
    shard, so all but about one sequence per shard are full.
    """
    if sequence_length < 1 or docs_per_shard < 1:
        raise ValueError("sequence_length and docs_per_shard must be at least 1")
    tokenizer_json = read_vocabulary(
        docs.sparkSession, tokenizer_path, "byte_bpe_50k.json"
    ).decode()
    validate_byte_level_tokenizer(tokenizer_json)
    eos = np.array([eos_id], "<u4")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = BytePairEncoder(tokenizer_json)
        for batch in split_batches(
            coalesce_batches(batches, _TEXT_BATCH_BYTES), "text", _TEXT_BATCH_BYTES
        ):
            ids_with_eos = (
                np.concatenate([ids, eos]) for ids in encoder.encode(batch["text"])
            )
            yield from zip(
                batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), ids_with_eos
            )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, documents in groupby(tokenize(batches), itemgetter(0)):
            yield from to_record_batches(
                _pack_shard(shard, documents, sequence_length), _PIECES_SCHEMA
            )
        release_memory()

    num_shards = max(1, math.ceil(docs.count() / docs_per_shard))
    return (
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .withColumn("turn", F.xxhash64("doc_id", "text"))
        .withColumn("shard", F.pmod("turn", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "turn")
        .mapInArrow(pack, from_arrow_schema(_PIECES_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``n_tokens`` and piece ``offsets``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_length
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _pack_shard(
    shard: int, documents: Iterable[tuple], capacity: int
) -> Iterator[tuple]:
    def iter_sequences():
        packer = SumOfSquaresPacker(
            capacity, max_open=max(2, _MAX_BUFFERED_TOKENS // capacity)
        )
        for _, doc_id, ids in documents:
            yield from packer.add((doc_id, len(ids)), ids)
        yield from packer.close()

    for sequence_id, sequence in enumerate(iter_sequences(), shard << 32):
        offset = 0
        for (doc_id, doc_tokens), start, ids in sequence:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
