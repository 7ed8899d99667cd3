"""SentencePiece encoding with subword regularization, and lossless decoding.

Training on sampled segmentations makes a model robust to how text is split. Sampling is seeded by
each row's key, so the ids are deterministic across reruns, task retries and partitionings. No
shuffle is required.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.llm.batches import split_batches
from allotra.llm.columns import PassthroughColumns
from allotra.llm.piece_lattice import PieceModel
from allotra.llm.vocabularies import read_vocabulary

_TEXT_BATCH_BYTES = 2**20
_DECODE_BATCH_ROWS = 256


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Encode each row, returning ``doc_id``, the sampled ``piece_ids`` and a ``lossless`` flag.

    Segmentations are sampled in proportion to their probability to the power ``alpha``: 0 samples
    uniformly, and a large value selects the most likely one. Use a different ``seed`` per epoch.
    The text is not normalized, and out-of-vocabulary characters use byte fallback. ``lossless``
    indicates whether decoding the ids reproduced the text.

    A null text yields null and an empty text yields no ids. Invalid UTF-8 is replaced with U+FFFD.
    """
    if not alpha >= 0:
        raise ValueError("alpha must not be negative")
    model = _load_piece_model(docs, model_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            ids = model.sample(batch["text"], batch["seed"].to_numpy(), alpha)
            lossless = pc.equal(
                model.decode(ids), batch["text"].cast(pa.binary())
            ).fill_null(True)
            yield pa.record_batch(
                {"doc_id": batch[0], "piece_ids": ids, "lossless": lossless}
            )

    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("seed"),
        F.make_valid_utf8("text").alias("text"),
    ).mapInArrow(encode, "doc_id long, piece_ids array<int>, lossless boolean")


def decode_pieces(encoded_docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, preserving nulls and skipping control ids."""
    model = _load_piece_model(encoded_docs, model_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids), _DECODE_BATCH_ROWS)
        chunks = [
            model.decode(ids.slice(start, _DECODE_BATCH_ROWS)) for start in starts
        ]
        return pa.concat_arrays(chunks)

    passthrough = PassthroughColumns(encoded_docs, "piece_ids")
    text = F.make_valid_utf8(decode("piece_ids").cast("string"))
    return passthrough.restore(passthrough.table, text=text)


def _load_piece_model(df: DataFrame, path: str | None) -> PieceModel:
    return PieceModel(read_vocabulary(df.sparkSession, path, "piece_bpe_32k.model"))
