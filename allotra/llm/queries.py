"""Queries that run the corpus operators on a folder of Parquet tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.llm.html_text import extract_text
from allotra.llm.licenses import scan_licenses
from allotra.llm.line_dedup import dedup_lines
from allotra.llm.packing import pack_documents
from allotra.llm.piece_sampling import encode_pieces
from allotra.llm.quality_classifier import train_quality_model
from allotra.llm.quality_rules import evaluate_quality
from allotra.llm.simhash import find_near_duplicate_groups
from allotra.llm.warc import read_warc, summarize_captures, write_warc
from allotra.staging import new_folder


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices in each document."""
    return scan_licenses(_read_texts(spark, folder)).drop("text")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each payload."""
    warc_folder = new_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_folder)
    return summarize_captures(read_warc(spark, warc_folder))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across all documents, keeping the first occurrence in the corpus."""
    return dedup_lines(_read_texts(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return evaluate_quality(_read_texts(spark, folder)).drop("text")


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a SentencePiece segmentation for each document and verify it by decoding."""
    encoded_df = encode_pieces(_read_texts(spark, folder))
    return encoded_df.withColumn(
        "n_pieces", F.expr("bigint(coalesce(array_size(piece_ids), 0))")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return checksum_pieces(pack_documents(_read_texts(spark, folder)))


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Co-train classifiers on the labels and predict each document's probability of high quality."""
    docs = read_table(spark, folder, "documents")
    scored_df = train_quality_model(docs, read_table(spark, folder, "labels")).score(
        docs
    )
    return scored_df.select(
        "doc_id", "quality_score", "kept", "content_score", "metadata_score"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
