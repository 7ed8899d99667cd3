"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output documents and the corpus directory.
All but the last preserve their input columns. Stages that send text to Python workers lower the
session's Arrow batch size; :func:`run` restores it on exit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allotra.functions.names import quoted
from allotra.llm.line_dedup import dedup_lines
from allotra.llm.packing import pack_documents
from allotra.llm.quality_classifier import train_quality_model
from allotra.llm.quality_rules import evaluate_quality
from allotra.llm.queries import read_table
from allotra.llm.simhash import drop_near_duplicates
from allotra.staging import (
    new_folder,
    eager_shuffle_cleanup,
    session_setting,
    stage,
    store,
    temporary_stages,
)

# Python workers retain the memory of their largest batch while later stages fill the JVM heap.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2MB")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, repetitive or incompressible."""
    _limit_arrow_batch_size(spark)
    return _select_input_columns(docs, evaluate_quality(docs).filter("kept"))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a classifier on ``docs`` and the corpus labels, then drop low-quality documents."""
    _limit_arrow_batch_size(spark)
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _select_input_columns(docs, model.score(docs).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` if present."""
    deduplicated = _select_input_columns(docs, dedup_lines(docs, threshold=0.8))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each segment's token IDs and checksum."""
    _limit_arrow_batch_size(spark)
    return pack_documents(docs, sequence_length=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    *filter_stages, (final_stage_name, final_stage_fn) = STAGES
    output_dir = new_folder(spark, final_stage_name)
    arrow_batch_limit = session_setting(spark, *_ARROW_BATCH_SIZE_CONF)
    with temporary_stages(spark), eager_shuffle_cleanup(spark), arrow_batch_limit:
        docs = read_table(spark, sf_dir, "documents")
        for stage_name, stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
        return store(final_stage_fn(spark, docs, sf_dir), output_dir)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. Stages evaluate lazily, so the setting must outlast their call."""
    spark.conf.set(*_ARROW_BATCH_SIZE_CONF)


def _select_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Drop the columns an operator added. Relies on operators keeping the input columns first."""
    return result.select(*map(quoted, result.columns[: len(docs.columns)])).toDF(
        *docs.columns
    )
