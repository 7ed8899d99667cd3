"""Utilities for loading tokenizer files."""

import os

from pyspark.sql import SparkSession

from allotra.sources import folders


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from any file system Spark can access.

    The file is read on the driver, and executors receive its contents with their tasks. If ``path``
    is None, ``default_name`` is read from the local folder set by the ``TOKENIZER_DIR`` environment
    variable.
    """
    if path is None:
        path = "file://" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], default_name)
        )
    file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
