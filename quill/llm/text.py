"""Helpers that the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.sources.tables import table_path

TOKENIZER_DIR = "TOKENIZER_DIR"

#: Largest batch of texts that a Python function gets at once; one longer text is a batch of its own.
BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def small_batches(spark: SparkSession) -> None:
    """Bound what an executor holds of texts beside the heap.  Batches are counted in rows
    otherwise, and ten thousand long texts take hundreds of megabytes in each task.  The
    setting stays in the session, since Spark reads it when a query runs."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def whole_text(column: str | Column) -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def remainder(key: str, of: int) -> Column:
    """A repeatable share of the keys: crc32 of the key's decimal text, modulo ``of``."""
    return F.crc32(F.col(key).cast("string")) % of


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def put(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns, replacing any of the same name in any letter case."""
    taken = {name.lower() for name in columns}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken],
                       *[value.alias(name) for name, value in columns.items()])
