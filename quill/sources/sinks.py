"""Writers for result tables and summary records.

Tables are written as Parquet and read back, which both persists the result and cuts
the lineage for anything downstream.  Summary records (one-row results) are written as
JSON with NULL fields kept, so a missing statistic stays visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.sources.tables import CSV_DIALECT, REVIEW_SCHEMA


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_summary(summary: DataFrame, path: str) -> None:
    """Store a summary record under ``path`` as JSON lines, NULL fields included."""
    (summary.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))


def write_nested_json(df: DataFrame, path: str, outer: str, inner: str, value: str) -> None:
    """Write long-form ``(outer, inner, value)`` rows as one JSON object
    ``{outer: {inner: value}}``.

    The object is built with Spark's map functions; the grouping is over the (bounded)
    description keys, never over data rows.
    """
    per_outer = df.groupBy(outer).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(inner), F.col(value)))).alias("m"))
    doc = per_outer.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(outer), F.col("m")))).alias("doc"))
    doc.select(F.to_json("doc", {"ignoreNullFields": "false"}).alias("value")) \
        .coalesce(1).write.mode("overwrite").text(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path)


def write_reviews_csv(reviews: DataFrame, path: str, records_per_file: int = 500_000) -> None:
    """Export reviews as CSV for ``read_reviews_csv``.  A file is read by one task, so their length
    is bounded.  Load times are written as text, with microseconds and no time zone."""
    columns = [F.col(f.name).cast("string") if f.name == "loaded_at" else F.col(f.name) for f in REVIEW_SCHEMA.fields]
    (reviews.select(*columns).write.options(**CSV_DIALECT, maxRecordsPerFile=records_per_file, emptyValue='""')
     .csv(path))
