"""A review table kept as its deliveries.

Each delivery is a plain Parquet folder of its own, ``delivery=<number>``, with one row per reviewer
and product.  Writing one again replaces only that folder, so a delivery that is repeated after a
failure changes nothing.  The current table is the latest-wins aggregation over all of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.latest import latest_state


def store_delivery(rows: DataFrame, path: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/delivery={number}")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame | None:
    """All deliveries with their number as column ``delivery``; None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def next_delivery(spark: SparkSession, path: str) -> int:
    stored = read_deliveries(spark, path)
    return 0 if stored is None else (stored.agg(F.max("delivery")).first()[0] or 0) + 1


def merge_delivery(reviews: DataFrame, path: str, number: int) -> None:
    """Add reviews to the table; of each reviewer and product only the winning row is kept."""
    store_delivery(latest_state(reviews), path, number)


def current_reviews(spark: SparkSession, path: str) -> DataFrame | None:
    """One row per reviewer and product: a stored row stays unless a later delivery wins."""
    stored = read_deliveries(spark, path)
    return None if stored is None else latest_state(stored)
