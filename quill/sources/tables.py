"""Explicit schemas and checked readers for the input tables.

Every reader passes an explicit schema to ``spark.read`` so no inference pass runs and a
drifted file fails fast.  Parquet scans keep predicate pushdown and column pruning: jobs
select only the columns they need and Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("brand", T.StringType()),
    T.StructField("description", T.StringType()),
])

CREDIT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("acquisition_type", T.StringType()),
    T.StructField("snapshot_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("vantage3_score", T.DoubleType()),
    T.StructField("annual_income", T.DoubleType()),
    T.StructField("all0000", T.DoubleType()),
    T.StructField("bad", T.DoubleType()),
    T.StructField("bad_balance", T.DoubleType()),
    T.StructField("trades_open", T.LongType()),
    T.StructField("revolving_util", T.DoubleType()),
    T.StructField("inquiries_6m", T.LongType()),
    T.StructField("months_since_delinq", T.DoubleType()),
    T.StructField("debt_to_income", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("term_months", T.LongType()),
    T.StructField("apr", T.DoubleType()),
    T.StructField("employment_length", T.StringType()),
    T.StructField("home_ownership", T.StringType()),
    T.StructField("months_on_book", T.LongType()),
])

RATING_VECTOR_SCHEMA = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
])

SNAPSHOT_DATE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])


class SchemaMismatch(ValueError):
    """Raised when a table lacks a column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Fail when a column of ``expected`` is missing or has a different type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name].simpleString() != field.dataType.simpleString():
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def _read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The footer schema is compared first, so a drifted file reports which column is
    # wrong instead of failing inside a task; the scan itself uses the explicit schema.
    check_schema(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The review table, or the CSV export ``user_reviews.csv`` where the folder has only that."""
    try:
        return _read_checked(spark, table_path(root, "user_reviews"), REVIEW_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_reviews_csv(spark, f"{root.rstrip('/')}/user_reviews.csv")


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return _read_checked(spark, table_path(root, "product_meta"), PRODUCT_SCHEMA)


def read_credit(spark: SparkSession, root: str) -> DataFrame:
    return _read_checked(spark, table_path(root, "credit_snapshots"), CREDIT_SCHEMA)


def read_rating_vectors(spark: SparkSession, root: str) -> DataFrame:
    return _read_checked(spark, table_path(root, "rating_vectors"), RATING_VECTOR_SCHEMA)


def read_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    return _read_checked(spark, table_path(root, "snapshot_dates"), SNAPSHOT_DATE_SCHEMA)


def missing_as_null(c: Column) -> Column:
    """NaN becomes NULL so SQL aggregates skip it (Spark orders NaN above every number)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Convert NaN to NULL in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(missing_as_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


#: How review exports are written as CSV: quotes inside a quoted field are doubled, backslashes and
#: spaces are ordinary characters, and only a line feed ends a record.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_reviews_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """The review export as CSV, with the very values that ``write_reviews_csv`` was given.

    An empty field is NULL and a quoted empty one is an empty text.  Spark tells them apart only by
    a marker that it puts in for the first, so the marker is one that no text can hold by chance.
    ``null_value`` is for exports of other origin that write a marker of their own for NULL.
    The schema is explicit, so no inference pass runs.  Texts with line breaks keep a file from being
    split, so large exports should arrive as many files.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "loaded_at" else f.dataType)
        for f in REVIEW_SCHEMA.fields])
    raw = (spark.read.schema(text_schema).options(**CSV_DIALECT, multiLine=True, mode="FAILFAST", emptyValue="",
                                                  nullValue=null_value or uuid.uuid4().hex).csv(path))
    return raw.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")) \
        .select(*[f.name for f in REVIEW_SCHEMA.fields])
