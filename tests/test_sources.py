import datetime
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quill.jobs import batch_jobs
from quill.sources import sinks, tables


def test_review_csv_round_trip(spark):
    reviews = tables.read_reviews(spark, data_root("odd"))
    out = tempfile.mkdtemp(prefix="quill-csv-") + "/reviews_csv"
    # NaN ratings have no CSV form; they are written as NULL.
    expected = reviews.withColumn("overall", tables.missing_as_null(F.col("overall")))
    (expected.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "\\N").csv(out))
    back = tables.read_reviews_csv(spark, out, null_value="\\N")
    assert back.schema == tables.REVIEW_SCHEMA
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_schema_check_reports_drift(spark):
    df = spark.createDataFrame([(1, "x")], "snapshot_id int, account_id string")
    with pytest.raises(tables.SchemaMismatch) as err:
        tables.check_schema(df, tables.CREDIT_SCHEMA)
    assert "snapshot_id is int" in str(err.value) and "missing column channel" in str(err.value)


# Made-up texts that a careless CSV reader or writer changes.
ODD_TEXTS = [None, "", "  ", " a ", "\\", "a\\", "\\\"", '"', '""', ",", 'a,"b"\n\nc', "\n", "\r", "a\r\nb", "\t", "NaN", "null",
             "NULL", "\\N", "#x", "1.0", "\x00", "\ufeff", "\u2028", "-", "'", "x\\\ny", "日本語 é \U0001f600"]


def same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_csv_export_keeps_every_value(spark, tmp_path):
    times = [datetime.datetime(2012, 3, 25, 2, 30, 0, 123456), datetime.datetime(1999, 1, 1)]
    stars = [None, float("nan"), 4.5, 1 / 3]
    rows = [("r", "p", a, b, a, stars[i % 4], b, i, b, times[i % 2])
            for i, (a, b) in enumerate(itertools.product(ODD_TEXTS, ODD_TEXTS))]
    reviews = spark.createDataFrame(rows + rows[:3], tables.REVIEW_SCHEMA)
    sinks.write_reviews_csv(reviews, f"{tmp_path}/user_reviews.csv", records_per_file=100)
    back = tables.read_reviews(spark, str(tmp_path))
    assert back.schema == tables.REVIEW_SCHEMA and same(back, reviews)


@pytest.fixture(scope="module")
def csv_root(spark):
    """The odd tables, with the reviews as a CSV export only."""
    root, source = tempfile.mkdtemp(prefix="quill-export-"), data_root("odd")
    sinks.write_reviews_csv(tables.read_reviews(spark, source), f"{root}/user_reviews.csv")
    tables.read_products(spark, source).write.parquet(f"{root}/product_meta.parquet")
    return root


@pytest.mark.parametrize("job", [
    "review_ingest", "review_quarantine", "review_latest_state", "resent_reviews", "review_exact_dedup",
    "reviewer_profile", "reviewer_profile_describe", "reviews_by_year", "helpfulness_by_rating", "late_review_report",
    "daily_review_counts", "product_rating_trend", "rating_examples", "product_ratings",
    "orphan_reviews", "category_rating_summary"])
def test_review_jobs_take_a_csv_export(spark, csv_root, job):
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if kind == "double" else c for c, kind in df.dtypes])
    assert same(rounded(batch_jobs()[job](spark, csv_root)), rounded(batch_jobs()[job](spark, data_root("odd"))))


def test_a_folder_without_reviews_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_reviews(spark, str(tmp_path)).count()
