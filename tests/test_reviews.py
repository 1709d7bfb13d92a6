import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from quill.plans.reviews import reviews as R

REVIEW_JOBS = [
    "review_ingest", "review_quarantine", "review_latest_state", "review_exact_dedup",
    "reviewer_profile", "reviewer_profile_describe", "reviews_by_year", "helpfulness_by_rating",
    "late_review_report", "daily_review_counts", "product_rating_trend", "resent_reviews",
]


def test_ingest_and_quarantine_partition_the_input(spark):
    root = data_root("odd")
    n_in = spark.read.parquet(f"{root}/user_reviews.parquet").count()
    assert R.review_ingest(spark, root).count() + R.review_quarantine(spark, root).count() == n_in


def test_vote_parsing_rules(spark):
    from quill.functions.reviews import helpful_votes, review_year, total_votes
    # Made-up vote strings covering the accepted and malformed shapes.
    rows = [("[2, 13]",), ("[2,13]",), ("[3]",), ("[1, x]",), ("",), ("n/a",), (None,),
            ("[2, 13]\n",), ("[99999999999999999999, 1]",)]
    df = spark.createDataFrame(rows, "h string")
    got = [tuple(r) for r in df.select(helpful_votes(F.col("h")), total_votes(F.col("h"))).collect()]
    assert got[0] == (2, 13) and got[1] == (2, 13)
    assert all(g == (None, None) for g in got[2:8])
    assert got[8][0] is None
    years = spark.createDataFrame([("09 3, 2009",), ("2013-05-10",), (None,), ("123",)], "t string")
    assert [r[0] for r in years.select(review_year(F.col("t"))).collect()] == [2009, None, None, None]


def test_approximate_description_is_close(spark):
    root = data_root("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in R._describe_long(
        R.reviewer_profile(spark, root), exact=True).collect()}
    approx = {(r[0], r[1]): r[2] for r in R.reviewer_describe_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if k[1] in ("count", "mean", "std", "min", "max"):
            assert v == pytest.approx(approx[k], rel=1e-9, abs=1e-9)
    profiles = R.reviewer_profile(spark, root)
    for col in R.PROFILE_COLUMNS:
        vals = sorted(r[0] for r in profiles.select(col).where(F.col(col).isNotNull()).collect())
        n = len(vals)
        for stat, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            v = approx[(col, stat)]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_describe_json_written(spark):
    out = tempfile.mkdtemp(prefix="quill-describe-")
    R.reviewer_profile_describe(spark, data_root("sf0.001"), output=out)
    folder = os.path.join(out, "reviewer_profile_describe_json")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part"))
    doc = json.loads(text)
    assert set(doc) == set(R.PROFILE_COLUMNS)
    assert set(doc["avg_ratings"]) == {"count", "mean", "std", "min", "25%", "50%", "75%", "max"}


def test_latest_state_is_batch_independent(spark):
    root = data_root("odd")
    reviews = spark.read.parquet(f"{root}/user_reviews.parquet")
    a, b = reviews.randomSplit([0.5, 0.5], seed=3)
    merged = R.latest_state(R.latest_state(a).unionByName(b))
    direct = R.latest_state(reviews)
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0
