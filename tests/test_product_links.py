import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from quill.plans.catalog import importance as I
from quill.plans.reviews import examples as E
from quill.plans.reviews import recommend as R
from quill.plans.sql import reference_sql
from quill.sources.tables import PRODUCT_SCHEMA, REVIEW_SCHEMA

DAY = 86_400


def reviews(spark, rows):
    """Made-up reviews from (reviewer, product, rating, day)."""
    loaded = datetime.datetime(2016, 1, 1)
    return spark.createDataFrame([(r, a, None, "[0, 0]", "some text", stars, None, day * DAY, None, loaded)
                                  for r, a, stars, day in rows], REVIEW_SCHEMA)


def products(spark, rows):
    """Made-up products from (key, price, also-viewed list)."""
    return spark.createDataFrame([(a, None, price, None, {"also_viewed": also} if also is not None else None,
                                   None, None, None, None) for a, price, also in rows], PRODUCT_SCHEMA)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job", [("rating_examples", E.rating_examples),
                                       ])
def test_equals_reference_sql(spark, table, name, job):
    root = data_root(table)
    assert_same_rows(job(spark, root), duck(root), reference_sql(name))


def test_examples_know_only_earlier_days(spark):
    rows = [("r", "p", 5.0, 10), ("r", "q", 1.0, 10), ("s", "p", 2.0, 11), ("r", "o", 3.0, 12), ("t", "p", None, 13),
            ("u", "p", 4.0, 14)]
    shop = products(spark, [("p", 10.0, None), ("p", 20.0, None), ("q", None, None)])
    found = {(r["reviewerID"], r["asin"]): r for r in E.examples(reviews(spark, rows), shop).collect()}
    assert set(found) == {("r", "p"), ("r", "q"), ("s", "p"), ("r", "o"), ("u", "p")}
    first, last = found["r", "q"], found["u", "p"]
    assert (first["reviewer_earlier_reviews"], first["reviewer_earlier_mean"]) == (0, None)  # same day
    assert (last["product_earlier_reviews"], last["product_earlier_mean"], last["price"]) == (2, 3.5, 15.0)
    assert (found["r", "o"]["reviewer_earlier_reviews"], found["r", "o"]["reviewer_earlier_mean"]) == (2, 3.0)
    # What comes later changes nothing.
    before = E.examples(reviews(spark, rows[:3]), shop)
    after = E.examples(reviews(spark, rows), shop).where("review_year = 1970").join(
        before.select("reviewerID", "asin"), ["reviewerID", "asin"]).select(before.columns)
    assert before.exceptAll(after).count() == 0 == after.exceptAll(before).count()


def test_examples_are_written(spark, tmp_path):
    result = E.rating_examples(spark, data_root("odd"), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/rating_examples").count() == result.count() > 0


def dense_importance(nodes, links):
    """The linear system behind the scores, solved as a whole."""
    n, place = len(nodes), {v: i for i, v in enumerate(nodes)}
    follow = np.zeros((n, n))
    for u, v in links:
        follow[place[v], place[u]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))))


def test_importance_equals_a_dense_solution(spark):
    rng = np.random.default_rng(0)
    nodes = [f"p{i}" for i in range(60)]
    links = {(f"p{a}", f"p{min(59, int(b))}") for a, b in zip(rng.integers(0, 50, 300), rng.exponential(8, 300))}
    links = {(a, b) for a, b in links if a != b} | {("p1", "p2"), ("p2", "p1")}
    found = dict(map(tuple, I.importance(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(sorted(links), "source string, target string")).collect()))
    expected = dense_importance(nodes, links)
    assert set(found) == set(expected)
    assert all(found[v] == pytest.approx(expected[v], rel=1e-3) for v in nodes)


def test_importance_of_catalogue_records(spark, tmp_path):
    rows = [("a", None, ["b", "b", "a", None]), ("a", None, ["c"]), ("b", None, []), ("d", None, None)]
    products(spark, rows).write.parquet(f"{tmp_path}/product_meta.parquet")
    found = dict(map(tuple, I.product_importance(spark, str(tmp_path)).collect()))
    expected = dense_importance(["a", "b", "c", "d"], {("a", "b"), ("a", "c")})
    assert found == pytest.approx(expected, rel=1e-3) and found["a"] == found["d"] == min(found.values())


def test_candidates_are_listed_rated_and_new(spark):
    reviewed = spark.createDataFrame([("r", "a", 5.0), ("r", "b", None), ("s", "b", 4.0), ("s", "c", 3.0), ("s", "d", None)],
                                     "reviewerID string, asin string, overall double")
    shop = products(spark, [("a", None, ["b", "c", "d", "x", "c", None]), ("a", None, ["a"]), ("b", None, ["a"]), ("c", None, None)])
    found = sorted(map(tuple, R.candidates(reviewed, shop).collect()))
    assert found == [("r", "c"), ("s", "a")]  # b is reviewed by r, d has no rating, x is unknown


def test_recommendations_follow_taste(spark):
    """Two made-up groups of reviewers like opposite halves of the products."""
    rng = np.random.default_rng(2)
    likes = lambda r, p: 5.0 if r % 2 == p % 2 else 1.0
    pairs = [(r, p) for r in range(40) for p in range(20)]
    known = rng.random(len(pairs)) < 0.5
    rated = spark.createDataFrame([(f"r{r:02}", f"p{p:02}", likes(r, p)) for (r, p), k in zip(pairs, known) if k],
                                  "reviewerID string, asin string, overall double")
    rest = spark.createDataFrame([(f"r{r:02}", f"p{p:02}") for (r, p), k in zip(pairs, known) if not k],
                                 "reviewerID string, asin string")
    found = R.top_rated(rated, rest, most=3).collect()
    right = [int(r["reviewerID"][1:]) % 2 == int(r["asin"][1:]) % 2 for r in found]
    assert len(found) == 120 and np.mean(right) > 0.95


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_recommendations_keep_their_laws(spark, table):
    root = data_root(table)
    found = R.reviewer_recommendations(spark, root).persist()
    assert found.count() > 0
    seen = spark.read.parquet(f"{root}/user_reviews.parquet").select("reviewerID", "asin")
    assert found.join(seen, ["reviewerID", "asin"]).count() == 0
    per = found.groupBy("reviewerID").agg(F.count("*").alias("n"), F.max("rank").alias("top"), F.countDistinct("asin").alias("d"))
    assert per.where("n <> top OR n <> d OR n > 10").count() == 0
    after = found.select("reviewerID", (F.col("rank") - 1).alias("rank"), F.col("predicted_rating").alias("next"))
    assert found.join(after, ["reviewerID", "rank"]).where("next > predicted_rating").count() == 0


def test_no_ratings_no_recommendations(spark):
    empty = spark.createDataFrame([], "reviewerID string, asin string, overall double")
    assert R.top_rated(empty, empty.select("reviewerID", "asin")).count() == 0
