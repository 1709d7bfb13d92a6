import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quill.plans.credit.credit import credit_clean
from quill.plans.models import credit_validation as V
from quill.plans.models import review_models as S
from quill.sources.tables import read_credit, read_snapshot_dates


def area(pairs):
    """ROC area, pair by pair; None when only one class occurs."""
    good, bad = [p for y, p in pairs if y == 0], [p for y, p in pairs if y == 1]
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    return wins / (len(good) * len(bad)) if good and bad else None


def test_first_test_day_leaves_the_share(spark):
    day = lambda i: datetime.date(2015, 1, i)
    rows = [(day(i),) for i in [1] * 5 + [2] * 3 + [3] * 1 + [4] * 1]
    df = spark.createDataFrame(rows, "snapshot_date date")
    assert [V.first_test_day(df, s) for s in (0.1, 0.2, 0.3, 1.0)] == [day(4), day(3), day(2), day(1)]
    assert V.first_test_day(df.limit(0), 0.2) is None


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_quarters_equal_brute_force(spark, table):
    root = data_root(table)
    found = V.default_model_out_of_time(spark, root).orderBy("quarter").collect()
    dated = credit_clean(spark, root).join(read_snapshot_dates(spark, root).where("snapshot_date IS NOT NULL"), "snapshot_id")
    n, start = dated.count(), found[0]["test_from"]
    newer = dated.where(F.col("snapshot_date") >= F.lit(start)).count()
    assert sum(r["n_rows"] for r in found) == newer >= 0.2 * n
    assert dated.where(F.col("snapshot_date") > F.lit(start)).count() < 0.2 * n
    _, scored = V.score_newer(read_credit(spark, root), read_snapshot_dates(spark, root))
    quarters = {}
    for day, label, p in scored.collect():
        quarters.setdefault(datetime.date(day.year, (day.month - 1) // 3 * 3 + 1, 1), []).append((label, p))
    assert [r["quarter"] for r in found] == sorted(quarters)
    for r in found:
        pairs = quarters[r["quarter"]]
        assert r["n_bad"] == sum(y for y, _ in pairs) and r["default_rate"] == pytest.approx(r["n_bad"] / len(pairs))
        assert r["auc"] == (None if area(pairs) is None else pytest.approx(area(pairs), abs=1e-6))
        assert r["brier"] == pytest.approx(np.mean([(y - p) ** 2 for y, p in pairs]), abs=1e-6)
        assert r["mean_probability"] == pytest.approx(np.mean([p for _, p in pairs]), abs=1e-6)


def test_newer_snapshots_do_not_change_the_model(spark):
    """A score far out of range on a new snapshot leaves all other predictions alone."""
    root = data_root("sf0.01")
    credit, dates = read_credit(spark, root), read_snapshot_dates(spark, root)
    start, scored = V.score_newer(credit, dates)
    changed = credit.join(dates, "snapshot_id", "left").withColumn("vantage3_score", F.when(
        F.coalesce(F.col("snapshot_date") >= F.lit(start), F.lit(False)) & (F.col("snapshot_id") % 2 == 0), F.lit(9e4))
        .otherwise(F.col("vantage3_score"))).drop("snapshot_date")
    again = V.score_newer(changed, dates)[1]
    before, after = (dict(d.where("p < 1").groupBy(F.round("p", 6)).count().collect()) for d in (scored, again))
    assert sum(min(n, before.get(p, 0)) for p, n in after.items()) > 0.45 * scored.count()


def test_nothing_to_learn_from(spark):
    root = data_root("odd")
    one_day = read_snapshot_dates(spark, root).withColumn("snapshot_date", F.lit(datetime.date(2015, 1, 1)))
    assert V.score_newer(read_credit(spark, root), one_day) == (None, None)
    assert V.score_newer(read_credit(spark, root), one_day.limit(0)) == (None, None)


def test_default_model_tables_agree_with_its_scores(spark):
    root = data_root("sf0.01")
    pairs = [(r["bad"], r["p"]) for r in V._test_scores(spark, root).collect()]
    curve = V.default_model_roc_curve(spark, root).orderBy("point").collect()
    below = sum((b["fpr"] - a["fpr"]) * (b["tpr"] + a["tpr"]) / 2 for a, b in zip(curve, curve[1:]))
    assert below == pytest.approx(area(pairs)) and curve[-1]["fpr"] == curve[-1]["tpr"] == 1
    for r in V.default_model_calibration(spark, root).collect():
        inside = [(y, p) for y, p in pairs if (r["bin"] - 1) / 3 < p <= r["bin"] / 3]
        assert r["n_rows"] == len(inside) and r["positive_share"] == pytest.approx(np.mean([y for y, _ in inside]))
        assert r["mean_probability"] == pytest.approx(np.mean([p for _, p in inside]))


def opinion_rows(spark, texts):
    return spark.createDataFrame([(f"k{i}", float(label), text) for i, (label, text) in enumerate(texts)],
                                 "key string, label double, text string").withColumn("words", S.words(F.col("text")))


def test_words_of_any_script_and_case(spark):
    texts = ["Großes Lob, 5/5!", "ΟΔΟΣ οδος", "日本語 é É é", "İi ıI"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(S.words(F.col("t")), S.words(F.upper("t")), S.words(F.lower("t"))).collect()
    assert rows[0][0] == ["grosses", "lob", "5", "5"] and rows[1][0] == ["οδος"] * 2
    assert all(a == b == c for a, b, c in rows)


def test_one_telling_word_is_enough(spark):
    """Made-up reviews of random words; only favourable ones hold 'прекрасно'."""
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(3000):
        text = list(rng.choice(words, 12)) + (["Прекрасно"] if i % 3 else [])
        texts.append((i % 3 > 0, " ".join(rng.permutation(text))))
    row = S.sentiment(opinion_rows(spark, texts)).first()
    assert (row["n_train"], row["n_test"]) == (2400, 600) and row["test_auc"] > 0.95


def test_sentiment_of_few_or_equal_opinions(spark):
    assert tuple(S.sentiment(opinion_rows(spark, [])).first()) == (0, 0, 0, None)
    assert tuple(S.sentiment(opinion_rows(spark, [(1, "good")])).first()) == (0, 1, 1, None)
    assert tuple(S.sentiment(opinion_rows(spark, [(1, "good")] * 10)).first()) == (8, 2, 2, None)
    assert tuple(S.sentiment(opinion_rows(spark, [(0, "bad")] * 10)).first()) == (8, 2, 0, None)


def test_sentiment_model_rows(spark):
    root = data_root("odd")
    row = S.review_sentiment_model(spark, root).first()
    reviews = spark.read.parquet(f"{root}/user_reviews.parquet")
    n = S.opinions(reviews).count()
    assert row["n_test"] == math.ceil(n / 5) and row["n_train"] == n - row["n_test"] and 0 <= row["test_auc"] <= 1
    upper = S.sentiment(S.opinions(reviews.withColumn("reviewText", F.upper("reviewText")))).first()
    assert upper["test_auc"] == pytest.approx(row["test_auc"])
