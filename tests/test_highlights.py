"""Picked reviews, telling words and fair ratings against brute force."""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_root
from quill.operators.latest import latest_state
from quill.plans.reviews import fair_ratings, highlights
from quill.sources.tables import read_products, read_reviews


@pytest.fixture(scope="module")
def current(spark):
    return latest_state(read_reviews(spark, data_root("odd"))).cache()


def test_picks_equal_brute_force(spark, current):
    best = {}
    for r in current.selectExpr("*", r"regexp_extract(helpful, '^\\[ *([0-9]+) *, *([0-9]+) *\\]$', 1) as h",
                                r"regexp_extract(helpful, '^\\[ *([0-9]+) *, *([0-9]+) *\\]$', 2) as t").collect():
        if r["overall"] in (1, 2, 3, 4, 5) and (r["reviewText"] or "").strip() and r["h"] and 0 < int(r["h"]) <= int(r["t"]):
            h, t, z = int(r["h"]), int(r["t"]), 1.96
            score = (h + z * z / 2 - z * math.sqrt(h * (t - h) / t + z * z / 4)) / (t + z * z)
            key = r["asin"], "favourable" if r["overall"] >= 4 else "critical"
            best[key] = min(best.get(key, (9,)), (-round(score, 12), -r["unixReviewTime"], r["reviewerID"]))
    found = highlights.helpful_review_picks(spark, data_root("odd")).collect()
    assert {(r["asin"], r["side"]): r["reviewerID"] for r in found} == {k: b[2] for k, b in best.items()}
    assert all(r["score"] == pytest.approx(-best[r["asin"], r["side"]][0]) for r in found)


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower())
    return set(kept.split())


def test_keywords_equal_brute_force(spark, current):
    texts = [(r["asin"], words(r["reviewText"] or "")) for r in current.collect()]
    texts = [(asin, found) for asin, found in texts if found]
    every, size, own = Counter(), Counter(), defaultdict(Counter)
    for asin, found in texts:
        size[asin] += 1
        every.update(found)
        own[asin].update(found)
    expected = {}
    for asin, counts in own.items():
        scored = []
        for word, a in counts.items():
            e = size[asin] * every[word] / len(texts)
            if a > e:
                scored.append((-(a * math.log(a / e) - a + e), word, a))
        for rank, (score, word, a) in enumerate(sorted(scored)[:10], 1):
            expected[asin, rank] = (word, a, pytest.approx(-score))
    found = highlights.product_keywords(spark, data_root("odd")).collect()
    assert {(r["asin"], r["rank"]): (r["word"], r["n_reviews"], r["score"]) for r in found} == expected


def test_fair_ratings_equal_a_dense_solution(spark, current):
    rows = [(r["reviewerID"], r["asin"], r["overall"]) for r in current.collect() if r["overall"] in (1, 2, 3, 4, 5)]
    users, items = ({k: i for i, k in enumerate(sorted({r[c] for r in rows}))} for c in (0, 1))
    mean = np.mean([r[2] for r in rows])
    meet, s_user, s_item = np.zeros((len(users), len(items))), np.zeros(len(users)), np.zeros(len(items))
    for u, i, y in rows:
        meet[users[u], items[i]] += 1
        s_user[users[u]] += y - mean
        s_item[items[i]] += y - mean
    per_user = meet.sum(1) + 5
    system = np.diag(meet.sum(0) + 5) - meet.T @ (meet / per_user[:, None])
    effects = np.linalg.solve(system, s_item - meet.T @ (s_user / per_user))
    found = fair_ratings.unbiased_product_ratings(spark, data_root("odd")).collect()
    assert {r["asin"] for r in found} == items.keys()
    for r in found:
        assert r["adjusted_rating"] == pytest.approx(mean + effects[items[r["asin"]]], rel=1e-4)
        assert r["n_ratings"] == meet[:, items[r["asin"]]].sum()


def test_equal_ratings_stay(spark):
    rows = [(f"u{i % 3}", f"p{i}", 4.0) for i in range(6)]
    ratings = spark.createDataFrame(rows, "user string, item string, y double")
    assert {tuple(r)[1:] for r in fair_ratings.item_effects(ratings).collect()} == {(1, 4.0, 4.0)}
    assert fair_ratings.item_effects(ratings.limit(0)).count() == 0


def test_best_of_every_category(spark):
    root = data_root("odd")
    rated = {r["asin"]: r["adjusted_rating"] for r in fair_ratings.unbiased_product_ratings(spark, root).collect()}
    members = defaultdict(set)
    for r in read_products(spark, root).select("asin", "categories").collect():
        for path in r["categories"] or []:
            names = []
            for name in path or []:
                if not name:
                    break
                names.append(name)
                if r["asin"] in rated:
                    members[" > ".join(names)].add(r["asin"])
    found = defaultdict(list)
    for r in sorted(fair_ratings.category_top_products(spark, root).collect(), key=lambda r: r["rank"]):
        assert r["n_products"] == len(members[r["category"]])
        found[r["category"]].append(r["asin"])
    assert found == {c: sorted(m, key=lambda a: (-rated[a], a))[:10] for c, m in members.items()}
