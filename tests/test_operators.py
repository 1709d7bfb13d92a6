import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quill.functions.special import chi2_sf_value, digamma
from quill.operators import metrics, ranking, selection, split


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(5)
    # Made-up grouped values with ties, NULLs and a hot value.
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, 1.0, 2.0, 2.0, 3.5] + [rnd.random() for _ in range(3)]))
            for _ in range(300)]
    rows += [("a", 9.0)] * 60
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["v"]): (r["w"], r["w_before"], r["w_after"], r["d_before"])
           for r in ranking.running_totals(df, ["v"], ["g"]).collect()}
    for g in "abc":
        vals = [v for gg, v in rows if gg == g and v is not None]
        for v in set(vals):
            expect = (vals.count(v), sum(1 for x in vals if x < v), sum(1 for x in vals if x > v),
                      len({x for x in vals if x < v}))
            assert got[(g, v)] == expect


def test_dense_codes_on_strings(spark):
    # Made-up codes with case and space variants.
    vals = ["CA", "ca", " CA", "NY", "TX", "XX", "ny", "CA", None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = {r["s"]: r["code"] for r in ranking.dense_codes(df, "s").collect()}
    expect = {v: i for i, v in enumerate(sorted({v for v in vals if v is not None}))}
    assert got == expect


def test_exact_split_size_and_independence(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    a = split.exact_split(df, "k", 0.3, 42)
    assert a.where(F.col("split") == "test").count() == 300
    b = split.exact_split(df.repartition(13), "k", 0.3, 42)
    assert a.exceptAll(b).count() == 0
    c = split.exact_split(df, "k", 0.3, 43)
    assert a.exceptAll(c).count() > 0


def test_roc_auc_and_curve_brute_force(spark):
    rnd = random.Random(11)
    rows = [(float(rnd.randint(0, 1)), float(rnd.randint(0, 12))) for _ in range(200)]
    df = spark.createDataFrame(rows, "y double, s double")
    got = metrics.roc_auc(df, "y", "s").first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got["auc"] == pytest.approx(auc)
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))

    thresholds = sorted({s for _, s in rows}, reverse=True)
    pts = [(None, 0, 0)] + [(t, sum(1 for n in neg if n >= t), sum(1 for p in pos if p >= t)) for t in thresholds]
    keep = [0, 1]  # the highest score's point always stays
    for i in range(2, len(pts) - 1):
        step = (pts[i][1] - pts[i - 1][1], pts[i][2] - pts[i - 1][2])
        nxt = (pts[i + 1][1] - pts[i][1], pts[i + 1][2] - pts[i][2])
        if step != nxt:
            keep.append(i)
    keep.append(len(pts) - 1)
    expect = [(j, pts[i][0], pts[i][1] / len(neg), pts[i][2] / len(pos)) for j, i in enumerate(keep)]
    curve = sorted(tuple(r) for r in metrics.roc_curve(df, "y", "s").collect())
    assert len(curve) == len(expect)
    for a, b in zip(curve, expect):
        assert a[0] == b[0] and a[1] == b[1]
        assert a[2] == pytest.approx(b[2]) and a[3] == pytest.approx(b[3])


def test_roc_curve_keeps_the_first_and_last_score(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6)], "y int, s double")
    assert [r["threshold"] for r in metrics.roc_curve(df, "y", "s").orderBy("point").collect()] == [None, 0.9, 0.7, 0.6]
    df = df.where("y = 1").union(spark.createDataFrame([(0, 0.7)], df.schema))
    assert [r["threshold"] for r in metrics.roc_curve(df, "y", "s").orderBy("point").collect()] == [None, 0.9, 0.8, 0.7]


def test_calibration_bins_are_right_closed(spark):
    rows = [(1.0, 1 / 3), (0.0, 0.34), (1.0, 0.9), (0.0, 0.1)]
    df = spark.createDataFrame(rows, "y double, p double")
    got = {r["bin"]: r["n_rows"] for r in metrics.calibration_table(df, "y", "p", 3).collect()}
    assert got == {0: 2, 1: 1, 2: 1}


def test_digamma_against_harmonic_numbers(spark):
    gamma = 0.5772156649015329
    df = spark.range(1, 40).select(F.col("id").alias("n"), digamma(F.col("id")).alias("psi"))
    for r in df.collect():
        expect = sum(1.0 / j for j in range(1, r["n"])) - gamma
        assert r["psi"] == pytest.approx(expect, abs=1e-10)


def test_chi2_survival_function():
    assert chi2_sf_value(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf_value(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf_value(0.0, 1) == pytest.approx(1.0)


def _knn_mi_brute(x, y, k=3):
    """Direct evaluation of the same estimator; k grows to the number of exact ties."""
    x = np.asarray(x, float)
    y = np.asarray(y)
    labels, counts = np.unique(y, return_counts=True)
    nc = dict(zip(labels, counts))
    mask = np.array([nc[v] > 1 for v in y])
    x, y = x[mask], y[mask]
    n = len(x)
    def psi(v):
        return sum(1.0 / j for j in range(1, int(v))) - 0.5772156649015329
    terms_k, terms_nc, terms_m = [], [], []
    for i in range(n):
        same = np.abs(x[y == y[i]] - x[i])
        same = np.sort(same)[1:]
        kk = min(k, nc[y[i]] - 1)
        d = same[kk - 1]
        if d > 0:
            m = int(np.sum(np.abs(x - x[i]) < d))
        else:
            m = int(np.sum(x == x[i]))
            kk = int(np.sum(same == 0))  # all equal points of the class are at distance zero
        terms_k.append(psi(kk))
        terms_nc.append(psi(nc[y[i]]))
        terms_m.append(psi(m))
    return max(0.0, psi(n) + np.mean(terms_k) - np.mean(terms_nc) - np.mean(terms_m))


def test_knn_mutual_information_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for key in range(150):
        y = rnd.randint(0, 1)
        rows.append((key, "cont", rnd.gauss(y, 1.0), y))
        rows.append((key, "ties", float(rnd.randint(0, 3) + y), y))
    rows.append((999, "cont", 0.5, 7))  # a singleton class is ignored
    df = spark.createDataFrame(rows, "key long, feature string, value double, label int")
    got = {r["feature"]: r["mutual_information"]
           for r in selection.knn_mutual_information(df).collect()}
    for f in ("cont", "ties"):
        xs = [v for _, ff, v, _ in rows if ff == f]
        ys = [lab for _, ff, _, lab in rows if ff == f]
        assert got[f] == pytest.approx(_knn_mi_brute(xs, ys), abs=1e-9)


def test_mutual_information_of_many_equal_points(spark):
    """An indicator scores as its 2 x 2 table says, at any number of points."""
    rows = spark.range(1_000_000).select(F.lit("f").alias("feature"), (F.col("id") % 2).cast("double").alias("value"),
                                         ((F.col("id") % 2 + (F.col("id") % 3 == 0).cast("int")) % 2).alias("label"))
    share = {(r[0], r[1]): r[2] / 1e6 for r in rows.groupBy("value", "label").count().collect()}
    x, y = ({v: sum(p for key, p in share.items() if key[i] == v) for v in (0, 1)} for i in (0, 1))
    expected = sum(p * math.log(p / x[a] / y[b]) for (a, b), p in share.items())
    assert selection.knn_mutual_information(rows).first()["mutual_information"] == pytest.approx(expected, rel=1e-3)


def test_chi_square_scores_brute_force(spark):
    rnd = random.Random(9)
    rows = [(f, rnd.choice([0.0, 2.5, 7.0, 10.0]), float(rnd.randint(0, 1))) for f in ("a", "b") for _ in range(80)]
    df = spark.createDataFrame(rows, "feature string, value double, label double")
    got = {r["feature"]: (r["chi2"], r["p_value"]) for r in selection.chi_square_scores(df).collect()}
    for f in ("a", "b"):
        vals = [(v, y) for ff, v, y in rows if ff == f]
        codes = {v: i for i, v in enumerate(sorted({v for v, _ in vals}))}
        total = sum(codes[v] for v, _ in vals)
        chi2 = 0.0
        for c in (0.0, 1.0):
            obs = sum(codes[v] for v, y in vals if y == c)
            exp = sum(1 for _, y in vals if y == c) / len(vals) * total
            chi2 += (obs - exp) ** 2 / exp
        assert got[f][0] == pytest.approx(chi2)
        assert got[f][1] == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))


def test_exact_quantiles_match_numpy(spark):
    from quill.operators.profile import exact_quantiles
    rnd = random.Random(21)
    # Made-up grouped values with ties, a hot value, NULLs and a one-value group.
    rows = [(g, rnd.choice([None, float(rnd.randint(0, 20)), rnd.random() * 50])) for g in ("a", "b") for _ in range(150)]
    rows += [("a", 7.0)] * 40 + [("c", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.9]).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        expect = np.quantile(vals, [0.25, 0.5, 0.9])
        assert got[g] == pytest.approx(tuple(expect))


def test_mutual_information_of_tied_indicator(spark):
    """Exact ties: the score approaches the value of the 2 x 2 table."""
    cells = {(0, 0): 900, (0, 1): 300, (1, 0): 200, (1, 1): 600}
    rows = [(i, "f", float(x), float(y)) for i, (x, y) in enumerate(
        (x, y) for (x, y), n in cells.items() for _ in range(n))]
    long = spark.createDataFrame(rows, "key long, feature string, value double, label double")
    score = selection.knn_mutual_information(long).first()["mutual_information"]
    n = sum(cells.values())
    by_x = {x: sum(v for k, v in cells.items() if k[0] == x) for x in (0, 1)}
    by_y = {y: sum(v for k, v in cells.items() if k[1] == y) for y in (0, 1)}
    exact = sum(v / n * math.log(v * n / by_x[x] / by_y[y]) for (x, y), v in cells.items())
    assert abs(score - exact) < 0.01
