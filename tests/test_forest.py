import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from quill.operators import forest


def examples(spark, n=4000, parts=4):
    """Rows made up for the test: class 1 where exactly one of a and b is high; c is noise."""
    rng = np.random.default_rng(3)
    a, b, c = rng.random(n), rng.integers(0, 2, n), rng.random(n)
    rows = [(i, float(x), float(y), float(z), float((x > 0.7) != (y > 0))) for i, (x, y, z) in enumerate(zip(a, b, c))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, y double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(df).repartition(parts, "id")


def test_forest_learns_what_no_single_feature_tells(spark):
    rows = examples(spark).cache()
    model = forest.fit_forest(rows.where("id % 4 > 0"), "id", "x", "y", depth=5, seed=1, trees=20)
    scored = model.transform(rows.where("id % 4 = 0"))
    assert scored.where("prediction = y").count() > 0.95 * scored.count()


def test_draws_do_not_depend_on_partitions(spark):
    one, other = (forest.fit_forest(examples(spark, n=900, parts=p), "id", "x", "y", depth=4, seed=1, trees=5) for p in (1, 3))
    assert all(np.array_equal(a, b) for x, y in zip(one.levels, other.levels) for a, b in zip(x, y))
    assert np.array_equal(one.shares, other.shares)


def test_best_split_equals_trying_every_cut():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 9, (2, 3, forest.BINS, 2))
    counts[1] = rng.permuted(counts[0], axis=1)  # each feature has the same rows of a node
    best = forest._best_splits(counts, np.array([[4, 6]] * 3))

    def impurity(part):
        return part.sum() * (1 - ((part / part.sum()) ** 2).sum())

    for node in range(3):
        tries = {(f, 2 * cut + 1): impurity(counts[i, node, :cut + 1].sum(axis=0)) + impurity(counts[i, node, cut + 1:].sum(axis=0))
                 for i, f in enumerate([4, 6]) for cut in range(forest.BINS - 1) if counts[i, node, :cut + 1].sum()
                 and counts[i, node, cut + 1:].sum()}
        assert tries[best["feature"][node], best["cut"][node]] == pytest.approx(min(tries.values()))


def test_few_values_keep_all_their_cuts_and_pure_rows_stay_whole(spark):
    rows = examples(spark, n=200).selectExpr("id", "x", "0.0 AS y")
    model = forest.fit_forest(rows, "id", "x", "y", depth=3, seed=1, trees=3)
    assert model.cuts[1].tolist() == [0.5] and len(model.cuts[0]) == forest.BINS - 1
    assert len(model.levels) == 1 and model.transform(rows).where("prediction != 0").count() == 0
