import numpy as np
import pytest
from pyspark.sql import functions as F

from quill.llm import feast, hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, `Key` int"


@pytest.fixture
def embeddings(spark, tmp_path):
    """Writes an embeddings table with extra columns whose names clash with results."""

    def write(rows):
        rows = [(i, v, label, "x", 7) for i, v, label in rows]
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)

    return write


def sample(n, d, seed=0):
    """Random vectors with repeated ones, and rows that must be left out."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=d).round(3).tolist(), int(rng.integers(3))) for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3) for i in range(40)]
    odd = [None, [float("nan")] * d, [None] * d, [float("inf")] + [0.0] * (d - 1), [], [1.0]]
    return rows + [(10_000 + 100 * i, v, 1) for i, v in enumerate(odd)]


@pytest.mark.parametrize("matrix", [
    np.eye(20) * 3, np.zeros((4, 4)), np.array([[2.0]]), np.diag([1.0] * 12 + [1 + 1e-9] * 12 + [5, 7]),
    np.cov(np.random.default_rng(1).normal(size=(40, 60)).T), np.cov(np.random.default_rng(2).normal(size=(900, 50)).T)])
def test_contour_integration_finds_the_largest_eigenvalues(matrix):
    values, vectors = feast.largest_eigenpairs(matrix, 16)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:16], abs=1e-11)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11


def test_inertia_counts_eigenvalues():
    matrix = np.cov(np.random.default_rng(3).normal(size=(90, 30)).T)
    values = np.linalg.eigvalsh(matrix)
    inertia = feast.Inertia(matrix)
    for shift in [-1, *((values[1:] + values[:-1]) / 2), 99]:
        assert inertia.above(shift) == (values > shift).sum()


def test_whitened_embeddings_equal_a_dense_solution(spark, embeddings):
    rows = sample(300, 6)
    found = whitening.embedding_components(spark, embeddings(rows), 4).toPandas()
    kept = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
            for i, v, _ in rows if i < 10_000}
    x = np.array(list(kept.values()))
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    for k in range(4):
        one = found[found["component"] == k + 1].set_index("vec_id").loc[list(kept)]
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(expected @ one["whitened"].to_numpy())
        assert one["whitened"].to_numpy() == pytest.approx(sign * expected, abs=1e-9)
        assert one["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert one["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0, 2.0], 1)], [(i, [1.0, 2.0], 1) for i in range(9)]])
def test_vectors_without_variance_have_no_components(spark, embeddings, rows):
    assert whitening.embedding_components(spark, embeddings(rows)).count() == 0


@pytest.mark.parametrize("reach", [1, 300, 2 ** 21, 2 ** 45])
def test_packed_products_are_exact(reach):
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-reach, reach + 1, (37, 9)), rng.integers(-reach, reach + 1, (5, 9))
    rows[0], anchors[0] = reach, -reach
    found = hard_negatives.PackedRows(rows, reach).scores(anchors)
    assert (found == anchors.astype(object) @ rows.astype(object).T).all()


def expected_negatives(rows, anchors, positives=5, negatives=5):
    """One anchor, positive and negative after another."""
    out = []
    for a, x, own in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(x, y)), i, label) for i, y, label in rows if i != a)
        for p, partner, _ in [s for s in scored if s[2] == own][:positives]:
            hard = [(s, i) for s, i, label in scored if label != own and 80 * -p <= 100 * -s <= 100 * -p][:negatives]
            out += [(a, partner, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_search_one_by_one(spark, embeddings, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rows = sample(900, 5, seed=5)
    found = hard_negatives.embedding_hard_negatives(spark, embeddings([*rows, (20_000, [0.5] * 5, None)])).collect()
    grid = [(i, np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int), (label + 1) % 10 if i % 7 == 0 else label)
            for i, v, label in rows if i < 10_000]
    assert sorted(map(tuple, found)) == expected_negatives(grid, {i for i, _, _ in grid if i % 100 == 0})


def test_hard_negatives_of_odd_tables(spark, embeddings):
    assert hard_negatives.embedding_hard_negatives(spark, embeddings([])).count() == 0
    same = [(i, [1.0, 0.0], i % 2) for i in [0, 0, *range(1, 12)]]  # an anchor that comes twice, and only ties
    found = hard_negatives.embedding_hard_negatives(spark, embeddings(same))
    assert found.groupBy("anchor_id", "positive_id").agg(F.count("*").alias("n")).where("n > 5").count() == 0
    assert {r["anchor_id"] for r in found.collect()} == {0}
