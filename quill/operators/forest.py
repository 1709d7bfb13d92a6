"""Random forests for two classes on very many rows.

All trees grow together, one level at a time.  The features are cut into bins once, and every level
is one pass over the binned rows: each task counts its rows by tree, node, bin and class, the counts
are shuffled by tree and summed, and the best split of every node is chosen from them.  Only splits
reach the driver.  A row's node and its draws in a tree's bootstrap sample are worked out anew in
each pass, so nothing but the binned rows, one byte for each feature, is kept between passes.

The counts of a task grow with trees and nodes, not with rows: about 100 MB for 100 trees on their
tenth level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Places for the counts of one node and feature: a bin and a class are the code 2 * bin + class.
CODES = 2 * BINS
#: A cut that no code exceeds, so that all rows of an unsplit node go left.
NO_CUT = CODES - 1
#: Rows whose codes a task works on at once, few enough for a processor's cache.
BLOCK_ROWS = 1 << 15
#: Values that stand for a feature's distribution in a block of rows.
SUMMARY_VALUES = 1 << 10
#: Times a row is drawn, by 16 random bits: the Poisson distribution with mean 1.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
                        (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _columns(block: pa.Table) -> np.ndarray:
    """The features of a block, one row of the result for each feature."""
    values = np.concatenate([c.flatten().to_numpy() for c in block["features"].chunks])
    return np.ascontiguousarray(values.reshape(len(block), -1).T)


# ---------------------------------------------------------------------------------
# bins
# ---------------------------------------------------------------------------------

def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(values, return_inverse=True)
    return distinct, np.bincount(place, counts)


def _thinned(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values with their counts; too many are replaced by those at even steps of the count."""
    if len(values) <= SUMMARY_VALUES:
        return values, counts
    ends = np.cumsum(counts)
    keep = np.unique(np.searchsorted(ends, ends[-1] * np.arange(1, SUMMARY_VALUES + 1) / SUMMARY_VALUES))
    return values[keep], np.diff(ends[keep], prepend=0)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list] = {}
    for block in _blocks(batches):
        for feature, column in enumerate(_columns(block)):
            found.setdefault(feature, []).append(_thinned(*np.unique(column, return_counts=True)))
    for feature, parts in found.items():
        values, counts = _thinned(*_summed(*map(np.concatenate, zip(*parts))))
        yield pa.RecordBatch.from_pydict({"feature": pa.array([feature] * len(values), pa.int32()),
                                          "value": values, "n": counts.astype(float)})


def _cuts(summary: pa.Table) -> pa.Table:
    """Cuts between all values of a feature if these are few, else between bins of like size."""
    values, counts = _summed(summary["value"].to_numpy(), summary["n"].to_numpy())
    below = np.arange(len(values) - 1)
    if len(values) > BINS:
        ends = np.cumsum(counts)
        below = np.unique(np.searchsorted(ends, ends[-1] * np.arange(1, BINS) / BINS))
        below = below[below < len(values) - 1]
    cuts = (values[below] + values[below + 1]) / 2
    return pa.table({"feature": summary["feature"][:1], "cuts": pa.array([cuts], pa.list_(pa.float64()))})


def _codes(columns: np.ndarray, cuts: list[np.ndarray], label: np.ndarray | int) -> np.ndarray:
    """A code for each feature and row, one feature after the other."""
    return np.concatenate([2 * np.searchsorted(c, column) + label for c, column in zip(cuts, columns)]).astype(np.uint8)


# ---------------------------------------------------------------------------------
# trees
# ---------------------------------------------------------------------------------

def _nodes(codes: np.ndarray, length: int, rows: np.ndarray, levels: list, tree: int) -> np.ndarray:
    """The node that each of the ``rows`` of a block has reached, numbered from the left.  ``length``
    is the number of rows in the block."""
    node = np.zeros(len(rows), dtype=np.intp)
    for features, cuts in levels:
        place = (features[tree] * length).take(node)
        place += rows
        right = codes.take(place) > cuts[tree].take(node)
        node += node
        node += right
    return node


def _best_splits(counts: np.ndarray, tried: np.ndarray) -> dict[str, list]:
    """The split of each node with the greatest fall in Gini impurity, from counts by tried feature,
    node, bin and class; nodes that no split makes purer stay whole."""
    left = counts.cumsum(axis=2)[:, :, :-1]
    whole = counts[0].sum(axis=1)
    right = whole[:, None] - left

    def purity(part: np.ndarray) -> np.ndarray:
        a, b = part[..., 0].astype(float), part[..., 1].astype(float)
        return (a * a + b * b) / np.maximum(a + b, 1)

    node = np.arange(len(whole))
    score = np.moveaxis(purity(left) + purity(right), 0, 1).reshape(len(whole), -1)
    feature, cut = np.divmod(score.argmax(axis=1), BINS - 1)
    purer = score.max(axis=1) - purity(whole) > 1e-9 * whole.sum(axis=1)
    first = np.where(purer[:, None], left[feature, node, cut], whole)
    return {"feature": tried[node, feature].tolist(), "cut": np.where(purer, 2 * cut + 1, NO_CUT).tolist(),
            "classes": np.stack([first, whole - first], axis=1).ravel().tolist()}


def _level(blocks: DataFrame, levels: list, tried: list[np.ndarray], slots: np.ndarray,
           mixers: np.ndarray) -> DataFrame:
    """The best splits of the growing nodes, a row for each tree.  ``slots`` numbers these nodes
    within their tree (others: -1), and ``tried`` has the features that each may be split by."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((t.shape[1], len(t) * CODES), dtype=np.uint32) for t in tried]
        for batch in batches:
            for codes, marks in zip(batch.column("codes"), batch.column("marks")):
                codes = np.frombuffer(codes.as_buffer(), dtype=np.uint8)
                marks = np.frombuffer(marks.as_buffer(), dtype=np.uint64)
                for tree, features in enumerate(tried):
                    draws = DRAWS.take((marks * mixers[tree] >> np.uint64(48)).astype(np.intp))
                    rows = np.flatnonzero(draws)
                    slot = slots[tree].take(_nodes(codes, len(marks), rows, levels, tree))
                    growing = np.flatnonzero(slot >= 0)
                    rows, slot = rows[growing], slot[growing]
                    weights, starts = draws[rows].astype(float), slot * CODES
                    for sums, feature in zip(counts[tree], (features * len(marks)).T):
                        place = feature.take(slot)
                        place += rows
                        np.add(codes.take(place), starts, out=place)
                        sums += np.bincount(place, weights, minlength=len(sums)).astype(np.uint32)
        for tree, sums in enumerate(counts):
            if sums.any():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": [sums.tobytes()]})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for tree, counts in zip(batch.column("tree").to_pylist(), batch.column("counts")):
                sums[tree] = sums.get(tree, 0) + np.frombuffer(counts.as_buffer(), dtype=np.uint32).astype(np.int64)
        for tree, counts in sums.items():
            shape = (tried[tree].shape[1], len(tried[tree]), BINS, 2)
            best = _best_splits(counts.reshape(shape), tried[tree])
            yield pa.RecordBatch.from_pylist([{"tree": tree, **best}], schema=pa.schema(
                {"tree": pa.int32(), "feature": pa.list_(pa.int32()), "cut": pa.list_(pa.int32()),
                 "classes": pa.list_(pa.int64())}))

    return (blocks.mapInArrow(count, "tree int, counts binary").repartition("tree")
            .mapInArrow(choose, "tree int, feature array<int>, cut array<int>, classes array<long>"))


class Forest:
    """Fitted trees: the cuts of each feature, the splits of each level and, for the nodes below the
    last level, the share of class 1 among the rows that reached them."""

    def __init__(self, features: str, cuts: list[np.ndarray], levels: list, shares: np.ndarray):
        self.features, self.cuts, self.levels, self.shares = features, cuts, levels, shares

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction``: 1.0 where the trees' mean share of class 1 is over a half, else 0.0."""
        cuts, levels, shares = self.cuts, self.levels, self.shares

        @F.pandas_udf("double")
        def predict(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=float)
            codes = _codes(np.stack(rows.to_numpy(), axis=1), cuts, 0)
            every = np.arange(len(rows))
            votes = sum(share.take(_nodes(codes, len(rows), every, levels, tree)) for tree, share in enumerate(shares))
            return pd.Series((votes > len(shares) / 2).astype(float))

        return df.withColumn("prediction", predict(vector_to_array(self.features)))


def fit_forest(train: DataFrame, key: str, features: str, label: str, depth: int, seed: int, trees: int = 100) -> Forest:
    """A forest of bootstrapped Gini trees that try the square root of the features at each split.

    ``features`` is a vector column without missing values and ``label`` is 0 or 1.  A row's draws
    follow from its ``key`` and the seed, so every pass over the rows sees the same bootstrap samples.
    """
    rows = train.select(vector_to_array(features).alias("features"), F.col(label).cast("int").alias("label"),
                        F.xxhash64(key, F.lit(seed)).alias("mark"))
    found = (rows.select("features").mapInArrow(_summaries, "feature int, value double, n double")
             .groupBy("feature").applyInArrow(_cuts, "feature int, cuts array<double>").collect())
    if not found:
        raise ValueError("a forest needs rows to learn from")
    cuts = [np.array(r["cuts"], dtype=float) for r in sorted(found)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            codes = _codes(_columns(block), cuts, block["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "marks": [block["mark"].to_numpy().tobytes()]})

    rng = np.random.default_rng(seed)
    mixers = 2 * rng.integers(1 << 63, size=trees, dtype=np.uint64) + np.uint64(1)
    width, tries = len(cuts), math.ceil(math.sqrt(len(cuts)))
    levels, shares, growing = [], np.zeros((trees, 1)), np.ones((trees, 1), dtype=bool)
    blocks = rows.mapInArrow(encode, "codes binary, marks binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(depth):
            tried = [rng.random((n, width)).argsort(axis=1)[:, :tries] for n in growing.sum(axis=1)]
            slots = np.where(growing, growing.cumsum(axis=1) - 1, -1)
            feature, cut = np.zeros(growing.shape, dtype=np.intp), np.full(growing.shape, NO_CUT, dtype=np.uint8)
            # Below a node that stays whole, its rows keep going left and its share goes with them.
            shares, below = shares.repeat(2, axis=1), np.zeros((trees, 2 * growing.shape[1]), dtype=bool)
            for best in _level(blocks, levels, tried, slots, mixers).collect():
                tree = best["tree"]
                nodes = np.flatnonzero(growing[tree])
                feature[tree, nodes], cut[tree, nodes] = best["feature"], best["cut"]
                classes = np.array(best["classes"]).reshape(-1, 2, 2)
                shares[tree].reshape(-1, 2)[nodes] = classes[:, :, 1] / np.maximum(classes.sum(axis=2), 1)
                below[tree].reshape(-1, 2)[nodes] = (classes.min(axis=2) > 0) & (cut[tree, nodes] != NO_CUT)[:, None]
            levels.append((feature, cut))
            growing = below
            if not growing.any():
                break
    finally:
        blocks.unpersist()
    return Forest(features, cuts, levels, shares)
