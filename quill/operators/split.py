"""Repeatable data splits.

* ``exact_split``: exactly ``ceil(n * test_share)`` test rows, chosen by a seeded hash
  of a unique key, independent of row order and partitioning.  The test set is "the
  k smallest (hash, key)"; the k-th element is found by counting rows per hash-range
  bucket (hash values are uniform, so buckets are balanced) and sorting only the one
  bucket that holds the cut.  The split is then a plain column predicate -- no join.
* ``hash_split``: each row independently in or out by a seeded hash threshold
  (approximate share, exact repeatability).
* ``stratified_folds``: fold ``floor(k * r / n_c)`` with ``r`` the row's rank by key
  within its class, computed by the distributed running totals of ``ranking``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.operators.ranking import running_totals

HASH = "_split_hash"
# Hash ranges whose rows are counted to find the one that holds the cut: two to this power.
HASH_BITS = 12


def seeded_hash(seed: int, key: Column) -> Column:
    """64-bit seeded hash of the key (xxHash64)."""
    return F.xxhash64(F.lit(int(seed)), key)


def exact_test_count(n: int, test_share: float) -> int:
    """``ceil(n * test_share)`` with the share read as the decimal it is written as."""
    return int(math.ceil(Fraction(str(test_share)) * n))


def exact_test_predicate(df: DataFrame, key: str, test_share: float, seed: int) -> Column:
    """A boolean column that is true for exactly ``ceil(n * test_share)`` rows."""
    n = df.count()
    k = exact_test_count(n, test_share)
    h = seeded_hash(seed, F.col(key))
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    keyed = df.select(h.alias(HASH), F.col(key).alias("_k"), F.shiftright(h, 64 - HASH_BITS).alias("_b"))
    counts = sorted((r["_b"], r["n"]) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    before = 0
    cut_bucket, remaining = None, None
    for b, c in counts:
        if before + c >= k:
            cut_bucket, remaining = b, k - before
            break
        before += c
    edge = (keyed.where(F.col("_b") == F.lit(cut_bucket)).orderBy(HASH, "_k")
            .offset(remaining - 1).limit(1).collect()[0])
    edge_h, edge_k = edge[HASH], edge["_k"]
    # Test rows: (hash, key) <= (edge hash, edge key) in lexicographic order.
    return (h < F.lit(edge_h)) | ((h == F.lit(edge_h)) & (F.col(key) <= F.lit(edge_k)))


def exact_split(df: DataFrame, key: str, test_share: float, seed: int,
                split_col: str = "split") -> DataFrame:
    """Add ``split_col`` = 'test' for exactly ``ceil(n * test_share)`` rows, else 'train'."""
    pred = exact_test_predicate(df, key, test_share, seed)
    return df.withColumn(split_col, F.when(pred, F.lit("test")).otherwise(F.lit("train")))


def hash_split(df: DataFrame, key: str, share: float, seed: int, col: str = "in_first") -> DataFrame:
    """Each row goes to the first part with probability ``share``, repeatably by key."""
    unit = (F.pmod(seeded_hash(seed, F.col(key)), F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))
    return df.withColumn(col, unit < F.lit(float(share)))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, fold_col: str = "fold") -> DataFrame:
    """Fold = floor(k * r / n_c) where r counts same-class rows with a smaller key."""
    ranked = running_totals(df, [key], [label], unique=True)
    fold = F.floor(F.lit(k) * F.col("w_before") / F.col("w_group")).cast("int")
    drop = ["w", "w_before", "w_after", "d_before", "d_after", "w_group", "d_group"]
    return ranked.withColumn(fold_col, fold).drop(*drop)
