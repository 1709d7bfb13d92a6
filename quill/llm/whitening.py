"""Whitening of embeddings: projection on the principal components, each scaled to variance one.

Sums and the covariance are gathered by Spark, the latter from partial products of each task's
centred vectors.  Only the covariance, whose size depends on the length of a vector and not on
their number, reaches the driver, where contour integration solves it (see ``feast``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.feast import largest_eigenpairs
from quill.llm.text import read_table

COMPONENTS = 32


@dataclass
class Whitening:
    """What a table of vectors was fitted to: their number and sums, unit vectors of the components
    as columns, their variances, and each one's share of the total variance."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    number = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is above infinity
    return F.col(vector).isNotNull() & F.forall(F.col(vector), number)


def on_grid(vector: str, steps: int, origin: int = 0) -> Column:
    """The vector in whole numbers: ``steps`` to each unit, rounded down, counted from ``origin``.
    NULL unless the vector is finite, which also keeps Spark from working on such vectors early."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long") + origin)
    return F.when(finite(vector), whole)


def vector_sums(rows: DataFrame, vector: str) -> tuple[int, list]:
    """Number of vectors and the sum of each dimension, over the vectors of the most frequent
    length (the greatest of equally frequent ones)."""
    place = rows.select(F.size(vector).alias("length"), F.posexplode(vector).alias("place", "x"))
    sums = place.groupBy("length", "place").agg(F.count("x").alias("n"), F.sum("x").alias("total")).collect()
    if not sums:
        return 0, []
    length = max((r["n"], r["length"]) for r in sums)[1]
    kept = sorted((r["place"], r["n"], r["total"]) for r in sums if r["length"] == length)
    return kept[0][1], [total for _, _, total in kept]


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def covariance(rows: DataFrame, vector: str, n: int, sums: list) -> np.ndarray:
    """Covariance of ``n`` vectors with the given sums, divided by ``n``.  Entries are centred
    before they are multiplied, so a large mean costs no precision."""
    length = len(sums)
    upper = np.triu_indices(length)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = (n * _matrix(batch.column(0), length) - np.array(sums)) / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])],
                                         ["place", "product"])

    parts = rows.select(vector).mapInArrow(products, "place long, product double")
    found = np.zeros(len(upper[0]))
    for place, product in parts.groupBy("place").agg(F.sum("product")).toLocalIterator():
        found[place] = product / n
    matrix = np.zeros((length, length))
    matrix[upper] = found
    return matrix + np.triu(matrix, 1).T


def fit_whitening(rows: DataFrame, vector: str, most: int = COMPONENTS) -> Whitening:
    """Fit up to ``most`` components to the finite vectors of one length.  Components without
    variance cannot be scaled to one and are left out: equal vectors have none at all."""
    n, sums = vector_sums(rows, vector)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    matrix = covariance(rows.where(F.size(vector) == len(sums)), vector, n, sums)
    variances, components = largest_eigenpairs(matrix, most)
    some = variances > len(sums) * np.finfo(float).eps * max(variances.max(initial=0), 0)
    return Whitening(n, sums, components[:, some], variances[some], variances[some] / (np.trace(matrix) or 1))


def whitened(vector: Column, fit: Whitening) -> Column:
    """The vector's value on each component, centred and divided by the component's deviation."""
    length, n, sums = len(fit.sums), fit.n, np.array(fit.sums)
    scaled = fit.components / np.sqrt(fit.variances)
    width = scaled.shape[1]

    @F.arrow_udf("array<double>")
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            found = ((n * _matrix(vectors, length) - sums) / n) @ scaled
            ends = pa.array(np.arange(len(found) + 1) * width, pa.int32())
            yield pa.ListArray.from_arrays(ends, pa.array(found.ravel()))

    return values(vector)


def embedding_components(spark: SparkSession, root: str, most: int = COMPONENTS) -> DataFrame:
    """Every embedding on its principal components, one row for each component.

    Entries are first put on a grid of whole numbers, so sums and each vector's squared distance
    from the mean (``deviation``, times the squared number of vectors) are exact and the same in
    every run.  Vectors that are NULL, hold anything but finite numbers, or differ in length from
    most others have no rows.  ``identity_error`` says how far the covariance of all whitened
    vectors is from the identity.
    """
    rows = read_table(spark, root, "embeddings").select("vec_id", on_grid("embedding", 64, 1_000_000).alias("x"))
    rows = rows.where("x IS NOT NULL")
    fit = fit_whitening(rows, "x", most)
    if not len(fit.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = rows.where(F.size("x") == len(fit.sums))
    found = rows.withColumn("whitened", whitened(F.col("x"), fit))
    error = np.abs(covariance(found, "whitened", fit.n, [0.0] * len(fit.variances)) - np.eye(len(fit.variances))).max()
    n = F.lit(fit.n).cast("long")
    squares = F.zip_with("x", F.lit(fit.sums).cast("array<long>"), lambda x, total: (n * x - total) * (n * x - total))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b)
    once = found.select("vec_id", deviation.alias("deviation"), "whitened")  # not once for each component
    return (once.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(F.lit(fit.explained.tolist()), "place").alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
