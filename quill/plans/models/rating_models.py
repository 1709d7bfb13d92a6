"""Star-rating regression trees on the rating example table.

The test rows are ``example_id % 4 == 0``; the remaining rows train.  Tuning splits the
training rows once by a seeded hash (about 75% fit, 25% validation), fits every depth of
the grid on the same persisted fit rows and scores the chosen depth on the test rows
without refitting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import metrics, split
from quill.sources.sinks import save_summary
from quill.sources.tables import missing_as_null, read_rating_vectors

DEPTHS = [5, 7, 9, 12]


def _rating_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples with an ML feature vector and the test flag."""
    rows = read_rating_vectors(spark, root)
    label = missing_as_null(F.col("overall"))
    return rows.where(label.isNotNull()).select(
        "example_id", array_to_vector(F.col("features")).alias("features"),
        label.alias("overall"), (F.col("example_id") % F.lit(4) == F.lit(0)).alias("is_test"))


def spread(df: DataFrame) -> DataFrame:
    """Hash-partition training rows by key over the default parallelism, so every pass
    of the tree learner runs in parallel even when the input is one small file."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "example_id")


def fit_tree(train: DataFrame, depth: int, seed: int = 42):
    return DecisionTreeRegressor(featuresCol="features", labelCol="overall", maxDepth=depth,
                                 impurity="variance", maxBins=32, seed=seed).fit(train)


def rating_tree(spark: SparkSession, root: str, depth: int = 5, output: str | None = None) -> DataFrame:
    """Depth-limited regression tree: test RMSE against the mean-rating baseline."""
    rows = _rating_examples(spark, root)
    train = spread(rows.where(~F.col("is_test"))).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_tree(train, depth)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("overall").alias("mean")).first()
    train.unpersist()
    test = model.transform(rows.where(F.col("is_test"))).withColumn("baseline", F.lit(stats["mean"]))
    row = test.agg(F.count(F.lit(1)).alias("n_test"), metrics.rmse("overall", "baseline").alias("b"),
                   metrics.rmse("overall", "prediction").alias("t")).first()
    result = spark.createDataFrame([(stats["n"], row["n_test"], row["b"], row["t"])],
                                   "n_train bigint, n_test bigint, baseline_rmse double, test_rmse double")
    if output:
        save_summary(result.select("test_rmse"), f"{output}/summaries/rating_tree")
    return result


def rating_tree_tuning(spark: SparkSession, root: str, depths: list[int] | None = None,
                       seed: int = 24, fit_share: float = 0.75, output: str | None = None) -> DataFrame:
    """Validation RMSE per depth, the chosen depth (lowest error, ties to the smaller
    depth) and the chosen tree's test RMSE."""
    depths = depths or DEPTHS
    rows = _rating_examples(spark, root)
    train = split.hash_split(rows.where(~F.col("is_test")), "example_id", fit_share, seed, "is_fit")
    fit = spread(train.where(F.col("is_fit"))).persist(StorageLevel.MEMORY_AND_DISK)
    valid = spread(train.where(~F.col("is_fit"))).persist(StorageLevel.MEMORY_AND_DISK)
    models, errors = {}, {}
    for d in depths:
        models[d] = fit_tree(fit, d)
        errors[d] = models[d].transform(valid).agg(metrics.rmse("overall", "prediction")).first()[0]
    fit.unpersist()
    valid.unpersist()
    best = min(depths, key=lambda d: (errors[d], d))
    test_rmse = models[best].transform(rows.where(F.col("is_test"))) \
        .agg(metrics.rmse("overall", "prediction")).first()[0]
    out = [(d, errors[d], d == best, test_rmse if d == best else None) for d in depths]
    if output:
        fields = [("test_rmse", test_rmse)] + [(f"valid_rmse_depth_{d}", errors[d]) for d in depths]
        save_summary(spark.createDataFrame([tuple(v for _, v in fields)],
                                           ", ".join(f"{n} double" for n, _ in fields)),
                     f"{output}/summaries/rating_tree_tuning")
    return spark.createDataFrame(out, "max_depth int, valid_rmse double, chosen boolean, test_rmse double")
