"""Product recommendations for reviewers.

Candidates come from the also-viewed lists of what a reviewer rated, so no reviewer is ever scored
against the whole catalogue.  A factorisation of the rating matrix orders them.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions.catalog import related_list
from quill.functions.reviews import rating
from quill.operators.latest import latest_state
from quill.operators.ranking import dense_codes
from quill.session import checkpoint_dir
from quill.sources.tables import read_products, read_reviews

MOST = 10
SCHEMA = "reviewerID string, rank int, asin string, predicted_rating double"


def candidates(reviewed: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``(reviewerID, asin)`` that a reviewer may like: also viewed with a product they
    rated, rated by somebody, and not reviewed by them.  ``reviewed`` has one row for each reviewer
    and product, with ``overall`` NULL where there is no rating."""
    rated = reviewed.where(F.col("overall").isNotNull())
    listed = products.select("asin", F.explode(related_list(F.col("related"))).alias("other"))
    known = listed.join(rated.select(F.col("asin").alias("other")).distinct(), "other", "left_semi")
    # One row for each product, so that a popular product's reviews meet a single lookup row.
    lists = known.groupBy("asin").agg(F.collect_set("other").alias("others"))
    found = rated.select("reviewerID", "asin").join(lists, "asin").select(
        "reviewerID", F.explode("others").alias("asin")).distinct()
    return found.join(reviewed.select("reviewerID", "asin"), ["reviewerID", "asin"], "left_anti")


def top_rated(rated: DataFrame, pairs: DataFrame, most: int = MOST, rank: int = 10, rounds: int = 10,
              penalty: float = 0.1, seed: int = 42) -> DataFrame:
    """The ``most`` pairs of each reviewer with the highest predicted rating, ties by product.

    Factors are learned for the differences from the mean rating: what little is known of a new
    reviewer then leaves the prediction near the mean instead of near zero.
    """
    mean = rated.agg(F.avg("overall")).first()[0]
    if mean is None:
        return rated.sparkSession.createDataFrame([], SCHEMA)
    checkpoint_dir(rated.sparkSession)
    reviewers = dense_codes(rated, "reviewerID", code_col="reviewer").checkpoint()
    products = dense_codes(rated, "asin", code_col="product").checkpoint()

    def coded(rows: DataFrame) -> DataFrame:
        return rows.join(reviewers, "reviewerID").join(products, "asin")

    model = ALS(rank=rank, maxIter=rounds, regParam=penalty, seed=seed, userCol="reviewer", itemCol="product",
                ratingCol="difference").fit(
        coded(rated).select("reviewer", "product", (F.col("overall") - mean).alias("difference")))
    scored = model.transform(coded(pairs)).select(
        "reviewerID", "asin", (F.col("prediction").cast("double") + mean).alias("predicted_rating"))
    order = Window.partitionBy("reviewerID").orderBy(F.col("predicted_rating").desc(), "asin")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "reviewerID", F.col("rank").cast("int"), "asin", "predicted_rating")


def reviewer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten products for every reviewer, from the also-viewed lists of what they rated,
    ordered by the rating that they would probably give."""
    checkpoint_dir(spark)
    reviewed = latest_state(read_reviews(spark, root)).select(
        "reviewerID", "asin", rating(F.col("overall")).alias("overall")).checkpoint()
    return top_rated(reviewed.where(F.col("overall").isNotNull()), candidates(reviewed, read_products(spark, root)))
