"""Training examples for rating models, free of hindsight.

A model that predicts a rating may use only what was known on the day before it.  History is
therefore summed per key and day first: a product or reviewer has at most one row for each day of
the calendar, however many reviews it holds, so the running totals of a popular product are a short
window.  The reviews then look up the totals of their own day, which spreads a popular product's
reviews over as many join keys as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions.reviews import epoch_day, rating
from quill.operators.latest import latest_state
from quill.sources.sinks import write_table
from quill.sources.tables import missing_as_null, read_products, read_reviews


def history_before(rated: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per key and day on which it was rated: number and mean of its ratings on earlier days."""
    days = rated.groupBy(key, "day").agg(F.count("overall").alias("n"), F.sum("overall").alias("total"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        key, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{prefix}_earlier_reviews"),
        (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias(f"{prefix}_earlier_mean"))


def examples(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One example for each current, rated review (see ``rating_examples``)."""
    rated = latest_state(reviews).select(
        "reviewerID", "asin", epoch_day(F.col("unixReviewTime")).alias("day"), rating(F.col("overall")).alias("overall"),
        F.coalesce(F.char_length("reviewText"), F.lit(0)).alias("text_length")).where(F.col("overall").isNotNull())
    prices = products.groupBy("asin").agg(F.avg(missing_as_null(F.col("price"))).alias("price"))
    # Prices join the short table of products and days, not the reviews.
    product = history_before(rated, "asin", "product").join(prices, "asin", "left")
    reviewer = history_before(rated, "reviewerID", "reviewer")
    return rated.join(product, ["asin", "day"]).join(reviewer, ["reviewerID", "day"]).select(
        "reviewerID", "asin", F.year("day").alias("review_year"), "price",
        "reviewer_earlier_reviews", "reviewer_earlier_mean", "product_earlier_reviews", "product_earlier_mean",
        "text_length", "overall")


def rating_examples(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each current rating with what was known of its reviewer and product before that day: the
    number and mean of their earlier ratings, the price, and the length of the text."""
    result = examples(read_reviews(spark, root), read_products(spark, root))
    if output:
        result = write_table(result, f"{output}/rating_examples")
    return result
