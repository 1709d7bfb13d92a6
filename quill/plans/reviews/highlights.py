"""What a product page shows of its reviews: the most helpful ones and the words that set them apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions import reviews as rv
from quill.operators.latest import latest_state
from quill.sources.tables import read_reviews

#: Standard normal quantile of a 95% interval.
Z = 1.96
STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
WORD = r"[\p{L}\p{M}\p{N}]+"
KEYWORDS = 10


def wilson_lower(hits: Column, total: Column, z: float = Z) -> Column:
    """Lower end of the Wilson interval of a share: few votes count for less."""
    spread = z * F.sqrt(hits * (total - hits) / total + z * z / 4)
    return (hits + z * z / 2 - spread) / (total + z * z)


def helpful_picks(current: DataFrame) -> DataFrame:
    """The best favourable and the best critical review of each product.

    The best is the least of an ordering struct, so each partition sends one row for a product and
    side, however many reviews the product has.
    """
    votes = rv.votes_parse(F.col("helpful"))
    rows = current.withColumns({"h": votes["helpful"], "t": votes["total"]}).where(
        F.col("overall").isin(STARS) & F.col("reviewText").rlike(r"(?U)\S") & (F.col("h") > 0) & (F.col("h") <= F.col("t")))
    score = wilson_lower(F.col("h").cast("double"), F.col("t").cast("double"))
    best = F.min(F.struct((-score).alias("less"), (-F.col("unixReviewTime")).alias("age"), "reviewerID", "overall",
                          "reviewText", F.col("h").alias("helpful_votes"), F.col("t").alias("total_votes")))
    side = F.when(F.col("overall") >= 4, "favourable").otherwise("critical")
    return rows.groupBy("asin", side.alias("side")).agg(best.alias("b")).select(
        "asin", "side", "b.reviewerID", "b.overall", "b.reviewText", "b.helpful_votes", "b.total_votes",
        (-F.col("b.less")).alias("score"))


def helpful_review_picks(spark: SparkSession, root: str) -> DataFrame:
    """The most helpful favourable and the most helpful critical review of every product."""
    return helpful_picks(latest_state(read_reviews(spark, root)))


def telling_words(texts: DataFrame, group: str, text: str, n: int = KEYWORDS) -> DataFrame:
    """The ``n`` words of each group that occur in more of its texts than expected, by how much that
    says (the log-likelihood of a Poisson count against its expectation).

    A word counts once for each text.  Counts are summed up for each group and word first; totals of
    words and groups come from these sums.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    rows = texts.select(F.col(group).alias("g"), words.alias("words")).where(F.size("words") > 0)
    sizes = rows.groupBy("g").agg(F.count("*").alias("size"))
    everything = rows.count()
    counts = rows.select("g", F.explode("words").alias("word")).groupBy("g", "word").agg(F.count("*").alias("a"))
    overall = counts.groupBy("word").agg(F.sum("a").alias("every"))
    expected = F.col("size") * F.col("every") / F.lit(float(everything))
    scored = (counts.join(overall, "word").join(sizes, "g").withColumn("e", expected).where("a > e")
              .withColumn("score", F.col("a") * F.ln(F.col("a") / F.col("e")) - F.col("a") + F.col("e")))
    best = Window.partitionBy("g").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        F.col("g").alias(group), "rank", "word", "a", "score")


def product_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each product's reviews apart from all other reviews."""
    found = telling_words(latest_state(read_reviews(spark, root)), "asin", "reviewText")
    return found.withColumnRenamed("a", "n_reviews")
