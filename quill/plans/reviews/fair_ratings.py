"""Product ratings without the leniency of their reviewers, and the best products of each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.operators.latest import latest_state
from quill.plans.reviews.highlights import STARS
from quill.session import checkpoint_dir
from quill.sources.tables import read_products, read_reviews

#: Ratings of the mean that every reviewer and product is given on top of their own.
PENALTY = 5.0
#: Largest error of a product's effect, in stars.
TOLERANCE = 2e-5
TOP = 10


def item_effects(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``(item, n, mean, adjusted)`` from ``(user, item, y)``: ``adjusted`` is the overall mean plus the
    item's effect, where user and item effects are those that minimise the squared error of mean and
    effects plus ``penalty`` times the squares of the effects.

    The users' effects follow from the items', which leaves one linear system over the items.  It is
    solved by conjugate gradients: each step sends the items' values to their users and back, as two
    joins with sums.  The remaining error of any item is at most the largest scaled residual over
    ``1 - reach``, where ``reach`` < 1 is the largest row sum of what items pass to each other.
    """
    ratings = ratings.select("user", "item", "y").checkpoint()
    overall = F.lit(ratings.agg(F.avg("y")).first()[0]).cast("double")
    ratings = ratings.withColumn("y", F.col("y") - overall)
    users = ratings.groupBy("user").agg(F.sum("y").alias("s"), F.count("*").alias("n"))
    shrunk = users.select("user", (F.col("s") / (F.col("n") + penalty)).alias("mean"),
                          (F.col("n") / (F.col("n") + penalty)).alias("pull"))
    items = ratings.join(shrunk, "user").groupBy("item").agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), (F.count("*") + penalty).alias("w"),
        (F.sum("y") - F.sum("mean")).alias("r"), F.sum("pull").alias("pull"))
    state = items.withColumns({"x": F.lit(0.0), "d": F.col("r") / F.col("w")}).checkpoint()
    reach, rz, worst = state.agg(F.max(F.col("pull") / F.col("w")), F.sum(F.col("r") * F.col("r") / F.col("w")),
                                 F.max(F.abs(F.col("r") / F.col("w")))).first()
    while rz and worst > tolerance * (1 - reach):
        sent = ratings.join(state.select("item", "d"), "item").groupBy("user").agg(
            (F.sum("d") / (F.count("*") + penalty)).alias("a"))
        back = ratings.join(sent, "user").groupBy("item").agg(F.sum("a").alias("a"))
        step = state.join(back, "item").withColumn("q", F.col("w") * F.col("d") - F.col("a")).drop("a").checkpoint()
        size = rz / step.agg(F.sum(F.col("d") * F.col("q"))).first()[0]
        moved = step.withColumns({"x": F.col("x") + size * F.col("d"), "r": F.col("r") - size * F.col("q")}).drop("q")
        before = rz
        rz, worst = moved.agg(F.sum(F.col("r") * F.col("r") / F.col("w")), F.max(F.abs(F.col("r") / F.col("w")))).first()
        state = moved.withColumn("d", F.col("r") / F.col("w") + (rz / before) * F.col("d"))
    return state.select("item", "n", (F.col("mean") + overall).alias("mean"), (F.col("x") + overall).alias("adjusted"))


def adjusted_ratings(reviews: DataFrame) -> DataFrame:
    rated = latest_state(reviews).where(F.col("overall").isin(STARS))
    found = item_effects(rated.select(F.col("reviewerID").alias("user"), F.col("asin").alias("item"),
                                      F.col("overall").alias("y")))
    return found.select(F.col("item").alias("asin"), F.col("n").alias("n_ratings"), F.col("mean").alias("mean_rating"),
                        F.col("adjusted").alias("adjusted_rating"))


def unbiased_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every product's rating with the harshness or leniency of its reviewers taken out."""
    checkpoint_dir(spark)
    return adjusted_ratings(read_reviews(spark, root))


def category_members(products: DataFrame) -> DataFrame:
    """Distinct ``(category, asin)`` for every beginning of every category path, up to its first
    missing name."""
    names = products.select("asin", F.explode("categories").alias("path")).where(F.size("path") > 0)
    full = F.transform(F.sequence(F.lit(1), F.size("path")), lambda depth: F.slice("path", 1, depth))
    named = F.filter(full, lambda part: F.forall(part, lambda name: F.coalesce(name != "", F.lit(False))))
    return names.select("asin", F.explode(named).alias("part")).select(
        F.array_join("part", " > ").alias("category"), "asin").distinct()


def category_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated products of every category at every depth, by adjusted rating."""
    rated = unbiased_product_ratings(spark, root).select("asin", "adjusted_rating")
    members = category_members(read_products(spark, root)).join(rated, "asin")
    sizes = members.groupBy("category").agg(F.count("*").alias("n_products"))
    best = Window.partitionBy("category").orderBy(F.desc("adjusted_rating"), "asin")
    top = members.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
    return top.join(sizes, "category").select("category", "rank", "asin", "adjusted_rating", "n_products")
