"""Importance of products in the also-viewed graph.

A product is important if important products list it.  Its importance is the share of time that a
shopper spends there who follows a random link of the present product with probability 0.85 and
otherwise, or where there is no link, goes on with any product at all.

Going on with any product gives each of them the same amount.  So importance is proportional to
``x = 1 + 0.85 * (sum of x(u) / links of u, over the products u that list this one)``, and products
without links need no treatment of their own: only the final division by the sum sees them.

``x`` grows from 1 in every step, by what the last rise passes on.  If the rises of all products have
shrunk by a factor, they shrink by it again in every further step.  So the factor and the last rise
bound what is still missing, and tell when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.catalog import related_list
from quill.session import checkpoint_dir
from quill.sources.tables import read_products

FOLLOW = 0.85
#: Greatest relative error of an importance.
TOLERANCE = 5e-4


def importance(nodes: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(node, importance)`` for distinct ``nodes`` and distinct links ``(source, target)`` between
    different nodes.  The importances sum to 1."""
    checkpoint_dir(nodes.sparkSession)
    degrees = links.groupBy("source").agg(F.count("*").alias("links"))
    shares = links.join(degrees, "source").select("source", "target", (FOLLOW / F.col("links")).alias("share")).checkpoint()
    state = nodes.select("node", F.lit(1.0).alias("x"), F.lit(1.0).alias("rise")).checkpoint()
    while True:
        passed = (shares.join(state, shares["source"] == state["node"]).groupBy(F.col("target").alias("node"))
                  .agg(F.sum(F.col("share") * F.col("rise")).alias("next")))
        rise = F.coalesce("next", F.lit(0.0))
        state = state.join(passed, "node", "left").select(
            "node", (F.col("x") + rise).alias("x"), rise.alias("rise"), F.try_divide(rise, "rise").alias("factor")).checkpoint()
        total, factor, most = state.agg(F.sum("x"), F.max("factor"), F.max(F.col("rise") / F.col("x"))).first()
        if not most or factor < 1 and most * factor / (1 - factor) <= tolerance:
            break
    return state.select("node", (F.col("x") / F.lit(float(total or 1))).alias("importance"))


def product_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every product that the catalogue holds or lists as also viewed.  Repeated
    records and entries count once, and a product's link to itself does not count."""
    products = read_products(spark, root)
    listed = products.select(F.col("asin").alias("source"), F.explode(related_list(F.col("related"))).alias("target"))
    listed = listed.where(F.col("target").isNotNull()).distinct()
    nodes = products.select(F.col("asin").alias("node")).union(listed.select("target")).distinct()
    return importance(nodes, listed.where("source <> target")).withColumnRenamed("node", "asin")
