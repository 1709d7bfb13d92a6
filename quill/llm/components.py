"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a`` and ``b``), its ``component``: the smallest
    node it reaches.

    Two steps alternate until nothing changes.  The first links each node's larger
    neighbours to the smallest one, the second its smaller neighbours.  Paths shorten
    quickly, and only one row for each link moves, however large a component is.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        star = (both.where("b > a").join(least, "a")
                .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = star.groupBy("a").agg(F.min("b").alias("least"))
        links = (star.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"),
                                                    F.col("least").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct().checkpoint())
    ends = links.groupBy("a").agg(F.min("b").alias("component"))
    return (ends.withColumnRenamed("a", "node")
            .union(ends.select("component", "component").distinct()))
