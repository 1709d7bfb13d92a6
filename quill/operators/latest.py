"""Latest-delivery-wins reduction of review records.

"Latest wins" is a ``max`` over an ordering struct in a ``groupBy``: associative and
commutative, partially aggregated on every partition (exact copies and re-sends collapse
before the shuffle), and independent of row order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.functions import reviews as rv
from quill.sources.tables import REVIEW_SCHEMA

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def winner_order(cols: list[str] | None = None) -> Column:
    """Ordering struct of a review delivery: latest ``loaded_at``, then most total votes
    (unparseable lowest), then the remaining columns, greater first, NULL lowest."""
    rest = [c for c in (cols or REVIEW_COLUMNS) if c not in ("reviewerID", "asin", "loaded_at")]
    return F.struct(F.col("loaded_at").alias("loaded_at"),
                    rv.total_votes(F.col("helpful")).alias("_tv"),
                    *[F.col(c).alias(c) for c in rest])


def latest_state(reviews: DataFrame) -> DataFrame:
    """One row per exact ``(reviewerID, asin)``: the winning delivery, unchanged.

    ``max`` of the ordering struct is associative and commutative, so the result does
    not depend on row order or batch boundaries, and merging a new batch into a stored
    state is the same aggregation over (state union batch).
    """
    best = reviews.groupBy("reviewerID", "asin").agg(F.max(winner_order()).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) if c not in ("reviewerID", "asin") else F.col(c)
                         for c in REVIEW_COLUMNS])
