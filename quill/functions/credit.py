"""Credit-book expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income-bracket labels and their right-closed upper edges in dollars, in order; incomes
# above the last edge get the open-ended label.
INCOME_BRACKETS = [
    ("0-10k", 10_000),
    ("11k-30k", 30_000),
    ("31k-60k", 60_000),
    ("61k-100k", 100_000),
    ("101k-200k", 200_000),
    ("201k-300k", 300_000),
    ("301k-1M", 1_000_000),
]
TOP_INCOME_BRACKET = "1.1M+"
INCOME_BRACKET_LABELS = [label for label, _ in INCOME_BRACKETS] + [TOP_INCOME_BRACKET]


def income_bracket(income: Column, missing_label: str | None = None) -> Column:
    """Right-closed income band; negatives fall in the first band.  A missing income
    gets ``missing_label`` (NULL by default)."""
    expr = F.when(income.isNull() | F.isnan(income), F.lit(missing_label))
    for label, edge in INCOME_BRACKETS:
        expr = expr.when(income <= F.lit(float(edge)), F.lit(label))
    return expr.otherwise(F.lit(TOP_INCOME_BRACKET))


def is_assessed(bad: Column) -> Column:
    """Label 0 or 1 (NULL, NaN and the -1 sentinel are not assessable)."""
    return bad.isin(0.0, 1.0) & ~F.isnan(bad)


def indicator(c: Column, level: str | None) -> Column:
    """0/1 indicator of ``c`` equal to ``level``; NULL input gives 0 (or 1 for a NULL level)."""
    if level is None:
        return c.isNull().cast("int")
    return F.coalesce((c == F.lit(level)).cast("int"), F.lit(0))
