"""Categorical encodings: fitted indicator levels, ordinal codes and frequency indices.

Fitting returns small state (the level vocabulary); applying it is a projection over
any DataFrame.  The vocabulary decides the output columns, so it has to reach the
driver; ``max_levels`` turns an unexpectedly wide vocabulary into an error instead of a
silent cap.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.credit import indicator
from quill.operators.ranking import dense_codes, running_totals


class TooManyLevels(ValueError):
    pass


def level_counts(df: DataFrame, columns: list[str], keep_null: bool = False) -> DataFrame:
    """``(column_name, level, n_rows)`` for every distinct value of each column."""
    structs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
                        for c in columns])
    long = df.select(F.explode(structs).alias("r")).select("r.*")
    if not keep_null:
        long = long.where(F.col("level").isNotNull())
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_rows"))


def fit_levels(df: DataFrame, columns: list[str], keep_null: bool = False,
               max_levels: int = 10_000) -> list[tuple[str, str | None]]:
    """Sorted ``(column, level)`` vocabulary: levels in code-point order per column, in
    the order the columns are given, NULL last when kept."""
    counts = level_counts(df, columns, keep_null)
    rows = counts.select("column_name", "level").limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise TooManyLevels(f"more than {max_levels} levels in {columns}")
    order = {c: i for i, c in enumerate(columns)}
    return sorted(((r[0], r[1]) for r in rows),
                  key=lambda cl: (order[cl[0]], cl[1] is None, cl[1] or ""))


def feature_name(column: str, level: str | None) -> str:
    return f"{column}_{'nan' if level is None else level}"


def safe_name(name: str) -> str:
    """A column name without characters that need quoting (dots, spaces, signs)."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def indicator_columns(df: DataFrame, levels: list[tuple[str, str | None]],
                      names: list[str] | None = None) -> DataFrame:
    """Append one 0/1 column per fitted ``(column, level)``."""
    names = names or [feature_name(c, lv) for c, lv in levels]
    return df.withColumns({n: indicator(F.col(c), lv) for n, (c, lv) in zip(names, levels)})


def ordinal_codes(df: DataFrame, column: str, code_col: str = "code") -> DataFrame:
    """Distinct non-NULL values with their zero-based rank in code-point order."""
    return dense_codes(df.select(column), column, code_col=code_col)


def frequency_index(df: DataFrame, column: str, index_col: str = "index") -> DataFrame:
    """Distinct non-NULL values indexed by descending frequency, ties by value
    (the ``StringIndexer`` 'frequencyDesc' order), with their row counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    # Order by (-count, value): rank on the negated count, then on the value.
    keyed = counts.withColumn("_neg", -F.col("n_rows"))
    ranked = running_totals(keyed, ["_neg", column], unique=True)
    return ranked.select(column, F.col("d_before").cast("int").alias(index_col), "n_rows")
