"""Small classifiers and the bounded, repeatable samples of labelled rows they are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, all of them where there are fewer.

    Rows are chosen by a hash of their key, so a sample does not depend on partitioning.
    Only one count for each label value reaches the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, most / n)])
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / (1 << 30)
    return rows.where(place < share[F.col(label)])


def chance(evidence: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Logistic function of the weighted evidence of each row."""
    return 1 / (1 + np.exp(-np.clip(evidence @ factors, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Factors of a logistic regression by Newton steps, both classes weighing the same."""
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y != 1).sum()))
    factors = np.zeros(x.shape[1])
    for _ in range(30):
        p = chance(x, factors)
        slope = x.T @ (share * (y - p)) - ridge / 100 * factors
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + ridge / 100 * np.eye(x.shape[1])
        factors = factors + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return factors
