import math
import tempfile

import pytest

from conftest import data_root
from quill.jobs import batch_jobs

TABLES = ["user_reviews", "product_meta", "credit_snapshots", "rating_vectors"]
JOBS = ["product_ratings", "also_viewed_prices", "orphan_reviews", "review_latest_state", "reviewer_profile",
        "daily_review_counts", "income_ranking", "stratified_folds", "credit_split_assignment",
        "vantage_score_roc_curve", "label_encoding_state", "price_by_category"]


@pytest.fixture(scope="module")
def split_root(spark):
    """The odd tables rewritten as several files each, in shuffled row order."""
    root = tempfile.mkdtemp(prefix="quill-split-")
    for t in TABLES:
        df = spark.read.parquet(f"{data_root('odd')}/{t}.parquet")
        df.repartition(5).write.parquet(f"{root}/{t}.parquet")
    return root


def _rows(df):
    """Rows sorted by their non-floating fields; floating sums may differ in the last bits
    when the summation order changes, so floats are compared with a tolerance."""
    floats = [i for i, (_, t) in enumerate(df.dtypes) if t in ("double", "float")]
    rows = [tuple(r) for r in df.collect()]

    def field(r, i):
        v = r[i]
        if i in floats and v is not None and not math.isnan(v):
            v = float(f"{v:.9g}")
        return (v is None, str(v))
    return sorted(rows, key=lambda r: tuple(field(r, i) for i in range(len(r)))), floats


@pytest.mark.parametrize("job", JOBS)
def test_results_do_not_depend_on_input_layout(spark, split_root, job):
    fn = batch_jobs()[job]
    a, floats = _rows(fn(spark, data_root("odd")))
    b, _ = _rows(fn(spark, split_root))
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in floats and x is not None and y is not None:
                assert (math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, rel=1e-12)
            else:
                assert x == y
