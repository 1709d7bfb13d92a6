import os

import corpus_pipeline
from pyspark.sql import functions as F

from .conftest import ODD


def test_stages_over_odd_rows(spark, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    leak = spark.read.parquet(f"{root}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first()["text"]
    texts = [*ODD, f"some words before {leak} and after", "write to a.b@c.example.com now please",
             "the house and the garden"]
    docs = table(texts, "en")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        if name != "tokens":
            assert docs.columns == columns
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert not rows.keys() & {0, 1, 2, 3, 10, 13, 14} and {12, 15, 16} <= rows.keys()
    assert all(r["exact"] for r in rows.values())
    empty = table([])
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, root)
    assert empty.count() == 0


def test_near_copies_with_repeated_ids(spark, table):
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(words[i:] + words[:i]) + f" {i}" * 5 for i in range(4)]
    docs = table([texts[0], texts[0], texts[1], texts[2], texts[2], None, "", ""], "en", ids=[1, 2, 2, 3, 3, 4, 5, None])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} == {(1, texts[0]), (2, texts[1]), (3, texts[2]), (4, None), (None, "")}
    assert len(kept) == 5


def test_whole_run(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert 0 < corpus_pipeline.run(spark, root).count() < spark.read.parquet(f"{root}/documents.parquet").count()
