import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from quill.functions.catalog import title_tokens as tokenize
from quill.plans.sql import reference_sql
from quill.plans.text import titles as T


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["title_tokens", "title_vocabulary", "category_one_hot_mean"])
def test_matches_reference_sql(spark, dataset, job):
    root = data_root(dataset)
    assert_same_rows(getattr(T, job)(spark, root), duck(root), reference_sql(job))


def test_tokenizer_keeps_empty_tokens(spark):
    # Made-up titles with double, leading and trailing spaces, tabs and an empty title.
    df = spark.createDataFrame([("  A b ",), ("",), ("x\ty, Z",)], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [["", "", "a", "b", ""], [""], ["x\ty,", "z"]]


def test_synonym_laws(spark):
    root = data_root("sf0.1")
    rows = T.title_synonyms(spark, root).collect()
    vocab = {r["token"] for r in T.title_vocabulary(spark, root).collect()}
    assert rows
    by_query = {}
    for r in rows:
        by_query.setdefault(r["query_word"], []).append(r)
    for q, rs in by_query.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, min(10, len(vocab) - 1) + 1))
        syn = [r["synonym"] for r in rs]
        assert len(set(syn)) == len(syn) and q not in syn and set(syn) <= vocab
        sims = [r["similarity"] for r in rs]
        assert sims == sorted(sims, reverse=True) and all(-1 <= s <= 1 for s in sims)


def test_unknown_query_word_gives_no_rows(spark):
    assert T.title_synonyms(spark, data_root("sf0.1"), words=["no-such-token"]).count() == 0


def test_small_corpus_has_no_vocabulary(spark):
    root = data_root("sf0.001")
    assert T.title_synonyms(spark, root).count() == 0
    vecs = T.title_vectors(spark, root).collect()
    assert vecs and all(r["title_vector"] == [0.0] * 16 for r in vecs)


def test_title_vector_laws(spark):
    root = data_root("sf0.1")
    vecs = T.title_vectors(spark, root)
    docs = T.tokenized_titles(T.read_products(spark, root))
    assert vecs.count() == docs.count()
    joined = docs.select("asin", "tokens").join(vecs, "asin").select("tokens", "title_vector").distinct()
    per_tokens = joined.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"))
    assert per_tokens.where(F.col("n") > 1).count() == 0
    assert vecs.where(F.size("title_vector") != 16).count() == 0


def test_pca_matches_eigendecomposition(spark):
    root = data_root("sf0.01")
    got = sorted(tuple(r) for r in T.category_pca(spark, root).collect())
    shares = T.category_one_hot_mean(spark, root).orderBy("category_index").collect()
    counts = np.array([r["n_rows"] for r in shares], float)
    n = counts.sum()
    p = counts / n
    cov = (np.diag(p) - np.outer(p, p)) * n / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = min(15, len(p))
    assert len(got) == k
    for i in range(k):
        assert got[i][1] == pytest.approx(vals[i] / vals.sum(), rel=1e-6, abs=1e-9)
        distinct = all(abs(vals[i] - vals[j]) > 1e-9 for j in range(len(vals)) if j != i)
        if distinct:
            assert got[i][2] == pytest.approx(abs(vecs[:, i] @ p), rel=1e-5, abs=1e-9)


def test_product_vector_table(spark, tmp_path):
    root = data_root("sf0.1")
    products = T.read_products(spark, root)
    T.product_vector_table(spark, root, str(tmp_path))
    table = spark.read.parquet(f"{tmp_path}/product_vector_table")
    assert table.columns == [*products.columns, "titleVector", "category", "categoryIndex", "categoryOneHot", "categoryPCA"]
    plain = lambda df: df.select("asin", "title", F.to_json("related"), F.to_json("salesRank"), "categories", "brand")
    assert plain(table).exceptAll(plain(products)).count() == 0 and table.count() == products.count()
    assert table.where("(title IS NULL) <> (titleVector IS NULL)").count() == 0
    assert table.where("(category IS NULL) <> (categoryPCA IS NULL)").count() == 0
    index = {r["category"]: r["category_index"] for r in T.category_one_hot_mean(spark, root).collect()}
    rows = table.where("category IS NOT NULL").select("category", "categoryIndex", "categoryOneHot", "categoryPCA").distinct().collect()
    assert {r["category"]: r["categoryIndex"] for r in rows} == index and len(rows) == len(index)
    for r in rows:
        assert r["categoryOneHot"] == [float(i == r["categoryIndex"]) for i in range(len(index))]
    projected = np.array([r["categoryPCA"] for r in sorted(rows, key=lambda r: r["categoryIndex"])])
    assert projected.shape == (len(index), 15) and np.allclose(projected.T @ projected, np.eye(15), atol=1e-8)


def test_summaries_are_stored_under_their_names(spark, tmp_path):
    from quill.plans.catalog import products as P
    for name in ("product_ratings", "catalog_flatten", "also_viewed_prices", "catalog_impute"):
        record = getattr(P, f"{name}_summary")(spark, data_root("sf0.01"), str(tmp_path)).first()
        assert spark.read.json(f"{tmp_path}/summaries/{name}").first()["count_total"] == record["count_total"]
