"""Language, toxicity and quality: accuracy on documents that were not learned from."""

import os

import pytest
from pyspark.sql import functions as F

from quill.llm import language, quality, toxicity

from .conftest import ODD


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language_of_held_out_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, root).where("held_out").join(docs, "doc_id")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.99 and 0 <= score <= 1


def test_language_of_odd_texts(table):
    docs = table(["the cat and the dog", "le chat et le chien", None], ["en", "fr", "en"])
    profiles = language.learn_profiles(docs, "text", "lang", "doc_id")
    assert set(profiles) == {"en", "fr"}
    found = [r["found"] for r in table([*ODD, "the dog", "et le chien"]).orderBy("doc_id")
             .select(language.detect(F.col("text"), profiles).alias("found")).collect()]
    assert [f["language"] for f in found[-2:]] == ["en", "fr"]
    assert all(f["language"] == "und" and f["score"] == 0 for f in [*found[:4], found[10]])
    assert found[12] == found[13]
    nothing = language.learn_profiles(table([]), "text", "lang", "doc_id")
    assert nothing == {}
    assert table(["a b"]).select(language.detect(F.col("text"), nothing)["language"]).first()[0] == "und"


def test_toxicity_of_held_out_documents(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").collect()
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    blamed = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(caught) > 0.9 * len(caught) and sum(blamed) < 0.03 * len(blamed)


def test_folding_sees_through_disguises():
    # Made-up disguises of harmless words: digits, Cyrillic letters, accents, full width, hidden marks.
    assert fold_words("B4n4na", "bаnаnа", "bánàña", "ｂａｎａｎａ", "ba​na­na") == ["banana"] * 5


def fold_words(*words):
    return [toxicity.fold(w).strip() for w in words]


def test_exception_phrases_and_length():
    lexicon = toxicity.Lexicon({" weed": 3.0}, [" weed killer "])
    automaton = lexicon.automaton()

    def hits(text):
        return lexicon.evidence(text, automaton)

    assert hits("Weeds!")[0] > 0 and hits("a weed killer works")[0] == 0
    assert hits("weed " + "word " * 500)[1] < hits("weed word")[1]


def test_toxicity_of_odd_texts(table):
    for lexicon in (toxicity.Lexicon(), toxicity.Lexicon({" same": 2.0})):
        scores = [r[0] for r in table(ODD).select(toxicity.toxicity(F.col("text"), lexicon)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert toxicity.learn_lexicon(table([]).withColumn("toxic", F.lit(1)), "text", "toxic", "doc_id").terms == {}


def test_quality_separates_labelled_documents(spark, root):
    labels = spark.read.parquet(f"{root}/labels.parquet").withColumnRenamed("quality", "good")
    rows = quality.document_quality(spark, root).join(labels, "doc_id").where("good is not null").collect()
    assert sum(r["keep"] == (r["good"] == 1) for r in rows) > 0.97 * len(rows)


def test_sparse_sites_stay_near_their_parent(spark):
    rows = [(f"big{i}", "a", "x", 0.1) for i in range(200)] + [(f"other{i}", "b", "x", 0.9) for i in range(200)]
    rows += [("one", "a", "rare", 0.9), ("lone", None, None, 0.5)]
    docs = spark.createDataFrame(rows, "id string, host string, path string, p double")
    found = {r["id"]: r for r in quality.site_adjusted(docs, "p", "host", "path", prior=20).collect()}
    assert len(found) == len(rows)
    total, n = sum(r[3] for r in rows), len(rows)
    host_a = (199 * 0.1 + 0.9 + 20 * total / n) / (200 + 20)
    assert found["big0"]["host_quality"] == pytest.approx(host_a)
    assert found["big0"]["path_quality"] == pytest.approx((199 * 0.1 + 20 * host_a) / (199 + 20))
    assert found["lone"]["path_quality"] == pytest.approx(total / n)
    assert found["one"]["quality"] < 0.9  # a good text on a poor host


def test_columns_named_like_labels_change_nothing(spark, root, tmp_path):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs.withColumns({"toxic": F.lit("x"), "quality": F.lit(7)}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{root}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity.document_toxicity(spark, str(tmp_path)).columns == ["doc_id", "held_out", "score", "predicted"]
    assert quality.document_quality(spark, str(tmp_path)).count() == docs.count()


def test_numerals_are_no_letters(table):
    profiles = language.learn_profiles(table(["the cat", "le chat"], ["en", "fr"]), "text", "lang", "doc_id")
    found = table(["½", "²", "ⅷ", "①", "12 _", "½ the cat"]).orderBy("doc_id").select(
        language.detect(F.col("text"), profiles)["language"]).collect()
    assert [r[0] for r in found] == ["und"] * 5 + ["en"]
