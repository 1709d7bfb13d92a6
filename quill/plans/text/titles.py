"""Title embeddings and category encodings of the catalogue.

* Titles are tokenised with native string functions (lower case, split at every single
  space, empty tokens kept) -- no Python UDF.
* Word vectors come from Spark ML's skip-gram ``Word2Vec``.  Its vocabulary is bounded
  by the minimum count, and is the only state the model holds.
* Nearest words are computed from the vocabulary table with the (at most three) query
  vectors inlined as literals, then a per-query top-k; title vectors are the mean of
  in-vocabulary token vectors, computed once per distinct title with ``Summarizer``.
* Category one-hot vectors and their PCA use ``OneHotEncoder`` and ``PCA``; the
  covariance is aggregated on the executors and only the L x L matrix (L = number of
  categories) is decomposed on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import PCA, OneHotEncoder, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions.catalog import title_tokens as tokenize
from quill.functions.catalog import top_category
from quill.operators.encode import frequency_index
from quill.plans.catalog.products import flatten
from quill.sources.sinks import save_summary, write_table
from quill.sources.tables import read_products

VECTOR_SIZE = 16
MIN_COUNT = 100
WINDOW = 5
SEED = 102
TOP_K = 10


def tokenized_titles(products: DataFrame) -> DataFrame:
    return products.where(F.col("title").isNotNull()).select(
        "asin", "title", tokenize(F.col("title")).alias("tokens"))


def title_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased titles split at every single space, empty tokens kept."""
    return tokenized_titles(read_products(spark, root)).select("asin", "tokens")


def vocabulary(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens with at least ``min_count`` occurrences over all documents."""
    return (docs.select(F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= F.lit(min_count)))


def title_vocabulary(spark: SparkSession, root: str, min_count: int = MIN_COUNT,
                     output: str | None = None) -> DataFrame:
    """Title tokens frequent enough to receive a word vector."""
    docs = tokenized_titles(read_products(spark, root))
    vocab = vocabulary(docs, min_count)
    if output:
        vocab = write_table(vocab, f"{output}/title_vocabulary")
        summary = docs.agg(F.count(F.lit(1)).alias("count_total")).withColumn(
            "size_vocabulary", F.lit(vocab.count()).cast("bigint"))
        save_summary(summary, f"{output}/summaries/title_vocabulary")
    return vocab


def fit_word_vectors(docs: DataFrame, min_count: int = MIN_COUNT, seed: int = SEED,
                     partitions: int | None = None):
    """Skip-gram vectors (size 16, window 5, one pass); None when no token reaches
    ``min_count`` (the estimator cannot fit an empty vocabulary).  Training runs in as many
    partitions as the titles have, unless told otherwise."""
    if vocabulary(docs, min_count).limit(1).count() == 0:
        return None
    w2v = Word2Vec(vectorSize=VECTOR_SIZE, minCount=min_count, windowSize=WINDOW, maxIter=1,
                   seed=seed, numPartitions=partitions or docs.rdd.getNumPartitions(), inputCol="tokens", outputCol="_w2v")
    return w2v.fit(docs.select("tokens"))


def word_vectors(model) -> DataFrame:
    return model.getVectors().select(F.col("word"), vector_to_array("vector").alias("v"))


def nearest_words(vectors: DataFrame, queries: list[str], k: int = TOP_K) -> DataFrame:
    """``(query_word, rank, synonym, similarity)``: the ``k`` vocabulary words with the
    highest cosine similarity to each query word, the query word itself excluded."""
    spark = vectors.sparkSession
    schema = "query_word string, rank int, synonym string, similarity double"
    found = {r["word"]: list(r["v"]) for r in vectors.where(F.col("word").isin(queries)).collect()}
    present = [q for q in queries if q in found]
    if not present:
        return spark.createDataFrame([], schema)

    def cosine(q: list[float]):
        dot = F.aggregate(F.zip_with(F.col("v"), F.array(*[F.lit(x) for x in q]), lambda a, b: a * b),
                          F.lit(0.0), lambda acc, x: acc + x)
        qn = sum(x * x for x in q) ** 0.5
        vn = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x * x))
        return dot / (vn * F.lit(qn))

    sims = vectors.select("word", F.explode(F.array(*[
        F.struct(F.lit(q).alias("query_word"), cosine(found[q]).alias("similarity")) for q in present
    ])).alias("s")).select("s.query_word", F.col("word").alias("synonym"), "s.similarity")
    sims = sims.where(F.col("synonym") != F.col("query_word"))
    w = Window.partitionBy("query_word").orderBy(F.col("similarity").desc(), F.col("synonym"))
    return sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("query_word", F.col("rank").cast("int"), "synonym", "similarity")


def default_query_words(docs: DataFrame, min_count: int = MIN_COUNT, n: int = 3) -> list[str]:
    """The ``n`` most frequent non-empty vocabulary tokens (ties by token)."""
    vocab = vocabulary(docs, min_count).where(F.col("token") != F.lit(""))
    return [r["token"] for r in vocab.orderBy(F.col("occurrences").desc(), "token").limit(n).collect()]


def title_synonyms(spark: SparkSession, root: str, words: list[str] | None = None,
                   min_count: int = MIN_COUNT, output: str | None = None) -> DataFrame:
    """Ten nearest words to each of three query words in learned title-word space.

    Without explicit ``words`` the three most frequent non-empty vocabulary tokens are
    queried."""
    docs = tokenized_titles(read_products(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_word_vectors(docs, min_count)
    schema = "query_word string, rank int, synonym string, similarity double"
    if model is None:
        result = spark.createDataFrame([], schema)
    else:
        queries = words or default_query_words(docs, min_count)
        result = nearest_words(word_vectors(model), queries)
    if output:
        result = write_table(result, f"{output}/title_synonyms")
        save_summary(synonym_summary(docs, result, model, words or (
            default_query_words(docs, min_count) if model is not None else [])),
            f"{output}/summaries/title_synonyms")
    docs.unpersist()
    return result


def synonym_summary(docs: DataFrame, synonyms: DataFrame, model, queries: list[str]) -> DataFrame:
    """``count_total``, ``size_vocabulary`` and ``word_<i>_synonyms`` as ranked
    (word, similarity) pairs, one field per query word."""
    spark = docs.sparkSession
    n_docs = docs.count()
    size = 0 if model is None else model.getVectors().count()
    pairs = {r["query_word"]: [(x["synonym"], x["similarity"]) for x in sorted(r["s"], key=lambda x: x["rank"])]
             for r in synonyms.groupBy("query_word").agg(
                 F.collect_list(F.struct("rank", "synonym", "similarity")).alias("s")).collect()}
    fields = [n_docs, size] + [pairs.get(q, []) for q in queries[:3]]
    pair_type = "array<struct<word: string, similarity: double>>"
    schema = "count_total bigint, size_vocabulary bigint, " + ", ".join(
        f"word_{i}_synonyms {pair_type}" for i in range(len(queries[:3])))
    return spark.createDataFrame([tuple(fields)], schema)


def with_title_vectors(products: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every product row with ``titleVector``: the mean of its title's in-vocabulary token vectors
    (each occurrence counted), zeros when no token is in the vocabulary, NULL without a title."""
    model = fit_word_vectors(tokenized_titles(products), min_count)
    zeros = F.when(F.col("title").isNotNull(), F.array_repeat(F.lit(0.0), VECTOR_SIZE))
    if model is None:
        return products.withColumn("titleVector", zeros)
    vectors = model.getVectors().select(F.col("word").alias("token"), F.col("vector"))
    # Titles with the same tokens share one vector, whatever their letter case was.
    keyed = products.withColumn("_title", F.sha2(F.to_json(tokenize(F.col("title"))), 256))
    distinct = keyed.where(F.col("title").isNotNull()).groupBy("_title").agg(F.first(tokenize(F.col("title"))).alias("tokens"))
    means = distinct.select("_title", F.explode("tokens").alias("token")).join(vectors, "token").groupBy("_title").agg(
        vector_to_array(Summarizer.mean(F.col("vector"))).alias("mean"))
    return keyed.join(means, "_title", "left").select(*products.columns, F.coalesce("mean", zeros).alias("titleVector"))


def title_vectors(spark: SparkSession, root: str, min_count: int = MIN_COUNT,
                  output: str | None = None) -> DataFrame:
    """The title vector of each titled product record.  With ``output``, the whole product table is
    written with the vectors."""
    result = with_title_vectors(read_products(spark, root), min_count)
    if output:
        result = write_table(result, f"{output}/title_vectors")
    return result.where(F.col("title").isNotNull()).select("asin", F.col("titleVector").alias("title_vector"))


# ---------------------------------------------------------------------------------
# category one-hot and PCA
# ---------------------------------------------------------------------------------

PCA_COMPONENTS = 15


def _category_rows(spark: SparkSession, root: str) -> DataFrame:
    return flatten(read_products(spark, root)).where(F.col("category").isNotNull())


def category_index_table(rows: DataFrame) -> DataFrame:
    """``(category, category_index, n_rows)`` by descending frequency, ties by value."""
    return frequency_index(rows, "category", "category_index")


def one_hot_rows(rows: DataFrame, index: DataFrame) -> tuple[DataFrame, int]:
    """Rows with their category's one-hot vector, and the number of categories.  The index is no
    longer than such a vector, so every task can hold it."""
    n_levels = index.count()
    indexed = rows.join(F.broadcast(index.select("category", "category_index")), on="category", how="inner")
    enc = OneHotEncoder(inputCols=["category_index"], outputCols=["categoryOneHot"], dropLast=False)
    return enc.fit(indexed).transform(indexed), n_levels


def with_categories(products: DataFrame, index: DataFrame, components: list[list[float]] | None = None) -> DataFrame:
    """Every product row with ``category``, ``categoryIndex`` and ``categoryOneHot``, and with
    ``categoryPCA`` where each category's projection is given; NULL without a category."""
    slots = F.sequence(F.lit(0), F.lit(max(0, index.count() - 1)))
    known = index.select("category", F.col("category_index").alias("categoryIndex"), F.transform(
        slots, lambda i: (i == F.col("category_index")).cast("double")).alias("categoryOneHot"))
    if components is not None:
        projected = index.sparkSession.createDataFrame(list(enumerate(components)), "categoryIndex int, categoryPCA array<double>")
        known = known.join(projected, "categoryIndex").select(*known.columns, "categoryPCA")
    named = products.withColumn("category", top_category(F.col("categories")))
    return named.join(F.broadcast(known), "category", "left").select(*products.columns, *known.columns)


def category_one_hot_mean(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each category's index, row count and share (its element of the mean one-hot vector)."""
    rows = _category_rows(spark, root)
    index = category_index_table(rows)
    total = rows.count()
    result = index.select("category", "category_index", "n_rows",
                          (F.col("n_rows") / F.lit(float(total))).alias("mean"))
    if output:
        write_table(with_categories(read_products(spark, root), index), f"{output}/category_one_hot")
        result = write_table(result, f"{output}/category_one_hot_mean")
        # One slot per category: the vector is as long as the category vocabulary.
        ordered = F.array_sort(F.collect_list(F.struct("category_index", "mean")))
        save_summary(result.agg(F.lit(total).cast("bigint").alias("count_total"),
                                F.transform(ordered, lambda x: x["mean"]).alias("meanVector_categoryOneHot")),
                     f"{output}/summaries/category_one_hot_mean")
    return result


def category_pca(spark: SparkSession, root: str, k: int = PCA_COMPONENTS,
                 output: str | None = None) -> DataFrame:
    """Leading principal components of the one-hot category vectors: variance share and
    absolute mean (uncentred) projection of each."""
    rows = _category_rows(spark, root)
    index = category_index_table(rows)
    encoded, n_levels = one_hot_rows(rows, index)
    kk = min(k, n_levels)
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    model = PCA(k=kk, inputCol="categoryOneHot", outputCol="categoryPCA").fit(encoded)
    projected = model.transform(encoded)
    mean = projected.agg(Summarizer.mean(F.col("categoryPCA")).alias("m")).first()["m"]
    variance = model.explainedVariance.toArray()
    out = [(i, float(variance[i]), abs(float(mean[i]))) for i in range(kk)]
    if output:
        write_table(with_categories(read_products(spark, root), index, model.pc.toArray().tolist()),
                    f"{output}/category_pca_rows")
        save_summary(spark.createDataFrame(
            [(encoded.count(), [float(x) for x in mean])],
            "count_total bigint, meanVector_categoryPCA array<double>"), f"{output}/summaries/category_pca")
    encoded.unpersist()
    return spark.createDataFrame(out, "component int, explained_variance double, mean_projection_abs double")


def product_vector_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole product table with its vectors, as input for models: title vector, category index,
    one-hot category, and the latter's projection on the leading principal components."""
    products = read_products(spark, root)
    rows = _category_rows(spark, root).select("category")
    index = category_index_table(rows)
    encoded, n_levels = one_hot_rows(rows, index)
    components = [] if not n_levels else PCA(
        k=min(PCA_COMPONENTS, n_levels), inputCol="categoryOneHot", outputCol="categoryPCA").fit(encoded).pc.toArray().tolist()
    result = with_categories(with_title_vectors(products), index, components)
    if output:
        result = write_table(result, f"{output}/product_vector_table")
    return result
