"""Models over review texts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.reviews import rating
from quill.operators import metrics, split
from quill.operators.latest import latest_state
from quill.session import checkpoint_dir
from quill.sources.tables import read_reviews

#: Slots of the word vectors.  Words are hashed to slots, so no vocabulary has to be collected.
WORD_SLOTS = 1 << 18
COLUMNS = "n_train bigint, n_test bigint, n_positive bigint, test_auc double"


def words(text: Column) -> Column:
    """Runs of letters, marks and digits in any script, alike for all cases of a text.  Upper case
    comes first, because some letters have two lower-case forms (as the Greek sigma); the German
    sharp s has two letters in upper case."""
    folded = F.replace(F.lower(F.upper(text)), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(folded, F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def opinions(reviews: DataFrame) -> DataFrame:
    """``(key, label, words)`` of the current reviews with a text and a clear opinion: label 1 for
    four and five stars, 0 for one and two."""
    stars = rating(F.col("overall"))
    rows = latest_state(reviews).where(stars.isin(1.0, 2.0, 4.0, 5.0) & F.col("reviewText").rlike(r"[^\p{IsWhite_Space}]"))
    return rows.select(F.to_json(F.array("reviewerID", "asin")).alias("key"), (stars > 3).cast("double").alias("label"),
                       words(F.col("reviewText")).alias("words"))


def sentiment(rows: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Logistic regression on which words a text has, judged by how it ranks unseen texts."""
    spark = rows.sparkSession
    checkpoint_dir(spark)
    vectors = HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features").transform(rows)
    parted = split.exact_split(vectors.select("key", "label", "features").checkpoint(), "key", test_share, seed)
    train, test = (parted.where(F.col("split") == part) for part in ("train", "test"))
    n_train = train.count()
    if n_train:
        model = LogisticRegression(regParam=0.01, maxIter=50, standardization=False, aggregationDepth=3).fit(train)
        chance = F.get(vector_to_array(F.col("probability")), 1)
        scored = model.transform(test).select("label", chance.alias("p"))
    else:
        scored = test.select("label", F.lit(None).cast("double").alias("p"))
    auc = metrics.roc_auc(scored, "label", "p").first()["auc"]
    n_test, n_positive = test.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    return spark.createDataFrame([(n_train, n_test, n_positive, auc)], COLUMNS)


def review_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """How well the words of a review tell whether its rating is favourable, on a fifth of the
    reviews that the model has not seen."""
    return sentiment(opinions(read_reviews(spark, root)))
