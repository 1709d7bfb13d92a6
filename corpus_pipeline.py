"""From raw documents to token ids: the stages that a training corpus passes, in order.

Each stage is a function of a session, the documents that the stage before kept, and the folder
of the input tables.  All but the last return the columns of ``documents``.  ``run`` writes every
stage's result to the shared scratch folder before the next one reads it, so a lost executor
or a restart never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import byte_bpe, decontaminate, language, pii, simhash
from quill.llm.text import put, read_table, tokenizer_file, whole_text
from quill.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop texts that are in none: NULL and empty ones
    and those without a letter.  The profiles are learned from the languages noted so far."""
    profiles = language.learn_profiles(docs, "text", "lang", "doc_id")
    found = language.detect(F.col("text"), profiles)["language"]
    return put(docs, lang=found).select(*docs.columns).where(F.col("lang") != language.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.  Texts that
    share an id are judged one by one, and rows that repeat both id and text count as copies.
    Rows without an id stay."""
    hashed = put(docs, **{"text hash": F.xxhash64("text")})
    groups = simhash.near_duplicates(hashed.where("doc_id is not null"), "text", "doc_id", shingle=3, radius=3, keep=["text hash"])
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text hash")).alias("first")).select("first.*")
    kept = hashed.join(first, ["doc_id", "text hash"], "left_semi").dropDuplicates(["doc_id", "text hash"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return docs.where(F.size(decontaminate.overlaps(spark, F.col("text"), benchmark, "item_id", "text")) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by their kind, such as ``<email>``; ``n_chars`` follows the text."""
    tagger = pii.learn_tagger(docs, "text", "doc_id")
    text = pii.masked(F.col("text"), F.col("found spans"))
    found = put(docs, **{"found spans": pii.personal_data(F.col("text"), tagger)})
    clean = put(found, text=text)
    return put(clean, n_chars=F.char_length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as 32-bit integers, their number, and whether they
    decode to the very text."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = docs.select("doc_id", "lang", "source", F.sha2(whole_text("text"), 256).alias("digest"),
                        byte_bpe.round_trip(spark, F.col("text"), ranks).alias("found"))
    return found.select("doc_id", "lang", "source", byte_bpe.count_ids(F.col("found.ids")).alias("n_tokens"),
                        F.col("found.ids").alias("token_ids"),
                        (F.sha2("found.decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
