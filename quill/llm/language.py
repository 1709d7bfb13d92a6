"""Language identification by rank-order profiles.

A language's profile is its most frequent letter sequences (one to three characters), most
frequent first.  A text gets the language whose profile is nearest by out-of-place distance:
how far each of the text's own top sequences lies from its place in the profile, or the full
length of the profile where it is missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.llm.fitting import labelled_sample
from quill.llm.text import read_table, remainder, small_batches, whole_text

#: Sequences in a profile, and labelled documents of each language that a profile is built on.
PROFILE = 400
SAMPLE = 600
UNKNOWN = "und"

_not_letters = re.compile(r"[\W\d_]+")


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's sequences of one to three characters, packed into integers, and their
    counts.  Runs of anything but letters are one space."""
    if not any(map(str.isalpha, text)):  # fractions and the like are word characters, but no letters
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _not_letters.sub(" ", f" {text} ".lower())
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    return np.unique(np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]]),
                     return_counts=True)


def top(found: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent sequences, ties by their code."""
    if len(found) > size:
        least = np.partition(counts, -size)[-size]
        found, counts = found[counts >= least], counts[counts >= least]
    return found[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(docs: DataFrame, text: str, language: str, key: str, size: int = PROFILE,
                   sample: int = SAMPLE) -> dict[str, list[int]]:
    """Profiles from about ``sample`` documents of each language.  Rows without a text or a
    language teach nothing; a profile has at most ``size`` sequences."""
    small_batches(docs.sparkSession)
    rows = labelled_sample(docs.where(F.col(text).isNotNull()), key, language, sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby(language)[text]:
                found, counts = sequences(" ".join(texts))
                yield pd.DataFrame({"language": name, "sequence": found, "n": counts})

    counts = (rows.select(language, text)
              .mapInPandas(count, "language string, sequence long, n long")
              .groupBy("language", "sequence").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "sequence")
    ranked = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("language", "place").collect():  # languages x profile length
        profiles.setdefault(row["language"], []).append(row["sequence"])
    return profiles


class Profiles:
    """All profiles as one table of places: a row for each sequence, a column for each language."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        self.known = np.unique(np.array([s for p in profiles.values() for s in p], dtype=np.int64))
        self.places = np.full((len(self.known) + 1, len(self.names)), -1, dtype=np.int64)
        for column, name in enumerate(self.names):
            rows = np.searchsorted(self.known, np.array(profiles[name], dtype=np.int64))
            self.places[rows, column] = np.arange(len(rows))

    def nearest(self, text: str) -> tuple[str, float]:
        own = top(*sequences(text), self.size)
        if not self.names or not (own > 32).any():
            return UNKNOWN, 0.0
        rows = np.searchsorted(self.known, own)
        rows[self.known[np.minimum(rows, len(self.known) - 1)] != own] = len(self.known)
        places = self.places[rows]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(own))[:, None]))
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (self.size * len(own)))


def detect(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of ``language`` and ``score``, the share of the largest possible distance that
    the text stays below.  Texts without a letter, NULL ones too, are ``und`` with score 0;
    of equally near languages the first by name wins."""
    table = Profiles(profiles)

    @F.pandas_udf("language string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([table.nearest(t) for t in texts], columns=["language", "score"])

    # Were it deterministic, a filter on the language would detect it a second time.
    return nearest.asNondeterministic()(whole_text(text))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the
    rest is marked as held out, to measure accuracy on."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = detect(F.col("text"), learn_profiles(docs.where(~held_out), "text", "lang", "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    "found.score"))
