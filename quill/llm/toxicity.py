"""Toxicity of texts by a weighted lexicon.

Texts are folded first, so that look-alike letters of other scripts, accents and digits in
place of letters do not hide a term.  One Aho-Corasick pass finds all terms.  A longer
exception phrase cancels the term at its start.  The weights of the hits and the text's length
give the score, so a long text needs more than one stray hit.

Terms, exceptions and weights are learned from labelled documents: a term is a word or a
word's beginning that is much more frequent in toxic texts than in clean ones.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.fitting import chance, fit_logistic, labelled_sample
from quill.llm.text import read_table, remainder, small_batches, whole_text

#: Labelled documents of each class that the lexicon is learned from.
SAMPLE = 2500
#: Letters of a word's beginning, and toxic documents a term must occur in.
STEM = range(4, 13)
LEAST_DOCS = 4
#: Log odds from which a term counts as toxic, and below which a longer phrase is an exception.
TOXIC, HARMLESS = 1.8, 1.0

# Letters of Cyrillic and Greek that look like Latin ones, and the digits and signs that
# stand for letters.
LOOKALIKES = dict(zip("авеікмнорсстухуѕјԁһѵαβεηικνορτυχω", "abeikmhopcctyxysjdhvabenikvoptuxw",
                      strict=True))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s"}


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if "a" <= plain <= "z":
            table[code] = plain
    table |= {ord(c): plain for c, plain in (LOOKALIKES | SUBSTITUTES).items()}
    return table | dict.fromkeys([0xAD, *range(0x200B, 0x2010), *range(0x300, 0x370)])


FOLDING = _folding()
_between = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower-case words in plain letters, with one space before, between and after them."""
    return _between.sub(" ", f" {text.lower().translate(FOLDING)} ")


@dataclass
class Lexicon:
    """Weights of terms (`` idiot``: the start of a word), exception phrases, and the factors
    of weight sum, weight per length, log length and one in the score's log odds."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    factors: list[float] = field(default_factory=lambda: [1.0, 1.0, 0.0, -3.0])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase, weight in [*self.terms.items(), *((e, 0.0) for e in self.exceptions)]:
            found.add_word(phrase, (len(phrase), weight))
        found.make_automaton()
        return found

    def evidence(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, ...]:
        """What the score is made of: the longest phrase from each start counts."""
        folded, longest = fold(text), {}
        if len(automaton):
            for end, (length, weight) in automaton.iter(folded):
                longest[end - length] = weight  # longer phrases from the same start end later
        total, words = sum(longest.values()), folded.count(" ")
        return np.log1p(total), np.log1p(100 * total / (words + 20)), np.log1p(words), 1.0


def choose_terms(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> Lexicon:
    """Terms and exceptions from the numbers of toxic and clean documents with each phrase."""

    def odds(a: int, b: int) -> float:
        return float(np.log((a + 0.5) * (clean + 1) / ((b + 0.5) * (toxic + 1))))

    weight = {p: odds(*n) for p, n in counts.items() if not p.endswith(" ")}
    same = {p[:-1] for p in weight if counts.get(p[:-1]) == counts[p]}  # the longer one says more
    terms: dict[str, float] = {}
    for phrase in sorted(weight, key=len):
        if counts[phrase][0] < LEAST_DOCS or weight[phrase] < TOXIC or phrase in same:
            continue
        shorter = [terms[phrase[:k]] for k in range(len(phrase)) if phrase[:k] in terms]
        if not shorter or weight[phrase] > max(shorter) + 1:
            terms[phrase] = weight[phrase]
    exceptions = [p for p, (a, b) in counts.items()
                  if p.endswith(" ") and b >= LEAST_DOCS and odds(a, b) < HARMLESS
                  and any(p[:k] in terms for k in range(len(p)))]
    return Lexicon(terms, sorted(exceptions))


def learn_lexicon(docs: DataFrame, text: str, label: str, key: str,
                  sample: int = SAMPLE) -> Lexicon:
    """A lexicon from about ``sample`` toxic (label 1) and as many clean (label 0) documents.
    Rows without a label teach nothing; without any toxic row, the lexicon is empty."""
    small_batches(docs.sparkSession)
    rows = labelled_sample(docs, key, label, sample).select(F.col(label).cast("int").alias("y"),
                                                            whole_text(text).alias("text"))

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for y, content in zip(batch["y"], batch["text"], strict=True):
                words = {w for w in fold(content).split() if w[0].isalpha()}
                counts[int(y == 1)].update({f" {w[:k]}" for w in words for k in STEM if k <= len(w)}
                                           | {f" {w} " for w in words if len(w) >= STEM[0]})
        for y, counter in enumerate(counts):
            for some in batched(counter.items(), 20_000):
                found, n = zip(*some, strict=True)
                n = np.array(n)
                yield pd.DataFrame({"phrase": np.array(found, dtype=object),
                                    "toxic": y * n, "clean": (1 - y) * n})

    # Only phrases of several documents reach the driver, of a sample of bounded size.
    found = (rows.mapInPandas(phrases, "phrase string, toxic long, clean long").groupBy("phrase")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= LEAST_DOCS) | (F.col("phrase").endswith(" ")
                                                      & (F.col("clean") >= LEAST_DOCS))))
    classes = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    if not classes.get(1):
        return Lexicon()
    lexicon = choose_terms({r[0]: (r[1], r[2]) for r in found.collect()},
                           classes[1], classes.get(0, 0))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame([(*lexicon.evidence(t, automaton), y) for y, t in
                                zip(batch["y"], batch["text"], strict=True)],
                               columns=["a", "b", "c", "d", "y"])

    seen = np.array(rows.mapInPandas(weigh, "a double, b double, c double, d double, y int")
                    .orderBy("a", "b", "c", "y").collect())
    lexicon.factors = fit_logistic(seen[:, :4], seen[:, 4]).tolist()
    return lexicon


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Chance, 0 to 1, that each text is toxic.  Empty and NULL texts get the score of a text
    without hits."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, factors = lexicon.automaton(), np.array(lexicon.factors)
        for texts in batches:
            seen = np.array([lexicon.evidence(t, automaton) for t in texts]).reshape(-1, 4)
            yield pd.Series(chance(seen, factors))

    return score(whole_text(text))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest is
    marked as held out, to measure accuracy on."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")  # other columns may have a label's name
    held_out = remainder("doc_id", 3) == 1
    taught = labelled_sample(labels.where(~held_out), "doc_id", "toxic", SAMPLE)
    texts = docs.join(F.broadcast(taught.select("doc_id", "toxic")), "doc_id")  # of bounded size
    score = toxicity(F.col("text"), learn_lexicon(texts, "text", "toxic", "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
