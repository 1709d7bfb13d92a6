"""Benchmark passages in training texts, found by spaced seeds.

A spaced seed is a mask over neighbouring tokens: some positions count, the others may hold
anything.  Texts that share a passage with a word replaced here and there still agree on some
seed.  Seeds of the benchmark and of each document are hashed and joined; around each hit the
two texts are laid over each other and the longest well-matching stretch is measured.

The benchmark is small beside the corpus and is sent to the data in blocks of bounded size, so
a passage that a third of all documents share moves no rows at all.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.text import read_table, small_batches, whole_text

#: Token positions that count.  Wherever the replaced tokens of a stretch that counts (see below)
#: lie, one of the masks fits between them.
MASKS = ("111111", "110011011", "11010111", "110100001011")
#: A stretch counts from this many equal tokens, or the item's length if less, and from this
#: share of equal ones in it.
LEAST_EQUAL, LEAST_SHARE = 12, Fraction(4, 5)
#: Characters of benchmark text in one block.
BLOCK = 16 << 20

_words = re.compile(r"\w+").findall


def tokens(text: str) -> list[str]:
    return _words(text.lower())


def _seeds(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of the masked tokens from each position on."""
    n = len(ids) - int(offsets[-1])
    mixed = np.zeros(max(0, n), dtype=np.uint64)
    for offset in offsets if n > 0 else ():
        mixed = (mixed ^ ids[offset:offset + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def best_stretch(equal: np.ndarray, share: Fraction) -> tuple[int, int, int]:
    """Start, end and number of equal tokens of the stretch with the most equal tokens, of those
    with at least this share of equal ones."""
    gain = np.cumsum(np.where(equal, share.denominator - share.numerator, -share.numerator))
    gain, count = (np.concatenate([[0], sums]) for sums in (gain, np.cumsum(equal)))
    # The earliest start for each end: the share is kept where the gain is no lower at the end.
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    end = int((count - count[starts]).argmax())
    start = int(starts[end])
    start += int(equal[start:].argmax())
    return start, end, int(equal[start:end].sum())


class Benchmark:
    """Tokens and seeds of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item, tokens(text)) for item, text in items]
        self.number: dict[str, int] = {}
        for _, words in split:
            for word in words:
                self.number.setdefault(word, len(self.number) + 1)
        self.items = [(item, np.array([self.number[w] for w in words], dtype=np.uint64))
                      for item, words in split if words]
        short = [ids for _, ids in self.items if len(ids) < LEAST_EQUAL]
        self.offsets = [np.flatnonzero([c == "1" for c in mask]) for mask in MASKS]
        # Items that must be equal as a whole are found by all of their tokens.
        self.offsets += [np.arange(n) for n in sorted({len(ids) for ids in short})]
        self.seeds = []
        for kind, offsets in enumerate(self.offsets):
            places: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for index, (_, ids) in enumerate(self.items):
                if len(ids) >= LEAST_EQUAL if kind < len(MASKS) else len(ids) == len(offsets):
                    for at, seed in enumerate(_seeds(ids, offsets).tolist()):
                        places[seed].append((index, at))
            self.seeds.append((np.array(sorted(places), dtype=np.uint64), places))

    def overlaps(self, text: str) -> list[tuple[int, int, int, float]]:
        """Item, first token, matched tokens and share of equal ones, best for each item."""
        get = self.number.get
        ids = np.array([get(w, 0) for w in tokens(text)], dtype=np.uint64)
        if not ids.any():
            return []
        laid = set()
        for offsets, (known, places) in zip(self.offsets, self.seeds, strict=True):
            seeds = _seeds(ids, offsets)
            if len(known) and len(seeds):
                found = known[np.minimum(np.searchsorted(known, seeds), len(known) - 1)] == seeds
                for at in np.flatnonzero(found).tolist():
                    laid |= {(index, at - start) for index, start in places[int(seeds[at])]}
        best: dict[int, tuple[int, int, int, float]] = {}
        for index, shift in laid:
            item, own = self.items[index]
            low, high = max(0, -shift), min(len(own), len(ids) - shift)
            equal = own[low:high] == ids[low + shift:high + shift]
            start, end, n = best_stretch(equal, LEAST_SHARE)
            if n >= min(LEAST_EQUAL, len(own)):
                found = (item, low + shift + start, n, n / (end - start))
                best[index] = max(best.get(index, found), found, key=lambda f: (f[2], -f[1]))
        return [best[index] for index in sorted(best)]


def _overlap_column(shared: Broadcast) -> Callable[[Column], Column]:

    @F.pandas_udf("array<struct<item: long, start: int, equal: int, share: double>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ("item", "start", "equal", "share")
        return texts.map(lambda t: [dict(zip(names, o, strict=True))
                                    for o in shared.value.overlaps(t)])

    return found


def overlaps(spark: SparkSession, text: Column, benchmark: DataFrame, item: str, passage: str,
             block: int = BLOCK) -> Column:
    """Array of the benchmark items that each text overlaps, with the first shared token, the
    number of equal tokens and their share of the stretch.

    The number of blocks follows from the benchmark's size; each holds about ``block``
    characters and adds a pass over the text.  NULL and empty texts and items have no overlaps.
    """
    small_batches(spark)
    items = benchmark.select(F.col(item).alias("item"), whole_text(passage).alias("text"))
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block))
    found = []
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).collect()
        rows.sort(key=lambda r: (r["item"] is None, r))
        shared = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in rows]))
        found.append(_overlap_column(shared)(whole_text(text)))
    return F.concat(*found)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose passage it contains."""
    docs, benchmark = (read_table(spark, root, t) for t in ("documents", "benchmark"))
    found = overlaps(spark, F.col("text"), benchmark, "item_id", "text")
    return (docs.select("doc_id", F.explode(found).alias("leak"))
            .select("doc_id", F.col("leak.item").alias("item_id"), F.col("leak.start").alias("first_token"),
                    F.col("leak.equal").alias("equal_tokens"), F.col("leak.share").alias("equal_share")))
