"""Byte-level BPE: texts to token ids and back.

Two tiers resolve a pre-token.  If it is in the vocabulary as a whole, a minimal perfect hash
finds its id: one slot for each entry and no empty ones.  Otherwise its bytes are merged by
rank with a heap over a linked list.  Ids are stored as little-endian unsigned 32-bit
integers in a binary column, a quarter of an array column's size in memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.text import read_table, small_batches, tokenizer_file, whole_text

#: Contractions, words, numbers, other signs and white space; \s is Unicode's White_Space.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
              r"| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: A character that every matcher takes for a letter, a number, and neither.
LETTER, NUMBER, SIGN = "\u00e9", "\u00b2", "\u00a7"

#: Distinct pre-tokens a worker remembers, and characters it splits before looking them up.
REMEMBERED = 200_000
BLOCK_CHARS = 1_000_000

_ids: dict[tuple, dict[str, bytes]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in file if line.strip())}


class PerfectHash:
    """Minimal perfect hash from strings to their values.

    Keys fall into buckets by one part of a 64-bit hash.  The largest buckets choose first: a
    bucket takes the first displacement that puts all its keys into free slots.  Buckets of
    one key then take what is left.
    """

    def __init__(self, values: dict[str, int]):
        keys = np.array(list(values), dtype=object)
        n = self.n = max(1, len(keys))
        hashes = self._hash(keys)
        self.shift = np.zeros(n, dtype=np.int64)
        self.keys, self.values = np.full(n, None, dtype=object), np.full(n, -1, dtype=np.int64)
        bucket = (hashes % np.uint64(len(self.shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []
        groups.sort(key=len, reverse=True)
        free = np.ones(n, dtype=bool)
        single = [int(g[0]) for g in groups if len(g) == 1]
        numbers = np.fromiter(values.values(), dtype=np.int64, count=len(keys))

        def settle(members, slots):
            free[slots] = False
            self.keys[slots], self.values[slots] = keys[members], numbers[members]

        for members in groups[:len(groups) - len(single)]:
            shift = 1
            while True:
                slots = self._slot(hashes[members], shift)
                if free[slots].all() and len(set(slots.tolist())) == len(slots):
                    break
                shift += 1
            self.shift[bucket[members[0]]] = shift
            settle(members, slots)
        left = np.flatnonzero(free)[:len(single)]
        if single:
            self.shift[bucket[single]] = -left - 1
            settle(np.array(single), left)

    @staticmethod
    def _hash(keys: np.ndarray) -> np.ndarray:
        return pd.util.hash_array(keys, categorize=False) if len(keys) else np.zeros(0, np.uint64)

    def _slot(self, hashes: np.ndarray, shift) -> np.ndarray:
        mixed = (hashes >> np.uint64(20)) ^ (np.asarray(shift).astype(np.uint64)
                                             * np.uint64(0x9E3779B97F4A7C15))
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: list[str]) -> np.ndarray:
        """The value of each key, -1 for keys that are not in the table."""
        found = np.array(keys, dtype=object)
        hashes = self._hash(found)
        shift = self.shift[(hashes % np.uint64(len(self.shift))).astype(np.int64)]
        slots = np.where(shift < 0, -shift - 1, self._slot(hashes, np.maximum(shift, 0)))
        return np.where(self.keys[slots] == found, self.values[slots], -1)


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False  # part of a character: never a whole pre-token
    return True


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash({t.decode(): r for t, r in ranks.items() if _is_text(t)})
        self.tokens = np.full(max(ranks.values(), default=-1) + 1, None, dtype=object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.key = (len(ranks), hash(frozenset(list(ranks.items())[-100:])))

    def merged(self, word: str) -> list[int]:
        """Ids of a pre-token whose bytes are joined by rank, the leftmost of equal ranks first.

        A part is known by its first byte.  The heap holds rank and place as one number, and a
        pair that has changed since it was put there no longer has that rank.
        """
        raw, get = word.encode(), self.ranks.get
        n = len(raw)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        pairs = [get(raw[i:i + 2]) for i in range(n - 1)] + [None]
        heap = [rank * n + i for i, rank in enumerate(pairs) if rank is not None]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            if pairs[i] != rank:
                continue
            j = after[i]
            after[i] = end = after[j]
            before[end] = i
            pairs[i] = pairs[j] = None
            if end < n and (new := get(raw[i:after[end]])) is not None:
                pairs[i] = new
                heappush(heap, new * n + i)
            if (h := before[i]) >= 0:
                pairs[h] = new = get(raw[h:end])
                if new is not None:
                    heappush(heap, new * n + h)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[raw[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        known = _ids.setdefault(self.key, {})
        if len(known) > REMEMBERED:
            known.clear()
        words = [split(text) for text in texts]
        new = list(filterfalse(known.__contains__, set(chain.from_iterable(words))))
        if new:
            for word, i in zip(new, self.whole.find(new).tolist(), strict=True):
                ids = [i] if i >= 0 else self.merged(word)
                known[word] = b"".join(n.to_bytes(4, "little") for n in ids)
        return [b"".join(map(known.__getitem__, w)) for w in words]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, dtype="<u4")])


SPLIT = regex.compile(PRE_TOKENS)


@cache
def stand_ins() -> dict[str, str]:
    """Characters that tiktoken's matcher puts in another class than ours, each with a character
    of its class there.  Matchers follow different versions of Unicode."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    removed, added = {}, {}
    for kind, member in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={})
        theirs, ours = set(bytes(library.encode_ordinary(every)).decode()), set(regex.findall(kind, every))
        removed |= dict.fromkeys(ours - theirs, SIGN)
        added |= dict.fromkeys(theirs - ours, member)
    return removed | added


def split(text: str) -> list[str]:
    """The pre-tokens of a text.  Rare characters are replaced to find the borders only."""
    if text.isascii() or stand_ins().keys().isdisjoint(text):
        return SPLIT.findall(text)
    plain = text.translate(str.maketrans(stand_ins()))
    return [text[m.start():m.end()] for m in SPLIT.finditer(plain)]


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of bounded length; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text as packed 32-bit integers.  No string counts as a special
    token; empty and NULL texts give empty ids."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(ByteBpe(ranks))  # as large as the vocabulary

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for block in _blocks(texts.tolist()):  # handed on block by block, to hold little
                yield pd.Series(shared.value.encode(block), dtype=object)

    return ids(whole_text(text))


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed ids stand for."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(ByteBpe(ranks))

    @F.pandas_udf("binary")
    def text(packed: pd.Series) -> pd.Series:
        return packed.map(shared.value.decode)

    return text(ids)


def round_trip(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct of the packed ``ids`` of each text and the bytes ``decoded`` from them.  One pass
    does both, with half the workers and memory of ``encode`` and ``decode`` in a row."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(ByteBpe(ranks))

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for block in _blocks(texts.tolist()):
                ids = shared.value.encode(block)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series(map(shared.value.decode, ids), dtype=object)})

    return both(whole_text(text))


def count_ids(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def document_token_ids(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the bytes
    that came back, to compare whole corpora between tokenizer versions."""
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", folder))
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", round_trip(spark, F.col("text"), ranks).alias("found"))
    return found.select("doc_id", count_ids(F.col("found.ids")).alias("n_tokens"),
                        F.sha2("found.ids", 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))
