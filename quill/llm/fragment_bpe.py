"""BPE encoding by forced boundaries.

Merging only ever makes tokens of the vocabulary.  So two neighbouring bytes that stand side by
side in no token can never be joined, and a text may be cut between them before any merging.
The fragments are short and repeat, are encoded independently of each other, and their ids are
put together again.

A character followed by white space is such a place in every vocabulary whose pre-tokens begin
with their white space.  These cuts need no look at the vocabulary and come first: what lies
between them is split by the vocabulary's own pre-tokenizer, and then at the remaining pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from quill.llm.byte_bpe import SPLIT
from quill.llm.merges import merge
from quill.llm.text import read_table, small_batches, tokenizer_file, whole_text
from quill.llm.token_count import LETTERS

#: Unicode's White_Space characters, as the inside of a pattern's brackets.
SPACE = "\t-\r \x85\xa0  -     　"
#: White space and what follows it, up to the next white space.
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall

#: Chunks and fragments a worker remembers, and the longest ones.  Others are encoded anew each time.
REMEMBERED = 800_000
LONGEST = 64

#: Stands for the rank of a pair that no merge joins.
NEVER = 1 << 40

_known: dict[tuple, tuple[dict[str, bytes], dict[str, bytes]]] = {}


class UnknownVocabulary(ValueError):
    """The vocabulary file asks for steps that this encoder does not have."""


class FragmentBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or model["ignore_merges"]:
            raise UnknownVocabulary(path)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ids = model["vocab"]
        self.ranks = {self._pair(self.ids[a], self.ids[b]): i for i, (a, b) in enumerate(pairs)}
        self.made = [self.ids[a + b] for a, b in pairs]
        self.key = (path, len(pairs))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.joined = {a + b for token in self.ids if token not in self.special for a, b in pairwise(token)}
        values = {letter: byte for byte, letter in enumerate(LETTERS)}
        self.tokens = np.full(max([*self.ids.values(), *self.special.values()]) + 1, b"", dtype=object)
        for token, i in self.ids.items():
            if token not in self.special:
                self.tokens[i] = bytes(map(values.__getitem__, token))
        for token, i in self.special.items():
            self.tokens[i] = token.encode()

    @staticmethod
    def _pair(left: int, right: int) -> int:
        return left << 32 | right

    def fragments(self, word: str) -> Iterator[str]:
        """The word, as letters that stand for bytes, cut between all pairs that no token has."""
        start = 0
        for end in range(1, len(word)):
            if word[end - 1:end + 1] not in self.joined:
                yield word[start:end]
                start = end
        yield word[start:]

    def merged(self, fragment: str) -> bytes:
        """Packed ids of a fragment: the pair of lowest rank is joined first, the leftmost of equal ones."""
        if len(fragment) > LONGEST:
            rank = lambda a, b: self.ranks.get(self._pair(self.ids[a], self.ids[b]))
            return np.array([self.ids[part] for part in merge(fragment, rank)], dtype="<i4").tobytes()
        ids, get = [self.ids[letter] for letter in fragment], self.ranks.get
        ranks = [get(a << 32 | b, NEVER) for a, b in pairwise(ids)]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] << 32 | ids[i], NEVER)
            if i < len(ranks):
                ranks[i] = get(ids[i] << 32 | ids[i + 1], NEVER)
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encoder(self):
        """A function from text to packed ids; what it remembers stays with the worker."""
        rare = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        letters = dict(enumerate(LETTERS[:128]))
        special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        known_fragments, known_chunks = _known.setdefault(self.key, ({}, {}))

        def remembered(known: dict[str, bytes], key: str, made) -> bytes:
            found = known.get(key)
            if found is None:
                found = made(key)
                if len(key) <= LONGEST:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[key] = found
            return found

        def words(chunk: str) -> list[str]:
            """Pre-tokens as letters for bytes.  Matchers agree on ASCII; which rarer characters are
            letters depends on their version of Unicode, so there the vocabulary's own one decides."""
            if chunk.isascii():
                return [word.translate(letters) for word in SPLIT.findall(chunk)]
            return [word for word, _ in rare(chunk)]

        def chunk_ids(chunk: str) -> bytes:
            return b"".join([remembered(known_fragments, fragment, self.merged)
                             for word in words(chunk) for fragment in self.fragments(word)])

        def plain(text: str) -> bytes:
            return b"".join([known_chunks.get(c) or remembered(known_chunks, c, chunk_ids) for c in CHUNKS(text)])

        def encode(text: str) -> bytes:
            if not special.search(text):
                return plain(text)
            found, end = [], 0
            for match in special.finditer(text):
                found += [plain(text[end:match.start()]), np.int32(self.special[match[0]]).tobytes()]
                end = match.end()
            return b"".join([*found, plain(text[end:])])

        return encode

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.tokens[ids]).decode("utf-8", "replace")


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode(spark: SparkSession, text: Column, path: str) -> Column:
    """Token ids of each text as an array, without begin, end or padding tokens.  A special
    token's string inside a text gives its id.  NULL and empty texts give an empty array."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(FragmentBpe(path))  # as large as the vocabulary

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = shared.value.encoder()
        for texts in batches:
            yield _lists([one(t) for t in texts.to_pylist()])

    return ids(whole_text(text))


def decode(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text that each array of token ids stands for, special tokens included; NULL stays NULL."""
    shared = spark.sparkContext.broadcast(FragmentBpe(path))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array([None if r is None else shared.value.decode(np.array(r, dtype=np.int64))
                            for r in rows.to_pylist()], pa.string())

    return text(ids)


def round_trip(spark: SparkSession, text: Column, path: str) -> Column:
    """Struct of the ``ids`` of each text and the text ``decoded`` from them, in one pass."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(FragmentBpe(path))

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared.value
        one = bpe.encoder()
        for texts in batches:
            packed = [one(t) for t in texts.to_pylist()]
            back = [bpe.decode(np.frombuffer(p, "<i4")) for p in packed]
            yield pa.StructArray.from_arrays([_lists(packed), pa.array(back, pa.string())], ["ids", "decoded"])

    return both(whole_text(text))


def document_round_trips(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the text that came
    back, to compare whole corpora between tokenizer versions."""
    docs = read_table(spark, root, "documents")
    path = tokenizer_file("byte_bpe_50k.json", folder)
    found = docs.select("doc_id", round_trip(spark, F.col("text"), path).alias("found"))
    listed = F.array_join(F.col("found.ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))
