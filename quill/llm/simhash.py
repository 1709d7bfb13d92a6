"""Near-duplicate detection by SimHash with covering locality-sensitive hashing.

A fingerprint has 64 bits; near copies differ in few of them.  To find all pairs within a
radius r, every bit position gets a vector of r + 1 bits, and each of the 2^(r+1) - 1
non-zero vectors v makes a mask of the positions whose vector has an odd product with v.
The vectors of r positions cannot span the whole space, so some mask leaves out any r
positions: every pair within the radius agrees under at least one mask.  Nothing is missed,
and each mask still compares about half of the bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.components import connected_components
from quill.llm.text import read_table, small_batches, whole_text
from quill.session import checkpoint_dir

BITS = 64
SEED = 42
BLOCK = 8192


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one leaves out any ``radius`` bit positions."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of the text's word shingles, as a signed 64-bit integer.

    Only A to Z become lower case and only ASCII white space parts words, as ``bytes`` does it.
    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], SEED) for start, end in
                       zip(starts, ends[shingle - 1:] or ends[-1:], strict=False)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of each text as a long; NULL is read as an empty text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle)).astype("int64")

    return hashed(whole_text(text))


def links_within(nodes: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected by steps of at most ``radius`` bits.

    Each reached fingerprint is compared with those not reached yet, and only the link by
    which a node was reached is given: never more links than nodes.
    """
    prints = prints.view(np.uint64)  # NumPy counts the bits of a signed number's absolute value
    while len(nodes):
        reached, nodes, prints = [(nodes[0], prints[0])], nodes[1:], prints[1:]
        while reached and len(nodes):
            node, own = reached.pop()
            near = np.bitwise_count(prints ^ own) <= radius
            if near.any():
                yield from ((int(node), int(other)) for other in nodes[near])
                reached += zip(nodes[near], prints[near], strict=True)
                nodes, prints = nodes[~near], prints[~near]


def near_duplicates(docs: DataFrame, text: str, key: str, shingle: int, radius: int,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of every row: rows whose fingerprints are
    connected by steps of at most ``radius`` bits share the smallest key among them.

    Exact copies have one fingerprint and are compared once, so a group of copies of any size
    costs no more than one text.  Texts without words link like any others.  Rows that
    repeat a key are kept.  The key must be an integer.  Columns in ``keep`` stay in the result.
    """
    small_batches(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(key).cast("long").alias("key"),
                         fingerprint(F.col(text), shingle).alias("print"), *keep).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("key").alias("node")).checkpoint()

    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    buckets = (nodes.select("node", "print", F.posexplode(masks).alias("table", "mask"))
               .groupBy("table", F.col("print").bitwiseAND(F.col("mask")).alias("bucket"))
               .agg(F.collect_list(F.struct("node", "print")).alias("found"))
               .where(F.size("found") > 1))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in zip(batch["nodes"], batch["prints"], strict=True):
                links = list(links_within(*found, radius))
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    links = (buckets.select(F.col("found.node").alias("nodes"), F.col("found.print").alias("prints"))
             .mapInPandas(link, "a long, b long"))
    groups = (nodes.join(connected_components(links), "node", "left")
              .select("print", F.coalesce("component", "node").alias("component")).checkpoint())
    return (prints.join(groups, "print")
            .select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "component", *keep))


def document_near_duplicates(spark: SparkSession, root: str, shingle: int = 3,
                             radius: int = 3) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(read_table(spark, root, "documents"), "text", "doc_id", shingle, radius)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
