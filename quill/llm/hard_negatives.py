"""Hard negatives: for an anchor and a partner with the same label, the rows with other labels that
score almost as high as the partner.

Scores are exact inner products of whole numbers, several at a time.  Entries are made positive by
adding a bias, and those of several rows are written into separate fields of one wide number (a
Kronecker packing).  One multiplication for each anchor entry then serves all of these rows; the
fields are wide enough for the largest possible sum, so none runs into the next.

The anchors are a stated share of the table, and each is compared with every row.  Rows are dealt
to blocks of bounded size, and all anchors pass through each block as a stream, so neither a task
nor the driver ever holds all rows or all anchors.  Only each block's best rows leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.llm.text import read_table
from quill.llm.whitening import on_grid

BLOCK_ROWS = 1 << 15
#: Anchors whose scores with a block are in memory at once.
ANCHORS_AT_ONCE = 128
#: Bits of the whole numbers that a double holds exactly, and that a sortable score may have.
DOUBLE_BITS, SCORE_BITS = 53, 62 - BLOCK_ROWS.bit_length()
#: Fields in one of Python's own integers, for entries too large for a double.
WIDE_FIELDS = 16


class PackedRows:
    """Vectors of whole numbers up to ``reach`` in size, packed for inner products."""

    def __init__(self, vectors: np.ndarray, reach: int):
        self.rows, length = vectors.shape
        self.reach = reach
        self.width = max(1, (length * (2 * reach) ** 2).bit_length())
        self.kind = float if self.width <= min(DOUBLE_BITS, SCORE_BITS) else object
        self.fields = DOUBLE_BITS // self.width if self.kind is float else WIDE_FIELDS
        whole = np.int64 if self.kind is float else object
        biased = np.zeros((-(-self.rows // self.fields) * self.fields, length), dtype=whole)
        biased[:self.rows] = vectors.astype(whole) + reach
        self.sums = biased[:self.rows].sum(axis=1)
        places = np.array([1 << self.width * i for i in range(self.fields)], dtype=whole)
        packed = (biased.reshape(-1, self.fields, length) * places[:, None]).sum(axis=1)
        self.packed = packed.astype(self.kind).T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of each anchor with each row."""
        whole = np.int64 if self.kind is float else object
        biased = anchors.astype(whole) + self.reach
        wide = (biased.astype(self.kind) @ self.packed).astype(whole)
        mask = (1 << self.width) - 1
        fields = np.stack([wide >> self.width * i & mask for i in range(self.fields)], axis=2)
        products = fields.reshape(len(anchors), -1)[:, :self.rows]
        # (a + r)(b + r) = ab + r(a + r) + r(b + r) - rr, summed over the entries
        constant = anchors.shape[1] * self.reach ** 2
        return products - self.reach * (biased.sum(axis=1)[:, None] + self.sums) + constant


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of the up to ``most`` highest allowed scores of each anchor, earlier rows
    first among equal ones."""
    rows = scores.shape[1]
    order = scores * rows + np.arange(rows)[::-1]  # no two alike
    order = np.where(allowed, order, order.min(initial=0) - 1)
    top = np.argpartition(order, -most, axis=1)[:, -most:] if rows > most else np.tile(np.arange(rows), (len(order), 1))
    anchor, place = np.nonzero(np.take_along_axis(allowed, top, axis=1))
    return anchor, top[anchor, place]


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Parts of a sorted batch that belong to one block and are all rows or all anchors."""
    block, anchor = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "anchor"))
    cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(anchor.astype(int)) != 0)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(block)]):
        if end > start:
            yield int(block[start]), bool(anchor[start]), batch.slice(start, end - start)


def compared(rows: DataFrame, anchors: DataFrame, blocks: int, length: int, compare: Callable, schema: str) -> DataFrame:
    """Every anchor with every row, block by block.  ``compare`` gets the keys, labels and vectors
    of a block, sorted by key, and returns a function from a batch of anchors to result batches."""
    columns = ["key", "label", "vector", *[c for c in anchors.columns if c not in rows.columns]]
    dealt = rows.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"),
                        F.lit(False).alias("anchor"), *rows.columns)
    sent = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                          F.lit(True).alias("anchor"), *columns)
    tiles = (dealt.unionByName(sent, allowMissingColumns=True).repartition(blocks, "block")
             .sortWithinPartitions("block", "anchor", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, ready = None, [], None
        for batch in batches:
            for block, anchor, part in _runs(batch):
                if block != now:
                    now, parts, ready = block, [], None
                if not anchor:
                    parts.append([part.column("key").to_numpy(), part.column("label").to_numpy(),
                                  _matrix(part.column("vector"), length)])
                elif parts:
                    ready = ready or compare(*map(np.concatenate, zip(*parts)))
                    for start in range(0, len(part), ANCHORS_AT_ONCE):
                        yield from ready(part.slice(start, ANCHORS_AT_ONCE))

    return tiles.mapInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, key: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the highest score, ties by key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives`` (rows of its label), the best ``negatives``
    (rows of other labels) that score no more than the positive and at least ``least_percent`` of it.

    ``rows`` has ``key`` and ``label`` (long) and ``vector`` (array of long), none of them NULL;
    vectors of another length than most are left out.  Ties go to the smaller key.  An anchor is never
    its own partner.  Of anchors that repeat a key, the one with the smallest label and vector counts.
    Anchors without a positive, and positives without such a negative, have no rows.
    """
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("reach"))
    found = [r for r in lengths.collect() if r["length"] > 0]
    if not found:
        return rows.sparkSession.createDataFrame([], names)
    length, n, reach = max(found, key=lambda r: (r["n"], r["length"]))
    rows = rows.where(F.size("vector") == length).select("key", "label", "vector")
    blocks = max(-(-n // BLOCK_ROWS), min(n, rows.sparkSession.sparkContext.defaultParallelism))
    anchors = rows.where(is_anchor).groupBy("key").agg(F.min(F.struct("label", "vector")).alias("a")).select("key", "a.*")

    def same_label(keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Callable:
        packed = {label: (keys[labels == label], PackedRows(vectors[labels == label], reach))
                  for label in np.unique(labels).tolist()}

        def of(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, own, x = part.column("key").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), length)
            for label in np.unique(own).tolist():
                if label in packed:
                    others, block = packed[label]
                    mine = np.flatnonzero(own == label)
                    scores = block.scores(x[mine])
                    i, j = best(scores, ids[mine][:, None] != others, positives)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[mine][i]), pa.array(others[j]),
                                                      pa.array(scores[i, j].astype(np.int64))], ["key", "positive_id", "score"])

        return of

    def other_labels(keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Callable:
        packed = PackedRows(vectors, reach)

        def of(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, own = part.column("key").to_numpy(), part.column("label").to_numpy()
            scores = packed.scores(_matrix(part.column("vector"), length))
            different = own[:, None] != labels
            partners = part.column("partners").to_pylist()
            for place in range(positives):
                mine = np.array([i for i, p in enumerate(partners) if len(p) > place], dtype=int)
                if not len(mine):
                    break
                partner = np.array([partners[i][place]["positive_id"] for i in mine])
                limit = np.array([partners[i][place]["score"] for i in mine], dtype=scores.dtype)
                near = scores[mine]
                band = (near <= limit[:, None]) & (100 * near >= least_percent * limit[:, None])
                i, j = best(near, different[mine] & band, negatives)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[mine][i]), pa.array(partner[i]), pa.array(keys[j]),
                     pa.array(limit[i].astype(np.int64)), pa.array(near[i, j].astype(np.int64))],
                    ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

        return of

    near = compared(rows, anchors, blocks, length, same_label, "key long, positive_id long, score long")
    partners = _first(near, ["key"], "score", "positive_id", positives).groupBy("key").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("partners"))  # at most ``positives`` of them
    hard = compared(rows, anchors.join(partners, "key"), blocks, length, other_labels,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (_first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, to train an embedding model on what the present
    one confuses.  A seventh of the labels is moved on by one, as noise that such training must
    stand.  Rows without a label or with anything but finite numbers take no part."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("key"), label.cast("long").alias("label"), on_grid("embedding", 256).alias("vector"))
    return hard_negatives(rows.where("label IS NOT NULL AND vector IS NOT NULL"), F.col("key") % 100 == 0)
