"""Fingerprints of documents that can be added and subtracted.

Each paragraph is hashed to a vector of 128 zeros and ones, the bits of several seeded hashes,
and a document's fingerprint is the sum of its paragraphs' vectors, lane by lane modulo 2^16.
The order of paragraphs does not matter, and inserting or deleting one adds or subtracts its
vector without reading the rest.  Seen as signs, the lanes of two documents also tell how many
paragraphs they share.  NULL and empty texts have no paragraphs: all their lanes are zero.

Everything here is a column expression that Spark evaluates itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.llm.text import read_table, whole_text
from quill.operators.ranking import bucket_of, range_boundaries

#: Each seed gives a hash of its own, whose 64 bits are lanes.
SEEDS = 2
#: Two lanes share each long integer, so sums stay exact for any text that fits a row.
PAIRS = 32 * SEEDS
ONES = (1 << 32) + 1
#: Lines and the sentences in them are hashed one by one: many texts have a single line.
BREAKS = r"\n+|(?<=[.!?])\s+"


def _hashed(seed: int) -> Callable[[Column], Column]:
    return lambda paragraph: F.xxhash64(F.lit(seed), paragraph)


def paragraph_hashes(text: Column) -> Column:
    """For every seed, the paragraphs' hashes."""
    parts = F.filter(F.split(whole_text(text), BREAKS), lambda p: p != "")
    return F.array(*[F.transform(parts, _hashed(seed)) for seed in range(SEEDS)])


def add_up(hashes: Column) -> Column:
    """The number of paragraphs, then the lanes' sums in pairs."""

    def pair(j: int) -> Column:
        return F.aggregate(hashes[j // 32], F.lit(0).cast("long"), lambda total, h:
                           total + F.shiftrightunsigned(h, j % 32).bitwiseAND(F.lit(ONES)))

    return F.array(F.size(hashes[0]).cast("long"), *map(pair, range(PAIRS)))


def written(sums: Column) -> Column:
    """The fingerprint as hexadecimal text: the number of paragraphs, then four digits for each lane."""
    digits = F.transform(sums, lambda s: F.lpad(F.hex(
        F.shiftleft(F.shiftrightunsigned(s, 32).bitwiseAND(F.lit(0xFFFF)), 16)
        .bitwiseOR(s.bitwiseAND(F.lit(0xFFFF)))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs, 0 to 1; exactly 1 for equal fingerprints.

    A lane counts ones among n paragraphs, so twice the lane less n is a sum of n signs.
    Products of such sums average to the number of paragraphs in common.
    """

    def signs(sums: Column) -> Column:
        lanes = F.slice(sums, 2, PAIRS)
        low = F.transform(lanes, lambda s: 2 * s.bitwiseAND(F.lit((1 << 32) - 1)) - sums[0])
        high = F.transform(lanes, lambda s: 2 * F.shiftrightunsigned(s, 32) - sums[0])
        return F.concat(low, high)

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0),
                           lambda total, p: total + p)

    x, y = signs(a), signs(b)
    both = product(x, x) + product(y, y)
    return F.when(a == b, 1.0).when(both == 0, 0.0).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * product(x, y) / both)))


def with_next(docs: DataFrame, key: str) -> DataFrame:
    """Rows as ``own`` and the row of the next larger key as ``next``; the first row follows
    the last.

    Keys are cut at quantiles into one range for each shuffle partition, and each range is
    ordered by itself.  The first row of a range is also sent to the range before it, so
    neighbours across a border meet and rows are shuffled once.  Keys must be integers; of
    rows with the same key, the order is that of their other columns.
    """
    rows = docs.select(F.col(key).alias("key"), F.struct(*docs.columns).alias("own"),
                       bucket_of(F.col(key), range_boundaries(docs, key)).alias("range"))
    order = Window.orderBy("range")
    firsts = (rows.groupBy("range").agg(F.min("key").alias("key"))
              .select("key", F.lag("range").over(order).alias("before"),
                      F.max("range").over(Window.partitionBy()).alias("last")))
    placed = (rows.join(F.broadcast(firsts), "key", "left")  # one row for each range
              .withColumn("place", F.explode(F.array(
                  F.struct("range", F.lit(0).alias("copy")),
                  F.when(F.col("last").isNotNull(),
                         F.struct(F.coalesce("before", "last").alias("range"),
                                  F.when(F.col("before").isNull(), 2).otherwise(1).alias("copy"))))))
              .where("place is not null"))
    by_key = Window.partitionBy("place.range").orderBy(F.col("place.copy") == 2, "key", "place.copy", "own")
    return (placed.withColumn("next", F.lead("own").over(by_key))
            .where("place.copy = 0").select("own", "next"))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the lane sums of ``text`` as column ``name``."""
    hashes = f"{name}_hashes"
    return (docs.withColumn(hashes, paragraph_hashes(F.col(text)))
            .withColumn(name, add_up(F.col(hashes))).drop(hashes))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how it compares with an edited version, whose second
    half is replaced by the start of the next document, and with the next document itself."""
    docs = read_table(spark, root, "documents").select("doc_id", whole_text("text").alias("text"))
    pairs = with_next(with_fingerprint(docs, "text", "sums"), "doc_id")
    length, half = F.char_length("own.text"), F.floor(F.char_length("own.text") / 2).cast("int")
    edited = F.concat(F.substr("own.text", F.lit(1), length - half),
                      F.substr("next.text", F.lit(1), half))
    both = pairs.select("own.doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"),
                        F.col("own.sums").alias("sums"), F.col("next.sums").alias("next_sums"))
    return with_fingerprint(both, "edited", "edited_sums").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("sums")).alias("fingerprint"),
        written(F.col("edited_sums")).alias("edited_fingerprint"),
        likeness(F.col("sums"), F.col("edited_sums")).alias("near_edited"),
        likeness(F.col("sums"), F.col("next_sums")).alias("near_next"))
