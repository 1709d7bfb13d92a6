"""Near copies, fingerprints and benchmark passages against brute force."""

import hashlib
import os
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quill.llm import decontaminate, multiset_hash, simhash
from quill.llm.components import connected_components

from .conftest import ODD


def plain_simhash(text, shingle):
    for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        text = text.replace(c, c.lower())
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition():
    for text in [*(t or "" for t in ODD), "One two THREE four É five", "a b c\x1cd e f g"]:
        assert simhash.simhash(text, 3) % 2 ** 64 == plain_simhash(text, 3)


def test_some_mask_leaves_out_any_three_bits():
    masks = simhash.covering_masks(3)
    for positions in combinations(range(64), 3):
        assert any(not any(mask >> p & 1 for p in positions) for mask in masks)


def test_groups_equal_those_of_all_pairs(spark, table):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    texts = list(ODD)
    for _ in range(25):  # made-up texts, each with copies that have a word replaced
        base = [draw.choice(words) for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(draw.randrange(4)):
            base[draw.randrange(120)] = "changed"
            texts.append(" ".join(base))
    ids = draw.sample(range(10_000), len(texts))
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(
        table(texts, ids=ids), "text", "doc_id", 3, 3).collect()}
    prints = {i: plain_simhash(t or "", 3) for i, t in zip(ids, texts, strict=True)}
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in combinations(ids, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert {i: r["component"] for i, r in rows.items()} == smallest
    assert len(set(smallest.values())) < len(ids) - 5
    assert simhash.near_duplicates(table([]), "text", "doc_id", 3, 3).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def sums(df):
    return multiset_hash.with_fingerprint(df, "text", "sums").orderBy("doc_id").collect()


def test_fingerprint_adds_up_and_ignores_order(table):
    a, b, c = (np.array(r["sums"]) for r in sums(table(["One.\nTwo.", "Two. One.", "Three."])))
    both = np.array(sums(table(["Three.\nOne.\nTwo."]))[0]["sums"])
    assert (a == b).all() and (a + c == both).all() and (both - a == c).all()
    odd = sums(table(ODD))
    assert odd[0]["sums"] == odd[1]["sums"] and odd[12]["sums"] == odd[13]["sums"] != odd[7]["sums"]


def test_likeness_follows_shared_paragraphs(table):
    lines = [f"line {i}" for i in range(200)]
    rows = multiset_hash.with_fingerprint(
        table(["\n".join(lines), "\n".join(lines[:100] + ["x" + x for x in lines[100:]]), "y\n" * 3]), "text", "sums")
    first = rows.where("doc_id = 0").select(F.col("sums").alias("other"))
    near = [r[0] for r in rows.join(F.broadcast(first)).orderBy("doc_id")
            .select(multiset_hash.likeness(F.col("sums"), F.col("other"))).collect()]
    assert near[0] == 1 and 0.35 < near[1] < 0.65 and near[2] < 0.2


def test_every_row_meets_the_next(spark, table):
    ids = random.Random(3).sample(range(-500, 100_000), 300)
    found = multiset_hash.with_next(table(["t"] * 300, ids=ids), "doc_id").collect()
    ids.sort()
    assert {r["own"]["doc_id"]: r["next"]["doc_id"] for r in found} == dict(zip(ids, ids[1:] + ids[:1]))
    far = multiset_hash.with_next(table(["t"] * 300, ids=[*range(299), 10**15]), "doc_id")
    assert far.where("next.doc_id = case own.doc_id when 298 then 1000000000000000 "
                     "when 1000000000000000 then 0 else own.doc_id + 1 end").count() == 300
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:  # one key far away does not push the others together
        sizes = far.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sizes < 200
    one = multiset_hash.with_next(table(["t"], ids=[4]), "doc_id").collect()
    assert [(r["own"]["doc_id"], r["next"]["doc_id"]) for r in one] == [(4, 4)]
    assert multiset_hash.with_next(table([]), "doc_id").count() == 0


def test_edited_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = {r["doc_id"]: r for r in multiset_hash.document_fingerprints(spark, root).collect()}
    texts = sorted((r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect())
    for (key, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert found[key]["n_chars"] == len(text)
        assert found[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert len(found[key]["fingerprint"]) == 8 + 4 * 64 * multiset_hash.SEEDS
    near, other = (sum(r[c] for r in found.values()) / len(found) for c in ("near_edited", "near_next"))
    assert near > other + 0.2


def test_passages_with_replaced_words_are_found(spark, table):
    draw = random.Random(9)
    words = [f"term{i}" for i in range(300)]
    items = [[draw.choice(words) for _ in range(n)] for n in (40, 25, 14, 9)]
    benchmark = spark.createDataFrame(
        [*((i, " ".join(x)) for i, x in enumerate(items)), (8, None), (9, ""), (None, "nobody ever said such")],
        "item_id long, text string")

    def document(passage):
        return " ".join([*draw.choices(words, k=70), *passage, *draw.choices(words, k=300)])

    changed = list(items[0])
    changed[5] = changed[17] = changed[30] = "other"
    texts = [document(items[0]).upper(), document(changed), document(items[1][3:22]), document(items[2]),
             document(items[3]), document([]), document(items[0][:6]), *ODD]
    for block in (1 << 20, 200):  # one block and several
        found = table(texts).select("doc_id", decontaminate.overlaps(
            spark, F.col("text"), benchmark, "item_id", "text", block).alias("found")).collect()
        assert {r["doc_id"]: [o["item"] for o in r["found"]] for r in found if r["found"]} == {
            0: [0], 1: [0], 2: [1], 3: [2], 4: [3]}
    start = next(r["found"][0] for r in found if r["doc_id"] == 0)
    assert (start["start"], start["equal"], start["share"]) == (70, 40, 1.0)


def least_seen(masks):
    """Whether every stretch that counts, of any length, agrees with some mask.  Walks over all
    rows of equal and replaced tokens that agree with none, by their last tokens and number of
    equal ones, and keeps how far the equal ones outweigh the others at best."""
    last = (1 << max(map(len, masks)) - 1) - 1
    best, ahead = {(0, 0): 0}, [(0, 0)]
    while ahead:
        recent, n = state = ahead.pop()
        longer = recent << 1 | 1
        steps = [((recent << 1 & last, n), best[state] - 4)]
        if not any(longer & int(mask, 2) == int(mask, 2) for mask in masks):
            steps.append(((longer & last, min(n + 1, decontaminate.LEAST_EQUAL)), best[state] + 1))
        for new, weight in steps:
            if new[1] == decontaminate.LEAST_EQUAL and weight >= 0:
                return False
            if weight > max(best.get(new, -40), -40):
                best[new] = weight
                ahead.append(new)
    return True


def test_some_mask_fits_every_stretch_that_counts():
    assert decontaminate.LEAST_SHARE == Fraction(4, 5)  # four equal tokens outweigh one replaced
    assert least_seen(decontaminate.MASKS)
    assert not least_seen(decontaminate.MASKS[:-1])


def test_passages_are_found_wherever_words_are_replaced():
    words = [f"term{i}" for i in range(60)]
    short, long = decontaminate.Benchmark([(1, " ".join(words[:15]))]), decontaminate.Benchmark([(2, " ".join(words))])

    def replaced(n, places):
        return " ".join("other" if i in places else w for i, w in enumerate(words[:n]))

    for places in combinations(range(15), 3):
        assert [found[0] for found in short.overlaps(replaced(15, places))] == [1]
    for first in range(5):
        assert [found[0] for found in long.overlaps(replaced(60, range(first, 60, 5)))] == [2]


def test_best_stretch_equals_the_best_of_all():
    draw = np.random.default_rng(4)
    for _ in range(300):
        equal = draw.random(draw.integers(1, 40)) < draw.choice([0.5, 0.7, 0.85])
        start, end, n = decontaminate.best_stretch(equal, Fraction(4, 5))
        assert n == equal[start:end].sum() and 5 * n >= 4 * (end - start)
        assert n == max(equal[a:b].sum() for a in range(len(equal)) for b in range(a, len(equal) + 1)
                        if 5 * equal[a:b].sum() >= 4 * (b - a))


def test_likeness_after_a_copied_run_does_not_hide_it():
    words = [f"term{i}" for i in range(59)]
    benchmark = decontaminate.Benchmark([(3, " ".join(words))])
    partly = [w if i < 15 or (i - 15) % 7 > 1 else "other" for i, w in enumerate(words)]
    for text in (partly, words[:15] + ["other"] * 44):
        (item, start, equal, share), = benchmark.overlaps(" ".join(text))
        assert (item, start) == (3, 0) and equal >= 15 and share >= 0.8
