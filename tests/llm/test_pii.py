import os
import time
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quill.llm import pii
from quill.llm.tagger import Tagger

from .conftest import ODD

# The plain patterns; the library reads them without going back and forth over long runs.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and pii.luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1204.@+- ()_%é", max_size=60))
def test_strict_spans_equal_the_plain_patterns(text):
    assert pii.strict_spans(text) == plain(text)


def test_known_forms():
    # Made-up addresses and numbers in the forms that the patterns describe.
    text = "x a.b@c.example.com, 10.0.0.255, 4111 1111 1111 1111, +1 (980) 555-6268, 10.0.0.256, é@x.y"
    assert [text[a:b] for a, b, _ in pii.strict_spans(text)] == [
        "a.b@c.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (980) 555-6268"]
    assert pii.strict_spans(text) == plain(text)
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_gradient_is_the_slope():
    draw = np.random.default_rng(0)
    tagger, windows, tags = Tagger.random(3, 4), draw.integers(0, 20, (3, 6)), draw.integers(0, 3, (3, 6))

    def loss():
        total, scores = 0.0, tagger.scores(windows)
        paths = np.indices((3,) * 6).reshape(6, -1)
        for score, own in zip(scores, tags, strict=True):
            every = score[np.arange(6)[:, None], paths].sum(0) + tagger.step[paths[:-1], paths[1:]].sum(0)
            total += np.log(np.exp(every).sum()) - score[np.arange(6), own].sum() - tagger.step[own[:-1], own[1:]].sum()
        return total / 3

    slopes = tagger.gradient(windows, tags)
    for weights, slope in zip((tagger.entry, tagger.again, tagger.out, tagger.bias, tagger.step), slopes, strict=True):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        own = weights[place]
        weights[place] = own + 1e-5
        high = loss()
        weights[place] = own - 1e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[place], rel=1e-4)
        weights[place] = own


@pytest.fixture(scope="module")
def tagger(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    return pii.learn_tagger(docs, "text", "doc_id")


def test_tagger_finds_other_spellings(tagger):
    # Made-up phone numbers without a country code.
    texts = [f"word and word ({a}) 555-{b} word again" for a, b in ((980, 6268), (212, 4477), (415, 9031), (703, 1852))]
    found = pii.tagged_spans(texts, tagger)
    assert sum("555" in t[a:b] and k == "phone" for t, s in zip(texts, found, strict=True) for a, b, k in s) >= 3


def test_addresses_without_digits_are_read_whole():
    name, host = "first.middle.last.of.some.department", "mail.of.the.whole.company.example.com"
    for between in (" at ", "(at)", " @ "):  # made-up addresses
        text = f"{'word ' * 30}{name}{between}{host}{' word' * 30}"
        at, end = text.index(name), text.index(host) + len(host)
        assert [a <= at and end <= b for a, b in pii._stretches(text)] == [True]


def test_tagger_finds_spelled_addresses(spark, table, tagger):
    # Made-up addresses without digits.
    addresses = ["maria.lopez at mail.example.com", "jo.smith(at)example.org", "bob.stone @ example.com",
                 "first.middle.last.of.some.department @ mail.of.the.whole.company.example.com"]
    docs = table([f"word and more words {a} and words again" for a in addresses])
    clean = docs.select(pii.masked(F.col("text"), pii.personal_data(F.col("text"), tagger))).collect()
    assert {r[0] for r in clean} == {"word and more words <email> and words again"}


def test_tagger_learns_from_later_parts_of_texts(table):
    # Made-up letters that open with a date; the addresses come later.
    texts = [f"2024-05-{i:02} {'word ' * (20 + i)}write to {name}.{i}@example.com soon"
             for i in range(1, 29) for name in ("ann", "bertram")]
    assert pii.learn_tagger(table(texts), "text", "doc_id") is not None


def test_spans_and_masks(spark, table, tagger):
    texts = [*ODD, "mail a.b@c.example.com or +1 (980) 555-6268.", "1" * 5000]
    docs = table(texts).withColumn("s", pii.personal_data(F.col("text"), tagger))
    rows = docs.select("text", "s", pii.masked(F.col("text"), F.col("s")).alias("clean")).orderBy("doc_id").collect()
    assert rows[0]["clean"] is None and rows[0]["s"] == [] and rows[12]["clean"] == "same text"
    assert rows[-2]["clean"] == "mail <email> or <phone>."
    for row in rows:
        assert [(s["start"], s["end"], s["kind"]) for s in row["s"] if s["strict"]] == pii.strict_spans(row["text"] or "")
    assert pii.learn_tagger(table(ODD), "text", "doc_id") is None


def test_masking_takes_time_in_proportion(table):
    """A made-up list of a hundred thousand addresses."""
    docs = table(["10.1.2.3 word " * 100_000])
    start = time.monotonic()
    clean = docs.select(pii.masked(F.col("text"), pii.personal_data(F.col("text"), None))).first()[0]
    assert clean == "<ip> word " * 100_000 and time.monotonic() - start < 30


def test_guesses_beside_sure_spans_stay():
    sure = [(10, 20, "email"), (12, 15, "ip"), (30, 40, "ip")]
    guessed = [(0, 10, "card"), (5, 11, "card"), (20, 30, "phone"), (16, 18, "ip"), (39, 50, "ip"), (40, 41, "ip")]
    assert pii._apart(guessed, sure) == [g for g in guessed if not any(g[0] < s[1] and s[0] < g[1] for s in sure)]
