"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written by the book.  A character tagger (see ``tagger``) adds what
they miss, such as a phone number without a country code.  It learns from labelled spans and
from other spellings of the same spans.  Texts are read in overlapping windows; where windows
overlap, their scores are blended, and one best sequence of tags is chosen for the stretch as a
whole, so a span across a border is found once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm.tagger import PAD, Tagger, classes
from quill.llm.text import read_table, small_batches, whole_text

KINDS = ("email", "ip", "card", "phone")
#: Labelled documents that the tagger learns from, and its windows and their distance.
SAMPLE = 2000
WINDOW, STRIDE = 48, 24
HIDDEN, EPOCHS, LEAST_WINDOWS = 16, 15, 20

# A local part ends at an at sign and holds none, so it is read backwards from there.
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local_characters = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Without one of these, a text holds none of the four kinds as the strict patterns have them.
_sign = re.compile(r"[0-9@]")
# Addresses are also written with the word "at", alone or in brackets.
_any_sign = re.compile(r"[0-9@]|\bat\b")
_word_rest = re.compile(r"\S*")
_host_rest = re.compile(r"[\w-]*(?:\.[\w-]+)*")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _local_characters:
            start -= 1
        if start < at and (domain := _domain.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by start and then kind.  Matches are leftmost and do not
    overlap within a kind; one that fails its check is dropped as a whole."""
    if not _sign.search(text):
        return []

    def digits(span: str) -> str:
        return re.sub("[^0-9]", "", span)

    found = [(start, end, 0) for start, end in _emails(text)]
    found += [(*m.span(), 1) for m in _ip.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                     for part in m[0].split("."))]
    found += [(*m.span(), 2) for m in _card.finditer(text)
              if 14 <= len(number := digits(m[0])) <= 19 and luhn(number)]
    found += [(*m.span(), 3) for m in _phone.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def _spellings(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The text as it is, and with its spans written in other ways."""
    yield text, spans
    ways = {
        "phone": [lambda s: re.sub(r"^\+\d+ ?", "", s), lambda s: re.sub(r"[ ()]+", "-", s).strip("-+"),
                  lambda s: re.sub(r"^\+(\d+)", r"00\1", s)],
        "email": [lambda s: s.replace("@", " @ "), lambda s: s.replace("@", "(at)"),
                  lambda s: s.replace("@", " at ")],
        "card": [lambda s: re.sub(r"(\d{4})(?=\d)", r"\1.", re.sub(r"\D", "", s)),
                 lambda s: re.sub(r"(\d{4})(?=\d)", r"\1  ", re.sub(r"\D", "", s))],
        "ip": [lambda s: s.replace(".", "[.]")],
    }
    # Addresses are respelled without their digits too, which many people have none of.
    letters = [lambda s, way=way: way(re.sub(r"[._-]?[0-9]+", "", s)) for way in ways["email"]]
    ways["email"] += letters
    for way in range(6):
        parts, moved, at, length = [], [], 0, 0
        for start, end, kind in spans:
            if start < at:
                continue
            new = ways[kind][way % len(ways[kind])](text[start:end])
            parts += [text[at:start], new]
            length += start - at
            moved.append((length, length + len(new), kind))
            length, at = length + len(new), end
        yield "".join([*parts, text[at:]]), moved


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside, then for each kind one tag for its first character and one for the rest."""
    tags = np.zeros(length, dtype=np.int64)
    for start, end, kind in spans:
        first = 1 + 2 * KINDS.index(kind)
        tags[start:end] = first + 1
        tags[start] = first
    return tags


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text around digits, at signs and the word "at", one of which all personal data
    have.  They begin and end with whole words, so an address of any length is inside."""
    start, end = None, 0
    for sign in _any_sign.finditer(text):
        at = sign.start()
        if start is not None and at - STRIDE > end:
            end = _word_rest.match(text, end).end()
            if at - STRIDE > end:
                yield start, end
                start = None
        if start is None:
            start = max(0, at - STRIDE)
            while start > 0 and not text[start - 1].isspace():
                start -= 1
        end = max(end, min(len(text), at + STRIDE))
    if start is not None:
        yield start, _word_rest.match(text, end).end()


def _windows(length: int) -> list[int]:
    return list(range(0, max(1, length - WINDOW + STRIDE), STRIDE))


def _padded(chars: np.ndarray) -> np.ndarray:
    return np.pad(chars[:WINDOW], (0, max(0, WINDOW - len(chars))), constant_values=PAD)


def learn_tagger(docs: DataFrame, text: str, key: str, sample: int = SAMPLE) -> Tagger | None:
    """A tagger from the labelled spans of about ``sample`` documents that hold any sign of
    personal data; None if there are too few spans to learn from."""
    small_batches(docs.sparkSession)
    rows = docs.where(F.col(text).rlike("[0-9]{3}|@"))
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("tagger"), key), F.lit(1 << 30)) < share * (1 << 30))

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for content in texts["text"]:
                for start, end in _stretches(content):
                    labelled = strict_spans(content[start:end])
                    for first in [start + s[0] for s in labelled] or [start + STRIDE]:
                        # Begin a little before the span, so that spans lie anywhere in their window.
                        first = max(start, first - (start + end) % STRIDE)
                        near = content[first:first + WINDOW + STRIDE]
                        for new, spans in _spellings(near, strict_spans(near)):
                            chars, tags = classes(new), _tags(len(new), spans)
                            out.append((_padded(chars).tolist(), _padded(tags).tolist()))
            yield pd.DataFrame(out, columns=["chars", "tags"])

    windows = (chosen.select(F.col(text).alias("text"))
               .mapInPandas(cut, "chars array<int>, tags array<int>").distinct()
               .orderBy(F.xxhash64("chars", "tags")))
    # Windows with a span come first, but leave room for some that hold none.
    tagged = F.array_max("tags") > 0
    found = windows.where(tagged).limit(sample * 3 // 4).collect()
    found += windows.where(~tagged).limit(sample - len(found)).collect()
    windows, tags = (np.array([r[i] for r in found], dtype=np.int64).reshape(-1, WINDOW) for i in (0, 1))
    if (tags.max(axis=1, initial=0) > 0).sum() < LEAST_WINDOWS:
        return None
    return Tagger.random(1 + 2 * len(KINDS), HIDDEN).fit(windows, tags, EPOCHS)


def _plausible(kind: str, span: str) -> bool:
    """Whether a span that only the tagger found can be what it says."""
    parts = re.findall("[0-9]+", span)
    digits = sum(map(len, parts))
    if kind == "ip":
        return len(parts) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in parts)
    if kind == "card":
        return 14 <= digits <= 19 and luhn("".join(parts))
    if kind == "email":
        return bool(re.fullmatch(r"\S+\s?\S{0,3}(?:@|\bat\b|\(at\))\S{0,3}\s?[\w-]+(?:\.[\w-]+)+", span))
    return 7 <= digits <= 15


def _whole_address(text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged part of an address with the rest of the name before it and of the host after it."""
    while start > 0 and text[start - 1] in _local_characters:
        start -= 1
    return start, _host_rest.match(text, end).end()


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 1024) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    places = [(i, start, end) for i, text in enumerate(texts) for start, end in _stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)

    def settle(some: list[tuple[int, int, int]], windows: list[np.ndarray]) -> None:
        scores = np.concatenate([tagger.scores(np.array(windows[k:k + batch]))
                                 for k in range(0, len(windows), batch)])
        done = 0
        for i, start, end in some:
            starts = _windows(end - start)
            total = np.zeros((starts[-1] + WINDOW, scores.shape[2]))
            share = np.zeros((len(total), 1))
            for k, at in enumerate(starts):
                total[at:at + WINDOW] += weight * scores[done + k]
                share[at:at + WINDOW] += weight
            done += len(starts)
            tags = tagger.decode((total / share)[:end - start])
            # A span runs on while its kind's inner tag follows.
            firsts = np.flatnonzero((tags % 2 == 1) | ((tags > 0) & (np.r_[0, tags[:-1]] == 0)))
            for first in firsts.tolist():
                inner, last = tags[first] + tags[first] % 2, first + 1
                while last < len(tags) and tags[last] == inner:
                    last += 1
                span = texts[i][start + first:start + last]
                a, b = start + first + len(span) - len(span.lstrip()), start + first + len(span.rstrip())
                kind = KINDS[(tags[first] - 1) // 2]
                if kind == "email" and a < b:
                    a, b = _whole_address(texts[i], a, b)
                if _plausible(kind, texts[i][a:b]) and (a, b, kind) not in found[i][-1:]:
                    found[i].append((a, b, kind))

    some, windows = [], []
    for i, start, end in places:
        chars = classes(texts[i][start:end])
        some.append((i, start, end))
        windows += [_padded(chars[at:]) for at in _windows(end - start)]
        if len(windows) >= batch:
            settle(some, windows)
            some, windows = [], []
    if some:
        settle(some, windows)
    return found


def _apart(guessed: list[Span], sure: list[Span]) -> list[Span]:
    """The guessed spans that overlap none of the sure ones."""
    starts, ends = [], []
    for start, end, _ in sorted(sure):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return [g for g in guessed if not (i := bisect_left(starts, g[1])) or ends[i - 1] <= g[0]]


def personal_data(text: Column, tagger: Tagger | None) -> Column:
    """Array of the spans of personal data in each text: ``kind``, ``start`` and ``end`` in
    characters, and whether the ``strict`` patterns found it.  The tagger only adds spans that
    overlap no strict one.  NULL and empty texts have none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, strict: boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        strict = [strict_spans(t) for t in texts]
        more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
        out = []
        for sure, guessed in zip(strict, more, strict=True):
            new = _apart(guessed, sure)
            both = [(*s, True) for s in sure] + [(*g, False) for g in new]
            both.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            out.append([{"kind": k, "start": a, "end": b, "strict": s} for a, b, k, s in both])
        return pd.Series(out, dtype=object)

    return spans(whole_text(text))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the
    parts that an earlier one covers are replaced once.  NULL stays NULL."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, some in zip(texts, found, strict=True):
            if text is not None and some is not None and len(some):
                parts, at = [], 0
                for span in some:
                    if span["start"] >= at:
                        parts += [text[at:span["start"]], f"<{span['kind']}>"]
                    at = max(at, span["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return replaced(text, spans)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: strict spans counted by kind, with a digest to compare
    runs by, and all spans written out."""
    docs = read_table(spark, root, "documents")
    tagger = learn_tagger(docs, "text", "doc_id")
    found = docs.select("doc_id", personal_data(F.col("text"), tagger).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[_count(strict, kind) for kind in KINDS],
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
