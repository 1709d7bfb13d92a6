"""Token counts without token ids.

A tokenizer splits a text into pre-tokens, and the pieces of a pre-token do not depend on
its neighbours.  So each distinct pre-token is merged once, its number of pieces is looked
up for every document that holds it, and a document's count is the sum of frequency times
pieces.  The look-up stays in the task that holds the document: a table of pre-token
frequencies for the whole corpus would be larger than the corpus.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, filterfalse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quill.llm.merges import merge
from quill.llm.text import read_table, small_batches, tokenizer_file, whole_text

#: Distinct pre-tokens whose piece count a worker remembers; beyond it, it starts afresh.
REMEMBERED = 500_000

_pieces: dict[tuple, dict[str, int]] = {}


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the rest numbered from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


@cache
def _members(kind: str) -> str:
    """Ranges of the characters in a class such as letters, as the tokenizer's own matcher has
    them.  Matchers follow different versions of Unicode, and newer ones know more letters."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    runs = Split(Regex(kind + "+"), "removed", invert=True).pre_tokenize_str(every)
    return "".join(f"\\U{ord(every[a]):08x}-\\U{ord(every[b - 1]):08x}" for _, (a, b) in runs)


class WordPieces:
    """Counts the pieces of texts for a lower-casing BPE vocabulary with word-end marks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, (split, _) = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {tuple(pair): i for i, pair in enumerate(pairs)}
        self.end = model["end_of_word_suffix"] or ""
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Classes stand within brackets in this pattern, where ranges can replace them.
        self.pattern = re.sub(r"\\p\{\w+\}|\\s", lambda m: _members(m[0]), split["pattern"]["Regex"])
        self.key = (path, len(self.ranks))

    def count_pieces(self, word: str) -> int:
        letters = [LETTERS[b] for b in word.encode()]
        letters[-1] += self.end
        return len(merge(letters, lambda a, b: self.ranks.get((a, b))))

    def counter(self):
        """A function from text to number of tokens; made once in each task."""
        words = re.compile(self.pattern).findall
        special = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        known = _pieces.setdefault(self.key, {})

        def count(text: str) -> int:
            total, parts = 0, [text]
            if special.search(text):
                parts = special.split(text)
                total = len(parts) - 1
            for part in parts:
                # Letter by letter, a capital sigma never becomes a final one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                frequency = Counter(words(part))
                if len(known) > REMEMBERED:
                    known.clear()
                for word in filterfalse(known.__contains__, frequency):
                    known[word] = self.count_pieces(word)
                total += sum(n * known[word] for word, n in frequency.items())
            return total

        return count


LETTERS = _byte_letters()


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of each text, as the vocabulary at ``path`` splits it, without
    begin, end or padding tokens.  Empty and NULL texts have none; a special token's string
    inside a text counts as one token."""
    pieces = WordPieces(path)

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = pieces.counter()
        for texts in batches:
            yield texts.map(count).astype("int64")

    return counts(whole_text(text))


def document_token_counts(spark: SparkSession, root: str, limit: int = 2048,
                          folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``."""
    small_batches(spark)
    docs = read_table(spark, root, "documents")
    tokens = count_tokens(F.col("text"), tokenizer_file("word_bpe_49k.json", folder))
    return (docs.select("doc_id", F.octet_length(whole_text("text")).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
