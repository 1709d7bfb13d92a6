import hashlib
import os

import numpy as np
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quill.llm import byte_bpe, token_count
from quill.llm.merges import merge

from .conftest import ODD

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_merge_takes_lowest_rank_then_leftmost():
    ranks = {"aa": 1, "ab": 0, "aab": 2}
    assert merge(list("aaab"), lambda a, b: ranks.get(a + b)) == ["aa", "ab"]
    assert merge([], lambda a, b: None) == []


def test_perfect_hash_is_minimal_and_exact():
    values = {f"word{i}": i for i in range(3000)}
    table = byte_bpe.PerfectHash(values)
    assert len(table.values) == len(values)
    assert table.find(list(values)).tolist() == list(values.values())
    assert table.find(["", "word", "word3000"]).tolist() == [-1, -1, -1]
    assert byte_bpe.PerfectHash({}).find(["a"]).tolist() == [-1]


def test_ids_equal_the_library_and_decode_to_the_text(spark, table):
    ranks = byte_bpe.read_ranks(file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = byte_bpe.encode(spark, F.col("text"), ranks)
    rows = table(ODD).select("text", ids.alias("ids")).withColumn(
        "back", byte_bpe.decode(spark, F.col("ids"), ranks)).collect()
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()


def test_every_character_is_split_like_the_library():
    single = {bytes([b]): b for b in range(256)}
    library = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=single | {b"a\xf0": 256}, special_tokens={})
    encoder = byte_bpe.ByteBpe(single | {b"a\xf0": 256})  # joins a letter and the character after it
    texts = ["".join(f"a{chr(c)}1{chr(c)} " for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
             for start in range(0, 0x110000, 4096)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), hex(ord(text[1]))


def test_counts_equal_the_library(table):
    path = file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = table(ODD).select("text", token_count.count_tokens(F.col("text"), path).alias("n")).collect()
    for row in rows:
        assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids), row


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
@example("Î\U0003d000")  # a letter to some matchers only
def test_any_text_counts_like_the_library(text):
    library, count = _both()
    assert count(text) == len(library.encode(text, add_special_tokens=False).ids)


_made = []


def _both():
    if not _made:
        path = file("word_bpe_49k.json")
        _made.extend([Tokenizer.from_file(path), token_count.WordPieces(path).counter()])
    return _made


def test_queries_over_a_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in byte_bpe.document_token_ids(spark, root).collect():
        assert row["decoded_sha256"] == hashlib.sha256(docs[row["doc_id"]].encode()).hexdigest()
    counts = token_count.document_token_counts(spark, root).collect()
    assert {r["doc_id"]: r["n_bytes"] for r in counts} == {i: len(t.encode()) for i, t in docs.items()}
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in counts)
