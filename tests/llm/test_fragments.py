import hashlib
import json
import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_root
from quill.llm import fragment_bpe

from .conftest import ODD


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def bpe(path):
    return fragment_bpe.FragmentBpe(path)


def test_no_token_spans_a_cut(bpe):
    for token in bpe.ids:
        if token not in bpe.special:
            assert list(bpe.fragments(token)) == [token]
    assert "".join(bpe.fragments("qzxjqĠthe")) == "qzxjqĠthe"
    assert len(list(bpe.fragments("theĠthe"))) == 2  # a space begins a token, it never follows a letter in one


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'sltre  aé1.½日"), st.characters(exclude_categories=["Cs"])), max_size=50))
@example("Î\U0003d000")  # a letter to some matchers only
@example("  a \n\n b's'll<|endoftext|> c<|endoftext|><|endoftext|>")
@example("ab" * 300)
def test_any_text_gives_the_ids_of_the_library(library, bpe, text):
    ids = library.encode(text, add_special_tokens=False).ids
    found = np.frombuffer(bpe.encoder()(text), "<i4")
    assert found.tolist() == ids
    assert bpe.decode(found) == library.decode(ids, skip_special_tokens=False) == text


def test_plain_english_is_split_like_the_library(library, bpe):
    text = "It's 12 o'clock,  they'll say;\tnot later than 1:30."  # made up, ASCII only
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(bpe.encoder()(text), "<i4").tolist() == ids


def test_parts_of_characters_decode_like_the_library(library, bpe):
    ids = library.encode("日本 é \U0001f600", add_special_tokens=False).ids
    for end in range(len(ids)):
        assert bpe.decode(np.array(ids[:end], dtype=int)) == library.decode(ids[:end], skip_special_tokens=False)


def test_columns_of_odd_texts(spark, table, library, path):
    rows = table(ODD).select("text", fragment_bpe.encode(spark, F.col("text"), path).alias("ids")).withColumn(
        "back", fragment_bpe.decode(spark, F.col("ids"), path)).collect()
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_query_gives_digests_of_ids_and_text(spark, table, library, tmp_path):
    table(ODD).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in fragment_bpe.document_round_trips(spark, str(tmp_path)).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_query_covers_a_whole_corpus(spark, library):
    root = data_root("sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in fragment_bpe.document_round_trips(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_other_kinds_of_vocabulary_are_refused(tmp_path, path):
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(fragment_bpe.UnknownVocabulary):
        fragment_bpe.FragmentBpe(str(tmp_path / "other.json"))
