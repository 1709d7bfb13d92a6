import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, `Found Spans` int"


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from texts, with extra columns whose names clash with results."""

    def make(texts, lang=None, ids=None):
        ids = ids or range(len(texts))
        langs = lang if isinstance(lang, list) else [lang] * len(texts)
        rows = [(i, t, one, None, None, "x", 7) for i, t, one in zip(ids, texts, langs)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


# Made-up texts with odd forms: NULL, empty, blank, control and invisible characters, a special
# token's string, emoji and one very long word.
ODD = [None, "", "   ", "\n\n", "\x1c\x1d a\x1f b c d\u0085e", "<|endoftext|>abc <|startoftext|>",
       "\U0001f600\U0001f469‍\U0001f467 日本語のテキスト", "x" * 20_000, "İx Σ ΑΣ ½ ² ⅷ é", "we'll 'S 's it's",
       "1234567890 12.5%", "a​b ﻿ c", "same text", "same text"]
