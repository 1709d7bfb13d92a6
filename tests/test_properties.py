import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quill.functions.credit import INCOME_BRACKETS, TOP_INCOME_BRACKET, income_bracket
from quill.functions.reviews import helpful_votes, review_year, total_votes

PAIR = re.compile(r"\[ *([0-9]+) *, *([0-9]+) *\]")


def _expected_votes(text):
    m = PAIR.fullmatch(text) if text is not None else None
    if not m:
        return (None, None)
    # Each number is NULL on its own when it does not fit a bigint.
    return tuple(v if v < 2 ** 63 else None for v in (int(m.group(1)), int(m.group(2))))


votes_text = st.one_of(
    st.builds(lambda a, b, s1, s2, s3, s4: f"[{s1}{a}{s2},{s3}{b}{s4}]",
              st.integers(0, 10 ** 6), st.integers(0, 10 ** 6),
              *[st.sampled_from(["", " ", "  "])] * 4),
    st.text(alphabet="[]0123456789, x-\n", max_size=12),
    st.none())


@settings(max_examples=60, deadline=None)
@given(st.lists(votes_text, min_size=1, max_size=25))
def test_vote_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = [tuple(r) for r in df.select(helpful_votes(F.col("h")), total_votes(F.col("h"))).collect()]
    assert got == [_expected_votes(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 ,-", max_size=12)), min_size=1, max_size=25))
def test_review_year_is_the_four_digit_suffix(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(review_year(F.col("t"))).collect()]
    expect = [int(t[-4:]) if t is not None and re.search(r"[0-9]{4}\Z", t) else None for t in texts]
    assert got == expect


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.floats(-1e3, 3e6, allow_nan=False),
                          st.sampled_from([float(e) for _, e in INCOME_BRACKETS])), min_size=1, max_size=25))
def test_income_brackets_are_right_closed(spark, incomes):
    df = spark.createDataFrame([(x,) for x in incomes], "x double")
    got = [r[0] for r in df.select(income_bracket(F.col("x"))).collect()]

    def expect(x):
        for label, edge in INCOME_BRACKETS:
            if x <= edge:
                return label
        return TOP_INCOME_BRACKET
    assert got == [expect(x) for x in incomes]
