"""Cleaning steps: worked examples, properties, and the SQL statements of the text queries."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chirpml.functions import text as tx

# Input, cleaned with minimum word length 1 (what the chain does), and with 3 (what it intends).
CLEANING_CASES = [
    (None, "null", "null"),
    ("", "", ""),
    ("@user", "", ""),
    ("@Bob I LOVE #Spark3!!", "i love #spark", "love #spark"),
    ("mail bob@example.com", "mail bobcom", "mail bobcom"),
    ("@a+b c", "c", ""),
    ("don't stop", "dont stop", "dont stop"),
    ("see http://t.co/Ab1", "see httptcoab", "httptcoab"),
    ("ohhhhh yessss it is good", "ohhhhh yessss it is good", "yessss good"),
    ("café 123 naïve", "caf nave", "caf nave"),
    ("  a\tb\nc ", "a b c", ""),
    ("well-known &amp; fine", "wellknown amp fine", "wellknown amp fine"),
    ("a\xa0b", "ab", ""),
    ("a\x0bb", "a b", ""),
]


def _apply(spark, column, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(column).collect()]


def test_clean_text_examples(spark):
    inputs = [c[0] for c in CLEANING_CASES]
    assert _apply(spark, tx.clean_text("t"), inputs) == [c[1] for c in CLEANING_CASES]
    assert _apply(spark, tx.clean_text("t", min_len=3), inputs) == [c[2] for c in CLEANING_CASES]


def test_single_steps(spark):
    assert _apply(spark, tx.strip_mentions("t"), ["mail bob@example.com", "@a+b c", "hi @@x!", " a @b  c \n"]) == [
        "mail bob.com",
        " c",
        "hi !",
        " a  c",
    ]
    assert _apply(spark, tx.strip_special_chars("t"), ["don't 2nite", "x 123 y", "café"]) == ["dont nite", "x  y", "caf"]
    assert _apply(spark, tx.squeeze_repeats("t"), ["ohhhhh", "yessss", "##tag", "aabbaa", ""]) == [
        "oh",
        "yes",
        "#tag",
        "aba",
        "",
    ]
    assert _apply(spark, tx.fill_null_text("t"), [None, "", "  "]) == ["null", "", "  "]
    assert _apply(spark, tx.lowercase("t"), ["ÀB C"]) == ["àb c"]


texts = st.text(alphabet=st.sampled_from(list("aZ#@_+1 \t\n\x0b.é!'")), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=8))
def test_cleaning_is_idempotent_and_ascii(spark, values):
    once = _apply(spark, tx.clean_text("t"), values)
    twice = _apply(spark, tx.clean_text("t"), once)
    assert once == twice
    for v in once:
        assert set(v) <= set("abcdefghijklmnopqrstuvwxyz# ")
        assert "  " not in v and v == v.strip()


@pytest.mark.parametrize(
    "name",
    [
        "fill_null_text",
        "strip_mentions",
        "lowercase",
        "strip_special_chars",
        "clean_text",
        "drop_short_words",
        "drop_short_words_min3",
        "squeeze_repeats",
        "sentence_tokens",
        "lemmatize",
        "cleaner_stage",
    ],
)
def test_text_queries_match_sql(spark, small, name):
    from chirpml.plans import text
    from tests.conftest import duckdb_over, normalised

    got = getattr(text, name)(spark, small).collect()
    expected = duckdb_over(small).execute(getattr(text, name.upper() + "_SQL")).fetchall()
    assert normalised(got) == normalised(expected)
