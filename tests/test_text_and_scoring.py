"""Small worked cases for tokenisers and lexicon scoring, and property tests of both tokenisers."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valence.functions.text import corpus_tokens, tweet_tokens
from valence.operators import scoring
from valence.plans import status_jobs as J

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# (second, text, positive, negative): invented posts covering repeats, punctuation,
# newlines, non-ASCII letters, the window boundary, empty text and double spaces.
POSTS = [
    (0, "Good good GOOD", 1, 0),
    (1, "good, not bad", 0, 1),
    (5, "love\nhate", 0, 0),
    (9, "I love it but hate that", 1, 1),
    (10, "lo❤ve gréat", 1, 0),
    (12, "", 0, 0),
    (19, "great  bad", 1, 1),
    (30, "#love @good", 0, 0),
    (39, "good great love", 3, 0),
]
POSITIVE = ["good", "great", "love"]
NEGATIVE = ["bad", "hate", "awful"]


@pytest.fixture(scope="module")
def example_tables(spark, scratch):
    folder = os.path.join(scratch, "scoring_example")
    statuses = [(i + 1, T0 + dt.timedelta(seconds=s), 7, "en", text, None, None)
                for i, (s, text, _, _) in enumerate(POSTS)]
    statuses.append((1, T0, 7, "en", "Good good GOOD", None, None))  # a repeated delivery
    spark.createDataFrame(statuses, "status_id bigint, created_at timestamp, user_id bigint, lang string, "
                          "text string, lon double, lat double") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "statuses.parquet"))
    entries = [(i + 1, "positive", i + 1, w) for i, w in enumerate([";; list", ""] + POSITIVE + ["good"])]
    entries += [(100 + i, "negative", i + 1, w) for i, w in enumerate(NEGATIVE + ["Bad", "hate "])]
    spark.createDataFrame(entries, "entry_id bigint, polarity string, line_no int, word string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "lexicon_entries.parquet"))
    return folder


def test_example_scores(spark, example_tables):
    got = {r["status_id"]: (r["positive"], r["negative"])
           for r in J.lexicon_scores(spark, example_tables).collect()}
    assert got == {i + 1: (p, n) for i, (_, _, p, n) in enumerate(POSTS)}


def test_example_windows_series_and_totals(spark, example_tables):
    wins = {(r["window_start"], r["polarity"]): r["n"]
            for r in J.english_polarity_windows(spark, example_tables).collect()}
    def at(s):
        return T0 + dt.timedelta(seconds=s)
    assert wins == {(at(0), "positive"): 2, (at(0), "negative"): 2,
                    (at(10), "positive"): 2, (at(10), "negative"): 1,
                    (at(30), "positive"): 3, (at(30), "negative"): 0}
    series = [(r["step"], r["positive"], r["negative"])
              for r in J.polarity_series(spark, example_tables).orderBy("step").collect()]
    assert series == [(0, 2, 2), (1, 2, 1), (2, 0, 0), (3, 3, 0)]
    totals = {(r["window_start"], r["polarity"]): r["total"]
              for r in J.running_totals(spark, example_tables).collect()}
    assert totals[(at(30), "positive")] == 7 and totals[(at(30), "negative")] == 3
    assert totals[(at(10), "positive")] == 4 and totals[(at(10), "negative")] == 3


def test_empty_word_in_a_given_lexicon_counts(spark, example_tables):
    """Loading drops blank lines, but a lexicon passed in with '' matches empty tokens."""
    statuses = spark.read.parquet(os.path.join(example_tables, "statuses.parquet"))
    lex = spark.createDataFrame([("positive", w) for w in POSITIVE + [""]] +
                                [("negative", w) for w in NEGATIVE], "polarity string, word string")
    got = {r["status_id"]: r["positive"] for r in scoring.lexicon_scores(statuses, lex).collect()}
    assert got[6] == 1      # empty text
    assert got[7] == 2      # "great  bad"


def test_corpus_token_examples(spark):
    rows = [("  The MOVIE is\tGreat!  ",), ("ok no",), ("",), ("ée ÉTÉ",), ("fun fun",),
            ("a\rb carriage\rreturn",)]
    df = spark.createDataFrame(rows, "text string").select(corpus_tokens("text").alias("t"))
    assert [r["t"] for r in df.collect()] == [
        ["the", "movie", "great!"], [], [], ["ée", "ÉtÉ"], ["fun", "fun"],
        ["carriage", "return"]]


def py_tweet_tokens(text):
    ascii_only = "".join(ch for ch in (text or "") if ord(ch) < 128)
    return list(dict.fromkeys(ascii_only.lower().split(" ")))


def py_corpus_tokens(text):
    folded = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return [w for w in re.split(r"[\t\n\x0b\x0c\r ]+", folded) if len(w.encode("utf-8")) >= 3]


ALPHABET = st.sampled_from(list("aAbBzZ  \t\n\r\x0b\x0c,.#@!") + ["é", "É", "❤", "日",
                                                                   "\U0001F600", "ß"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=30)), min_size=40, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_tokenisers_match_byte_level_definitions(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = df.select("i", tweet_tokens("text").alias("a"), corpus_tokens("text").alias("b")).collect()
    for r in got:
        assert r["a"] == py_tweet_tokens(texts[r["i"]])
        assert r["b"] == py_corpus_tokens(texts[r["i"]])


def test_tokens_never_empty_and_lowercase(spark):
    df = spark.createDataFrame([("",), (None,), ("   ",)], "text string")
    assert [r["t"] for r in df.select(tweet_tokens("text").alias("t")).collect()] == [[""], [""], [""]]
    assert df.select(F.size(tweet_tokens("text"))).collect()[0][0] == 1
