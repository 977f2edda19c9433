"""Post-side jobs against their SQL statements, on a scale-factor folder and on the odd-rows folder."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_dir, duck
from valence.plans import status_jobs as J

CASES = [
    ("english_polarity_windows", J.english_polarity_windows, J.ENGLISH_POLARITY_WINDOWS_SQL),
    ("hourly_polarity_windows", J.hourly_polarity_windows, J.HOURLY_POLARITY_WINDOWS_SQL),
    ("lexicon_scores", J.lexicon_scores, J.LEXICON_SCORES_SQL),
    ("polarity_unpivot", J.polarity_unpivot, J.POLARITY_UNPIVOT_SQL),
    ("lexicon_word_hits", J.lexicon_word_hits, J.LEXICON_WORD_HITS_SQL),
    ("polarity_by_language", J.polarity_by_language, J.POLARITY_BY_LANGUAGE_SQL),
    ("top_polarity_windows", J.top_polarity_windows, J.TOP_POLARITY_WINDOWS_SQL),
    ("running_totals", J.running_totals, J.RUNNING_TOTALS_SQL),
    ("polarity_series", J.polarity_series, J.POLARITY_SERIES_SQL),
    ("ascii_strip", J.ascii_strip_job, J.ASCII_STRIP_SQL),
    ("tweet_tokens", J.tweet_tokens_job, J.TWEET_TOKENS_SQL),
    ("lexicon_load", J.lexicon_load, J.LEXICON_LOAD_SQL),
    ("lexicon_overlap", J.lexicon_overlap, J.LEXICON_OVERLAP_SQL),
    ("status_dedup", J.status_dedup, J.STATUS_DEDUP_SQL),
    ("language_filter", J.language_filter, J.LANGUAGE_FILTER_SQL),
    ("bbox_filter", J.bbox_filter, J.BBOX_FILTER_SQL),
    ("keyword_filter", J.keyword_filter, J.KEYWORD_FILTER_SQL),
    ("status_validation", J.status_validation, J.STATUS_VALIDATION_SQL),
    ("subscription_match", J.subscription_match, J.SUBSCRIPTION_MATCH_SQL),
    ("message_encode", J.message_encode, J.MESSAGE_ENCODE_SQL),
    ("status_publish", J.status_publish, J.STATUS_PUBLISH_SQL),
    ("message_validation", J.message_validation, J.MESSAGE_VALIDATION_SQL),
    ("account_polarity_share", J.account_polarity_share, J.ACCOUNT_POLARITY_SHARE_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = data_dir(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_flagship_totals_match_scores(spark):
    """Window totals per polarity equal the summed scores of English posts."""
    from pyspark.sql import functions as F
    tables = data_dir("sf0.001")
    win = J.english_polarity_windows(spark, tables).groupBy("polarity").agg(F.sum("n").alias("n"))
    scores = J.lexicon_scores(spark, tables).where("lang = 'en'").agg(
        F.sum("positive").alias("p"), F.sum("negative").alias("q")).first()
    totals = {r["polarity"]: r["n"] for r in win.collect()}
    assert totals == {"positive": scores["p"], "negative": scores["q"]}
