"""Approximate jobs against exact answers computed in DuckDB, within their stated error bounds."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from conftest import assert_same, data_dir, duck
from valence.plans import sketch_jobs as K
from valence.plans import status_jobs as J

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]

_EN_TOKENS = f"""
WITH st AS (SELECT status_id, any_value(created_at) AS created_at, any_value(text) AS text
            FROM statuses WHERE lang = 'en' GROUP BY status_id)
SELECT status_id, epoch(created_at)::BIGINT AS sec, list_distinct({J._tokens_sql('text')}) AS tokens FROM st
"""


def _utc(sec: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tokens_hourly(spark, folder):
    tables = data_dir(folder)
    posts = duck(tables).sql(_EN_TOKENS).fetchall()
    statuses, words = collections.Counter(), collections.defaultdict(set)
    for _, sec, toks in posts:
        hour = _utc(sec - sec % 3600)
        statuses[hour] += 1
        words[hour].update(toks)
    got = {r["window_start"]: r for r in K.approx_distinct_tokens_hourly(spark, tables).collect()}
    assert set(got) == set(statuses)
    for hour, r in got.items():
        assert r["statuses"] == statuses[hour]
        assert abs(r["distinct_tokens"] - len(words[hour])) <= 0.05 * len(words[hour])


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_tokens(spark, folder):
    tables = data_dir(folder)
    posts = duck(tables).sql(_EN_TOKENS).fetchall()
    per_day, counts = collections.Counter(), collections.Counter()
    for _, sec, toks in posts:
        day = _utc(sec - sec % 86400)
        per_day[day] += 1
        for t in set(toks):
            counts[(day, t)] += 1
    got = {(r["day"], r["token"]): r["posts"] for r in K.approx_heavy_tokens(spark, tables).collect()}
    for (day, tok), c in counts.items():
        p = per_day[day]
        if c >= 0.01 * p:
            assert (day, tok) in got
        if c < 0.009 * p:
            assert (day, tok) not in got
    for key, n in got.items():
        assert abs(n - counts[key]) <= 0.001 * per_day[key[0]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_vocabulary_size(spark, folder):
    from valence.plans import corpus_jobs as C
    tables = data_dir(folder)
    exact = duck(tables).sql(f"""
        WITH {C._DOCS_CTE}
        SELECT corpus, split, count(*) AS documents, sum(len(tokens)) AS tokens,
               (SELECT count(DISTINCT w) FROM (SELECT unnest(t2.tokens) AS w FROM tok t2
                WHERE t2.corpus = tok.corpus AND t2.split = tok.split)) AS distinct_words
        FROM tok GROUP BY corpus, split""").fetchall()
    want = {(c, s): (d, t, w) for c, s, d, t, w in exact}
    got = {(r["corpus"], r["split"]): r for r in K.approx_vocabulary_size(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (d, t, w) in want.items():
        assert got[key]["documents"] == d and got[key]["tokens"] == t
        assert abs(got[key]["distinct_words"] - w) <= 0.02 * w


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_quantiles(spark, folder):
    tables = data_dir(folder)
    con = duck(tables)
    rows = con.sql(f"""
        WITH base AS ({J.LEXICON_SCORES_SQL}),
             toks AS ({_EN_TOKENS})
        SELECT toks.sec, len(toks.tokens) AS length, base.positive + base.negative AS hits
        FROM toks JOIN base USING (status_id)""").fetchall()
    by_hour = collections.defaultdict(list)
    for sec, length, hits in rows:
        by_hour[_utc(sec - sec % 3600)].append((length, hits))

    def rank_ok(values, v, q):
        s = sorted(values)
        n = len(s)
        ranks = [i + 1 for i, x in enumerate(s) if x == v]
        return ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

    got = {r["window_start"]: r for r in K.approx_score_quantiles(spark, tables).collect()}
    assert set(got) == set(by_hour)
    for hour, r in got.items():
        lengths = [x[0] for x in by_hour[hour]]
        hits = [x[1] for x in by_hour[hour]]
        assert rank_ok(lengths, r["length_p50"], 0.5)
        assert rank_ok(lengths, r["length_p95"], 0.95)
        assert rank_ok(hits, r["hits_p95"], 0.95)
        assert r["hit_share"] == pytest.approx(sum(h > 0 for h in hits) / len(hits))


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_frequency_candidates(spark, folder):
    tables = data_dir(folder)
    assert_same(K.approx_document_frequency(spark, tables), duck(tables), K.APPROX_DOCUMENT_FREQUENCY_SQL)
