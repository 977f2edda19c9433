"""Tone shifts and proposed words equal their SQL statements, and follow the word lists when these are swapped."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT, assert_same, duck
from valence.plans import tone_jobs
from valence.sources import tables as T


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, name):
    folder = os.path.join(DATA_ROOT, name)
    assert_same(tone_jobs.polarity_shifts(spark, folder), duck(folder), tone_jobs.POLARITY_SHIFTS_SQL)
    assert_same(tone_jobs.lexicon_expansion(spark, folder), duck(folder), tone_jobs.LEXICON_EXPANSION_SQL)


def test_swapped_lists_flip_every_sign(spark, scratch):
    tables, swapped = os.path.join(DATA_ROOT, "sf0.01"), os.path.join(scratch, "swapped")
    other = F.when(F.col("polarity") == "positive", "negative").otherwise("positive")
    T.lexicon_entries(spark, tables).withColumn("polarity", other).write.parquet(f"{swapped}/lexicon_entries.parquet")
    T.statuses(spark, tables).write.parquet(f"{swapped}/statuses.parquet")
    for job, key, value in ((tone_jobs.polarity_shifts, "window_start", "z"), (tone_jobs.lexicon_expansion, "token", "orientation")):
        one, two = ({r[key]: r[value] for r in job(spark, folder).collect()} for folder in (tables, swapped))
        assert one.keys() == two.keys()
        assert all(x == two[k] if x is None else abs(x + two[k]) < 1e-9 for k, x in one.items())
