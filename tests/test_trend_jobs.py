"""Rising topics and deliveries equal their SQL statements, and deliveries do not depend on how posts are split into batches."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT, assert_same, duck, spark_rows
from valence.operators import filters
from valence.plans import stream_jobs, trend_jobs
from valence.sources import tables as T


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, name):
    folder = os.path.join(DATA_ROOT, name)
    assert_same(trend_jobs.trending_topics(spark, folder), duck(folder), trend_jobs.TRENDING_TOPICS_SQL)
    assert_same(trend_jobs.subscription_delivery(spark, folder), duck(folder), trend_jobs.SUBSCRIPTION_DELIVERY_SQL)


@pytest.fixture(scope="module")
def split_tables(spark, scratch):
    """The posts in several files, copies of a post apart, with one more copy of a post from weeks before."""
    source, target = os.path.join(DATA_ROOT, "sf0.01"), os.path.join(scratch, "split")
    posts = T.statuses(spark, source)
    old = posts.where("lang = 'en' and text is not null").orderBy("status_id").limit(1).withColumn(
        "created_at", F.col("created_at") - F.expr("interval 30 days")).withColumn("status_id", F.lit(1).cast("long"))
    posts.union(old).union(old).repartition(4).write.parquet(f"{target}/statuses.parquet")
    for name in ("subscriptions", "lexicon_entries"):
        T.read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    return target


def test_batches_do_not_matter(spark, split_tables, scratch):
    def run(**options):
        return spark_rows(trend_jobs.subscription_delivery(spark, split_tables, **options))

    work = os.path.join(scratch, "delivery")
    assert run() == run(work=work, max_files_per_trigger=1) == run(work=work)
    sent = spark.read.parquet(f"{work}/records").count()
    assert sent == sum(row[2] for row in run(work=work))


def test_late_posts_count_once(spark, split_tables):
    from valence.plans.status_jobs import english_polarity_windows
    got = stream_jobs.stream_status_polarity_windows(spark, split_tables, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(english_polarity_windows(spark, split_tables))


def test_index_finds_what_plain_tests_find(spark):
    """Boxes of all sizes, on edges and turned round, and odd word and language lists."""
    boxes = [None, (-180.0, -90.0, 180.0, 90.0), (0.0, 0.0, 0.0, 0.0), (10.0, 20.0, 10.3, 20.1), (5.0, 5.0, -5.0, 9.0), (-180.0, 60.0, -179.99, 90.0)]
    lists = [(None, None), (["en"], None), (["en", "es", None], ["Sun", "rain"]), (None, []), ([], None)]
    subs = [(i * 10 + j, f"t{j}", languages, box, track, True) for i, box in enumerate(boxes) for j, (languages, track) in enumerate(lists)]
    subs_frame = spark.createDataFrame([*subs, (999, "off", None, None, None, False)],
        "sub_id long, topic string, languages array<string>, bbox struct<west: double, south: double, east: double, north: double>, track array<string>, active boolean")
    points = [(None, None), (0.0, 0.0), (180.0, 90.0), (-180.0, 90.0), (10.3, 20.1), (10.1, 20.05), (200.0, 0.0)]
    posts = [(i * 100 + j * 10 + k, lang, text, *point) for i, lang in enumerate(["en", "es", None]) for j, text in enumerate(["the SUN rain", "sunny", None])
             for k, point in enumerate(points)]
    got = filters.subscription_match(spark.createDataFrame(posts * 2, "status_id long, lang string, text string, lon double, lat double"), subs_frame)

    def passes(post, sub):
        _, lang, text, lon, lat = post
        _, _, languages, box, track, _ = sub
        return ((languages is None or lang is not None and lang in languages)
                and (box is None or lon is not None and box[0] <= lon <= box[2] and box[1] <= lat <= box[3])
                and (track is None or bool({w.lower() for w in track} & set((text or "").lower().split(" ")))))

    assert sorted((r.sub_id, r.status_id) for r in got.collect()) == sorted((s[0], p[0]) for s in subs for p in posts if passes(p, s))
