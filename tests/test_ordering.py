"""Bucketed positions and running sums equal a plain sort, however the keys cluster."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from valence.operators.ordering import (
    bucketed_row_number,
    bucketed_running_sum,
    hash_bucket,
    uniform_hash,
    with_quantile_bucket,
)


def test_positions_with_clustered_ids(spark):
    rng = random.Random(5)
    ids = list(range(1, 2001)) + [10 ** 12 + i for i in range(7)] + [-(10 ** 9)]
    rows = [(i, "a" if rng.random() < 0.7 else "b") for i in ids]
    df = spark.createDataFrame(rows, "doc_id bigint, grp string")
    keyed = with_quantile_bucket(df, "doc_id", "_b", buckets=16)
    got = {(r["grp"], r["doc_id"]): r["position"]
           for r in bucketed_row_number(keyed, ["grp"], ["doc_id"], F.col("_b"), "position").collect()}
    want = {}
    for g in ("a", "b"):
        for pos, d in enumerate(sorted(d for d, gg in rows if gg == g)):
            want[(g, d)] = pos
    assert got == want


def test_hash_order_is_a_permutation(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "doc_id").withColumn("grp", F.lit("c"))
    keyed = df.withColumn("_h", uniform_hash(F.col("doc_id"), seed=3))
    ranks = [r["rank"] for r in bucketed_row_number(keyed, ["grp"], ["_h", "doc_id"],
                                                   hash_bucket(F.col("_h"), 64), "rank").collect()]
    assert sorted(ranks) == list(range(5000))


def test_running_sum_matches_cumulative_sum(spark):
    rng = random.Random(9)
    rows = [(g, t, rng.randint(0, 9)) for g in ("p", "q") for t in range(0, 3000, 7)]
    df = spark.createDataFrame(rows, "grp string, t bigint, n bigint")
    got = {(r["grp"], r["t"]): r["total"]
           for r in bucketed_running_sum(df, ["grp"], "t", "n", F.floor(F.col("t") / 500), "total").collect()}
    want, acc = {}, {}
    for g, t, n in sorted(rows):
        acc[g] = acc.get(g, 0) + n
        want[(g, t)] = acc[g]
    assert got == want
