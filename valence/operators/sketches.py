"""Approximate monitoring aggregates.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``); both merge partial sketches
from every task, so a hot hour or corpus never gathers its rows in one place.

Heavy tokens use two passes. The first counts (day, token) over delivered rows
with map-side combining; a repeated delivery can only raise that count, so it
is an upper bound, and tokens whose bound is below the threshold are dropped.
There are at most (tokens per post / threshold) candidates per day, so they are
replicated to every task, and the second pass counts distinct posts exactly for
the candidates only.

Supported words are found the same way with less to keep: the first pass counts
words in a fixed number of hash buckets, whose counts are upper bounds for every
word in them, and the second counts only the words of buckets with enough support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.functions.text import tweet_tokens, window_start
from valence.operators import features
from valence.operators.scoring import distinct_status_hits
from valence.session import cut_lineage
from valence.sources.lexicon import bounded_broadcast

HOUR = 3600
DAY = 86400
CANDIDATES_BROADCAST_MAX = 5_000_000
WORD_BUCKETS = 1 << 20


def distinct_tokens_per_window(posts: DataFrame, seconds: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """window_start, statuses (exact distinct posts), distinct_tokens (estimate)."""
    keyed = posts.select("status_id", window_start("created_at", seconds).alias("window_start"), "text")
    statuses = (keyed.select("window_start", "status_id").distinct()
                .groupBy("window_start").agg(F.count(F.lit(1)).alias("statuses")))
    tokens = (keyed.select("window_start", F.explode(tweet_tokens("text")).alias("token"))
              .groupBy("window_start")
              .agg(F.approx_count_distinct("token", rsd).alias("distinct_tokens")))
    return statuses.join(tokens, "window_start").select("window_start", "statuses", "distinct_tokens")


def heavy_tokens(posts: DataFrame, share: float = 0.01, slack: float = 0.9, seconds: int = DAY) -> DataFrame:
    """day, token, posts for tokens present in at least ``share`` of the day's distinct posts."""
    keyed = posts.select("status_id", window_start("created_at", seconds).alias("day"),
                         tweet_tokens("text").alias("tokens"))
    per_day = (keyed.select("day", "status_id").distinct()
               .groupBy("day").agg(F.count(F.lit(1)).alias("day_posts")))
    exploded = keyed.select("day", "status_id", F.explode("tokens").alias("token"))
    upper = exploded.groupBy("day", "token").agg(F.count(F.lit(1)).alias("upper"))
    candidates = (upper.join(F.broadcast(per_day), "day")
                  .where(F.col("upper") >= F.lit(share * slack) * F.col("day_posts"))
                  .select("day", "token"))
    candidates = cut_lineage(candidates)
    # At most tokens-per-post / threshold candidates per day, so the table grows
    # only with the days covered; its size is checked before it is replicated.
    exact = (exploded.join(bounded_broadcast(candidates, CANDIDATES_BROADCAST_MAX), ["day", "token"], "left_semi")
             .select("day", "token", "status_id").distinct()
             .groupBy("day", "token").agg(F.count(F.lit(1)).alias("posts")))
    return (exact.join(F.broadcast(per_day), "day")
            .where(F.col("posts") >= F.lit(share) * F.col("day_posts"))
            .select("day", "token", "posts"))


def supported_document_frequency(words: DataFrame, sizes: DataFrame, buckets: int = WORD_BUCKETS) -> DataFrame:
    """corpus, word, df_pos, df_neg of the words with minimum support, without a count for every word.

    ``words`` has a corpus, label and word per training document and distinct
    word. The first pass keeps at most ``buckets`` counts per corpus, however
    many words there are.
    """
    keyed = words.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)))
    supported = cut_lineage(features.with_min_support(features.count_by_class(keyed, "corpus", "bucket"), sizes)
                            .select("corpus", "bucket"))
    candidates = keyed.join(bounded_broadcast(supported, CANDIDATES_BROADCAST_MAX), ["corpus", "bucket"], "left_semi")
    return features.min_support_words(features.count_by_class(candidates, "corpus", "word"), sizes)


def vocabulary_size(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """corpus, split, documents, tokens (exact), distinct_words (estimate)."""
    docs = tokens.groupBy("corpus", "split").agg(F.count(F.lit(1)).alias("documents"),
                                                 F.sum(F.size("tokens")).cast("long").alias("tokens"))
    words = (tokens.select("corpus", "split", F.explode("tokens").alias("word"))
             .groupBy("corpus", "split").agg(F.approx_count_distinct("word", rsd).alias("distinct_words")))
    return (docs.join(words, ["corpus", "split"], "left")
            .select("corpus", "split", "documents", "tokens",
                    F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words")))


def score_quantiles(statuses: DataFrame, lexicon: DataFrame, seconds: int = HOUR,
                    accuracy: int = 10_000) -> DataFrame:
    """window_start, length_p50, length_p95, hits_p95, hit_share over distinct English posts.

    Lengths are computed per delivered row and de-duplicated on narrow rows
    (copies are identical); hits come from the de-duplicated lexicon hits.
    """
    en = statuses.where(F.col("lang") == "en")
    base = (en.select("status_id", window_start("created_at", seconds).alias("window_start"),
                      F.size(tweet_tokens("text")).cast("long").alias("length"))
            .dropDuplicates(["status_id"]))
    hits = (distinct_status_hits(en.select("status_id", "text"), lexicon, [])
            .groupBy("status_id").agg(F.count(F.lit(1)).alias("hits")))
    per_post = base.join(hits, "status_id", "left").select(
        "window_start", "length", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
    q = per_post.groupBy("window_start").agg(
        F.percentile_approx("length", [0.5, 0.95], accuracy).alias("lq"),
        F.percentile_approx("hits", 0.95, accuracy).alias("hits_p95"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_share"))
    return q.select("window_start", F.col("lq")[0].alias("length_p50"), F.col("lq")[1].alias("length_p95"),
                    "hits_p95", "hit_share")
