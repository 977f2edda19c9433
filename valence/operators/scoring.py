"""Lexicon scoring of posts and per-window polarity counts.

A post's score per polarity is the number of its distinct tokens that are
words of that polarity's list. Tokens are exploded and matched with an equi-join
against the lexicon (replicated to every task when its size is checked to be
small), so each token costs one hash probe instead of a scan of the word list.

Repeated deliveries of a post are identical rows. Instead of shuffling post
texts to remove them, the small (post, polarity, word) hit rows are
de-duplicated with map-side partial aggregation, which also keeps one post
delivered very many times from overloading a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valence.functions.text import tweet_tokens, window_end, window_start
from valence.operators.ordering import bucketed_running_sum
from valence.sources.lexicon import POLARITIES, bounded_broadcast

ENGLISH = "en"


def dedup_statuses(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status_id (copies are identical rows), keeping ``columns``."""
    cols = columns if columns is not None else [c for c in statuses.columns if c != "status_id"]
    return statuses.select("status_id", *cols).dropDuplicates(["status_id"])


def lexicon_hits(posts: DataFrame, lexicon: DataFrame, keep: list[str],
                 tokens_col: str = "tokens") -> DataFrame:
    """(keep..., polarity, word) for every token of a post that is a lexicon word.

    ``tokens_col`` holds distinct tokens per post, so a word hits a post once.
    """
    words = bounded_broadcast(lexicon.select("word", "polarity"))
    return (posts.select(*keep, F.explode(tokens_col).alias("word"))
            .join(words, "word")
            .select(*keep, "polarity", "word"))


def _polarity_counts(hits: DataFrame, key: str) -> DataFrame:
    return hits.groupBy(key).agg(
        F.count_if(F.col("polarity") == "positive").alias("positive"),
        F.count_if(F.col("polarity") == "negative").alias("negative"))


def distinct_status_hits(statuses: DataFrame, lexicon: DataFrame, keep: list[str]) -> DataFrame:
    """Hits of each status counted once, however many times it was delivered."""
    posts = statuses.select("status_id", *[c for c in keep if c != "status_id"],
                            tweet_tokens("text").alias("tokens"))
    cols = ["status_id", *[c for c in keep if c != "status_id"]]
    return lexicon_hits(posts, lexicon, cols).dropDuplicates(["status_id", "polarity", "word"])


def lexicon_scores(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """status_id, created_at, lang, positive, negative for every distinct post."""
    base = dedup_statuses(statuses, ["created_at", "lang"])
    counts = _polarity_counts(distinct_status_hits(statuses, lexicon, ["status_id"]), "status_id")
    return (base.join(counts, "status_id", "left")
            .select("status_id", "created_at", "lang",
                    F.coalesce("positive", F.lit(0)).cast("long").alias("positive"),
                    F.coalesce("negative", F.lit(0)).cast("long").alias("negative")))


def polarity_unpivot(scores: DataFrame, keep: list[str]) -> DataFrame:
    """Two rows per scored row, one per polarity, zeros included."""
    pairs = F.array(*[F.struct(F.lit(p).alias("polarity"), F.col(p).cast("long").alias("n"))
                      for p in POLARITIES])
    return (scores.select(*keep, F.explode(pairs).alias("_p"))
            .select(*keep, "_p.polarity", "_p.n"))


def window_counts(statuses: DataFrame, lexicon: DataFrame, seconds: int = 10,
                  language: str | None = ENGLISH) -> DataFrame:
    """window_start, positive, negative per tumbling window of created_at.

    One row per window holding at least one status of ``language`` (all
    statuses when None); windows without hits have zeros.
    """
    posts = statuses
    if language is not None:
        posts = posts.where(F.col("lang") == language)
    posts = posts.select("status_id", window_start("created_at", seconds).alias("window_start"), "text")
    hits = distinct_status_hits(posts, lexicon, ["window_start"])
    counts = _polarity_counts(hits, "window_start")
    windows = posts.groupBy("window_start").agg(F.count(F.lit(1)).alias("_rows"))
    return (windows.join(counts, "window_start", "left")
            .select("window_start",
                    F.coalesce("positive", F.lit(0)).cast("long").alias("positive"),
                    F.coalesce("negative", F.lit(0)).cast("long").alias("negative")))


def polarity_windows(statuses: DataFrame, lexicon: DataFrame, seconds: int = 10,
                     language: str | None = ENGLISH) -> DataFrame:
    """window_start, window_end, polarity, n: two rows per non-empty window."""
    wide = window_counts(statuses, lexicon, seconds, language)
    return (polarity_unpivot(wide, ["window_start"])
            .select("window_start", window_end("window_start", seconds).alias("window_end"),
                    "polarity", "n"))


def polarity_by_language(statuses: DataFrame, lexicon: DataFrame, seconds: int = 3600) -> DataFrame:
    """lang, window_start, statuses, positive, negative per language and window."""
    scores = lexicon_scores(statuses, lexicon)
    return (scores.groupBy("lang", window_start("created_at", seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.sum("positive").cast("long").alias("positive"),
                 F.sum("negative").cast("long").alias("negative")))


def lexicon_word_hits(statuses: DataFrame, lexicon: DataFrame, language: str | None = ENGLISH) -> DataFrame:
    """polarity, word, posts: distinct posts containing each lexicon word."""
    posts = statuses if language is None else statuses.where(F.col("lang") == language)
    hits = distinct_status_hits(posts.select("status_id", "text"), lexicon, [])
    return hits.groupBy("polarity", "word").agg(F.count(F.lit(1)).alias("posts"))


def top_windows(windows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windows with the largest n per polarity; ties go to the earlier window.

    Spark keeps only the top ``k`` rows per polarity in each task before the
    shuffle, so the ranking never gathers every window in one place.
    """
    w = Window.partitionBy("polarity").orderBy(F.col("n").desc(), F.col("window_start").asc())
    return (windows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("polarity", F.col("rank").cast("int").alias("rank"), "window_start", "n"))


def running_totals(windows: DataFrame) -> DataFrame:
    """window_start, polarity, n, total: cumulative n per polarity over time.

    Sums run per day in parallel and are shifted by the totals of earlier days.
    """
    day = F.floor(F.unix_seconds("window_start") / 86400).cast("long")
    return (bucketed_running_sum(windows, ["polarity"], "window_start", "n", day, "total")
            .select("window_start", "polarity", "n", "total"))


def polarity_series(window_wide: DataFrame, seconds: int) -> DataFrame:
    """step, window_start, positive, negative from the first to the last window, gaps as zeros."""
    spark = window_wide.sparkSession
    bounds = window_wide.agg(F.min(F.unix_micros("window_start")).alias("lo"),
                             F.max(F.unix_micros("window_start")).alias("hi")).first()
    schema = "step bigint, window_start timestamp, positive bigint, negative bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    width = int(seconds) * 1_000_000
    n_steps = (bounds["hi"] - bounds["lo"]) // width + 1
    steps = spark.range(0, n_steps).select(
        F.col("id").alias("step"),
        F.timestamp_micros(F.lit(bounds["lo"]) + F.col("id") * F.lit(width)).alias("window_start"))
    return (steps.join(window_wide, "window_start", "left")
            .select("step", "window_start",
                    F.coalesce("positive", F.lit(0)).cast("long").alias("positive"),
                    F.coalesce("negative", F.lit(0)).cast("long").alias("negative")))


def heavy_account_share(statuses: DataFrame, lexicon: DataFrame, top: int = 10,
                        seconds: int = 3600, language: str | None = ENGLISH) -> DataFrame:
    """Per window: how much of the posts and lexicon hits the ``top`` busiest accounts wrote.

    Accounts are ranked by distinct posts in the window (ties to the smaller
    user_id). The ranking keeps only ``top`` rows per window in each task
    before its shuffle, and the per-account counts it ranks are pre-aggregated,
    so one account writing a large share of all rows is one row per window.
    """
    posts = statuses if language is None else statuses.where(F.col("lang") == language)
    base = dedup_statuses(posts, ["created_at", "user_id"])
    hits = (distinct_status_hits(posts, lexicon, ["status_id"])
            .groupBy("status_id").agg(F.count(F.lit(1)).alias("hits")))
    keyed = (base.join(hits, "status_id", "left")
             .select(window_start("created_at", seconds).alias("window_start"), "user_id",
                     F.coalesce("hits", F.lit(0)).alias("hits")))
    per_user = keyed.groupBy("window_start", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("hits").alias("hits"))
    rank = Window.partitionBy("window_start").orderBy(F.col("posts").desc(), F.col("user_id").asc())
    top_users = (per_user.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= top)
                 .groupBy("window_start").agg(F.sum("posts").alias("top_posts"), F.sum("hits").alias("top_hits")))
    totals = per_user.groupBy("window_start").agg(F.sum("posts").alias("statuses"), F.sum("hits").alias("hits"))
    return (totals.join(top_users, "window_start")
            .select("window_start",
                    F.col("statuses").cast("long").alias("statuses"),
                    F.col("top_posts").cast("long").alias("top_posts"),
                    (F.col("top_posts") / F.col("statuses")).alias("top_post_share"),
                    F.col("hits").cast("long").alias("hits"),
                    F.col("top_hits").cast("long").alias("top_hits"),
                    F.when(F.col("hits") > 0, F.col("top_hits") / F.col("hits")).alias("top_hit_share")))


def label_agreement(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """corpus, split, documents, scored, agree, agreement for labelled documents.

    Each document is scored like a post (distinct positive minus distinct
    negative lexicon words); a non-zero score predicts pos or neg, and agree
    counts predictions equal to the label. agreement is agree / scored, null
    when nothing scored.
    """
    posts = docs.select(F.col("doc_id").alias("status_id"), "corpus", "split", "label", "text")
    hits = distinct_status_hits(posts, lexicon, [])
    counts = _polarity_counts(hits, "status_id")
    scored = (posts.select("status_id", "corpus", "split", "label")
              .join(counts, "status_id", "left")
              .select("corpus", "split", "label",
                      (F.coalesce("positive", F.lit(0)) - F.coalesce("negative", F.lit(0))).alias("score")))
    predicted = F.when(F.col("score") > 0, 1).when(F.col("score") < 0, 0)
    out = scored.groupBy("corpus", "split").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(predicted).alias("scored"),
        F.count_if(predicted == F.col("label")).alias("agree"))
    return out.withColumn("agreement", F.when(F.col("scored") > 0, F.col("agree") / F.col("scored")))
