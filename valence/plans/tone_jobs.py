"""Jobs that watch how posts sound: hours that depart from the day before, and words the lists lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.text import tweet_tokens
from valence.operators.scoring import lexicon_hits
from valence.plans.status_jobs import HOURLY_POLARITY_WINDOWS_SQL, hourly_polarity_windows
from valence.session import cut_lineage
from valence.sources import tables as T
from valence.sources.lexicon import POLARITIES, bounded_broadcast, load_lexicon

BASE_HOURS = 24
SMOOTHING = 0.01


def polarity_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour with English posts, and how far its share of negative words departs from the 24 hours before.

    ``z`` is the statistic of a two-sample test of proportions, above zero when
    the hour is more negative. It is null where either side has no words or all
    words have one polarity. Each hour is added to the 24 that follow it, so no
    task sees the whole series.
    """
    counts = [F.sum(F.when(F.col("polarity") == p, F.col("n")).otherwise(0)).alias(p) for p in POLARITIES]
    hours = cut_lineage(hourly_polarity_windows(spark, tables_dir).groupBy("window_start").agg(*counts))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(BASE_HOURS)), lambda k: F.timestamp_micros(F.unix_micros("window_start") + k * 3_600_000_000)))
    base = hours.select(later.alias("window_start"), *POLARITIES).groupBy("window_start").agg(*(F.sum(p).alias(f"base_{p}") for p in POLARITIES))
    both = hours.join(base, "window_start", "left").fillna(0, ["base_positive", "base_negative"])
    n1, n0 = F.col("positive") + F.col("negative"), F.col("base_positive") + F.col("base_negative")
    p = (F.col("negative") + F.col("base_negative")) / F.nullif(n1 + n0, F.lit(0))
    z = (F.col("negative") / F.nullif(n1, F.lit(0)) - F.col("base_negative") / F.nullif(n0, F.lit(0))) / F.sqrt(
        p * (1 - p) * (1 / F.nullif(n1, F.lit(0)) + 1 / F.nullif(n0, F.lit(0))))
    return both.select("window_start", "positive", "negative", "base_positive", "base_negative", F.when((p > 0) & (p < 1), z).alias("z"))


POLARITY_SHIFTS_SQL = f"""
WITH hours AS (SELECT window_start, CAST(sum(n) FILTER (WHERE polarity = 'positive') AS BIGINT) AS positive,
                      CAST(sum(n) FILTER (WHERE polarity = 'negative') AS BIGINT) AS negative
               FROM ({HOURLY_POLARITY_WINDOWS_SQL}) GROUP BY window_start),
based AS (SELECT h.window_start, h.positive, h.negative, CAST(coalesce(sum(b.positive), 0) AS BIGINT) AS base_positive,
                 CAST(coalesce(sum(b.negative), 0) AS BIGINT) AS base_negative
          FROM hours h LEFT JOIN hours b ON b.window_start < h.window_start AND b.window_start >= h.window_start - INTERVAL 24 HOUR
          GROUP BY ALL),
shares AS (SELECT *, positive + negative AS n1, base_positive + base_negative AS n0,
                  (negative + base_negative) / nullif(positive + negative + base_positive + base_negative, 0) AS p FROM based)
SELECT window_start, positive, negative, base_positive, base_negative,
       CASE WHEN n1 > 0 AND n0 > 0 AND p > 0 AND p < 1
            THEN (negative / n1 - base_negative / n0) / sqrt(p * (1 - p) * (1 / n1 + 1 / n0)) END AS z
FROM shares
"""


def lexicon_expansion(spark: SparkSession, tables_dir: str, min_posts: int = 5) -> DataFrame:
    """Tokens of English posts that no word list has, and whether they keep company with positive or negative words.

    Posts with equal texts count once. ``orientation`` is the log2 ratio of the
    shares of positive and of negative posts that contain the token, each count
    raised by 0.01; above zero the token leans positive.
    """
    lexicon = load_lexicon(T.lexicon_entries(spark, tables_dir))
    texts = T.statuses(spark, tables_dir).where("lang = 'en' and text is not null").select("text").distinct()
    posts = cut_lineage(texts.select(F.monotonically_increasing_id().alias("post"), tweet_tokens("text").alias("tokens")))
    found = [F.count_if(F.col("polarity") == p) > 0 for p in POLARITIES]
    tone = cut_lineage(lexicon_hits(posts, lexicon, ["post"]).groupBy("post").agg(*(f.alias(p) for f, p in zip(found, POLARITIES))))
    positive, negative = tone.agg(*(F.count_if(p) for p in POLARITIES)).first()
    tokens = posts.join(tone, "post", "left").select(*POLARITIES, F.explode("tokens").alias("token")).where("token <> ''")
    unlisted = tokens.join(bounded_broadcast(lexicon.select(F.col("word").alias("token")).distinct()), "token", "left_anti")
    counts = unlisted.groupBy("token").agg(F.count("*").alias("posts"), *(F.count_if(p).alias(f"with_{p}") for p in POLARITIES))
    ratio = ((F.col("with_positive") + SMOOTHING) * (negative + SMOOTHING)) / ((F.col("with_negative") + SMOOTHING) * (positive + SMOOTHING))
    return counts.where(F.col("posts") >= min_posts).withColumn("orientation", F.log2(ratio))


LEXICON_EXPANSION_SQL = """
WITH lex AS (SELECT DISTINCT polarity, word FROM lexicon_entries
             WHERE word <> '' AND NOT starts_with(word, ';') AND polarity IN ('positive', 'negative')),
posts AS (SELECT row_number() OVER () AS post, list_distinct(string_split(lower(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g')), ' ')) AS tokens
          FROM (SELECT DISTINCT text FROM statuses WHERE lang = 'en' AND text IS NOT NULL)),
words AS (SELECT post, unnest(tokens) AS token FROM posts),
tone AS (SELECT post, bool_or(polarity = 'positive') AS pos, bool_or(polarity = 'negative') AS neg
         FROM words JOIN lex ON word = token GROUP BY post),
totals AS (SELECT count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE neg) AS n FROM tone),
counts AS (SELECT token, count(*) AS posts, count(*) FILTER (WHERE pos) AS with_positive, count(*) FILTER (WHERE neg) AS with_negative
           FROM words LEFT JOIN tone USING (post) WHERE token <> '' AND token NOT IN (SELECT word FROM lex) GROUP BY token)
SELECT token, posts, with_positive, with_negative,
       log2((with_positive + 0.01) * (n + 0.01) / ((with_negative + 0.01) * (p + 0.01))) AS orientation
FROM counts, totals WHERE posts >= 5
"""
