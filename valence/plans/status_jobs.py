"""Jobs over posts, word lists and broker records.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.text import ascii_strip, tweet_tokens
from valence.operators import filters, quality, scoring
from valence.session import work_dir
from valence.sources import tables as T
from valence.sources.lexicon import load_lexicon
from valence.sources.messages import DEFAULT_TOPIC, decode_messages, encode_statuses, write_kafka, write_record_folder


def _lexicon(spark, tables_dir):
    return load_lexicon(T.lexicon_entries(spark, tables_dir))


# --- shared SQL pieces ----------------------------------------------------

def _tokens_sql(text: str) -> str:
    return (f"string_split(lower(regexp_replace(coalesce({text}, ''), '[^\\x00-\\x7F]', '', 'g')), ' ')")


LEXICON_SQL = """
SELECT DISTINCT polarity, word FROM lexicon_entries
WHERE word <> '' AND NOT starts_with(word, ';') AND polarity IN ('positive', 'negative')
"""

_STATUS_CTE = """
st AS (SELECT status_id, any_value(created_at) AS created_at, any_value(lang) AS lang,
              any_value(text) AS text, any_value(lon) AS lon, any_value(lat) AS lat,
              count(*) AS copies
       FROM statuses GROUP BY status_id)
"""

_SCORES_CTE = f"""
lex AS ({LEXICON_SQL}),
{_STATUS_CTE},
tok AS (SELECT status_id, created_at, lang, list_distinct({_tokens_sql('text')}) AS tokens FROM st),
hits AS (SELECT x.status_id, l.polarity
         FROM (SELECT status_id, unnest(tokens) AS w FROM tok) x JOIN lex l ON l.word = x.w),
scores AS (SELECT tok.status_id, tok.created_at, tok.lang,
                  CAST(count(hits.polarity) FILTER (WHERE hits.polarity = 'positive') AS BIGINT) AS positive,
                  CAST(count(hits.polarity) FILTER (WHERE hits.polarity = 'negative') AS BIGINT) AS negative
           FROM tok LEFT JOIN hits ON hits.status_id = tok.status_id
           GROUP BY tok.status_id, tok.created_at, tok.lang)
"""


def _windows_sql(seconds: int, where: str = "lang = 'en'") -> str:
    width = seconds * 1_000_000
    return f"""
WITH {_SCORES_CTE},
w AS (SELECT epoch_us(created_at) - (epoch_us(created_at) % {width}) AS ws,
             sum(positive) AS positive, sum(negative) AS negative
      FROM scores WHERE {where} GROUP BY 1)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + {width}) AS window_end,
       'positive' AS polarity, CAST(positive AS BIGINT) AS n FROM w
UNION ALL
SELECT make_timestamp(ws), make_timestamp(ws + {width}), 'negative', CAST(negative AS BIGINT) FROM w
"""


# --- lexicon scoring ------------------------------------------------------

def english_polarity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative lexicon words in English posts per 10-second window."""
    return scoring.polarity_windows(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir), 10, "en")


ENGLISH_POLARITY_WINDOWS_SQL = _windows_sql(10)


def hourly_polarity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts per hour of creation time."""
    return scoring.polarity_windows(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir), 3600, "en")


HOURLY_POLARITY_WINDOWS_SQL = _windows_sql(3600)


def lexicon_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive and negative lexicon words of every post."""
    return scoring.lexicon_scores(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir))


LEXICON_SCORES_SQL = f"""
WITH {_SCORES_CTE}
SELECT status_id, created_at, lang, positive, negative FROM scores
"""


def polarity_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per scored post, one per polarity, zeros included."""
    scores = lexicon_scores(spark, tables_dir)
    return scoring.polarity_unpivot(scores, ["status_id", "created_at"])


POLARITY_UNPIVOT_SQL = f"""
WITH {_SCORES_CTE}
SELECT status_id, created_at, 'positive' AS polarity, positive AS n FROM scores
UNION ALL
SELECT status_id, created_at, 'negative', negative FROM scores
"""


def lexicon_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts containing each lexicon word, per polarity."""
    return scoring.lexicon_word_hits(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir), "en")


LEXICON_WORD_HITS_SQL = f"""
WITH lex AS ({LEXICON_SQL}), {_STATUS_CTE},
tok AS (SELECT status_id, list_distinct({_tokens_sql('text')}) AS tokens FROM st WHERE lang = 'en')
SELECT l.polarity, l.word, CAST(count(*) AS BIGINT) AS posts
FROM (SELECT status_id, unnest(tokens) AS w FROM tok) x JOIN lex l ON l.word = x.w
GROUP BY l.polarity, l.word
"""


def polarity_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per language code and hour, to see what English-only scoring misses."""
    return scoring.polarity_by_language(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir), 3600)


POLARITY_BY_LANGUAGE_SQL = f"""
WITH {_SCORES_CTE}
SELECT lang, make_timestamp(epoch_us(created_at) - (epoch_us(created_at) % 3600000000)) AS window_start,
       CAST(count(*) AS BIGINT) AS statuses, CAST(sum(positive) AS BIGINT) AS positive,
       CAST(sum(negative) AS BIGINT) AS negative
FROM scores GROUP BY 1, 2
"""


def top_polarity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten 10-second windows with the most positive, and with the most negative, words."""
    return scoring.top_windows(english_polarity_windows(spark, tables_dir), 10)


TOP_POLARITY_WINDOWS_SQL = f"""
WITH win AS ({ENGLISH_POLARITY_WINDOWS_SQL}),
r AS (SELECT polarity, CAST(row_number() OVER (PARTITION BY polarity ORDER BY n DESC, window_start) AS INTEGER) AS rank,
             window_start, n FROM win)
SELECT * FROM r WHERE rank <= 10
"""


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative positive and negative counts over the 10-second windows."""
    return scoring.running_totals(english_polarity_windows(spark, tables_dir))


RUNNING_TOTALS_SQL = f"""
WITH win AS ({ENGLISH_POLARITY_WINDOWS_SQL})
SELECT window_start, polarity, n,
       CAST(sum(n) OVER (PARTITION BY polarity ORDER BY window_start) AS BIGINT) AS total
FROM win
"""


def polarity_series(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Per-step series for charting, with empty windows filled by zeros."""
    wide = scoring.window_counts(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir), seconds, "en")
    return scoring.polarity_series(wide, seconds)


POLARITY_SERIES_SQL = f"""
WITH win AS ({ENGLISH_POLARITY_WINDOWS_SQL}),
wide AS (SELECT epoch_us(window_start) AS ws,
                sum(n) FILTER (WHERE polarity = 'positive') AS positive,
                sum(n) FILTER (WHERE polarity = 'negative') AS negative
         FROM win GROUP BY 1),
b AS (SELECT min(ws) AS lo, max(ws) AS hi FROM wide),
steps AS (SELECT range AS step, lo + range * 10000000 AS ws FROM b, range(0, (hi - lo) // 10000000 + 1))
SELECT CAST(step AS BIGINT) AS step, make_timestamp(steps.ws) AS window_start,
       CAST(coalesce(positive, 0) AS BIGINT) AS positive, CAST(coalesce(negative, 0) AS BIGINT) AS negative
FROM steps LEFT JOIN wide ON wide.ws = steps.ws
"""


# --- text views -----------------------------------------------------------

def ascii_strip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts with every non-ASCII code point deleted, one row per post."""
    posts = scoring.dedup_statuses(T.statuses(spark, tables_dir), ["text"])
    return posts.select("status_id", ascii_strip("text").alias("text_ascii"))


ASCII_STRIP_SQL = f"""
WITH {_STATUS_CTE}
SELECT status_id, regexp_replace(coalesce(text, ''), '[^\\x00-\\x7F]', '', 'g') AS text_ascii FROM st
"""


def tweet_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-case tokens of every post, in order of first occurrence."""
    posts = scoring.dedup_statuses(T.statuses(spark, tables_dir), ["text"])
    return posts.select("status_id", tweet_tokens("text").alias("tokens"))


TWEET_TOKENS_SQL = f"""
WITH {_STATUS_CTE},
raw AS (SELECT status_id, {_tokens_sql('text')} AS t FROM st)
SELECT status_id, [x FOR x, i IN t IF list_position(t, x) = i] AS tokens FROM raw
"""


# --- word lists -------------------------------------------------------------

def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words per polarity from the raw word-list lines."""
    return _lexicon(spark, tables_dir)


LEXICON_LOAD_SQL = LEXICON_SQL


def lexicon_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words listed under both polarities, and entries that can never match a token."""
    return quality.lexicon_overlap(_lexicon(spark, tables_dir))


LEXICON_OVERLAP_SQL = f"""
WITH lex AS ({LEXICON_SQL}),
pw AS (SELECT word, CAST(count(DISTINCT polarity) AS INTEGER) AS polarities FROM lex GROUP BY word)
SELECT word, 'both_lists' AS issue, polarities FROM pw WHERE polarities > 1
UNION ALL
SELECT word, 'never_matches' AS issue, polarities FROM pw
WHERE regexp_matches(word, '[A-Z ]') OR regexp_matches(word, '[^\\x00-\\x7F]')
"""


# --- filters and routing ----------------------------------------------------

def status_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post, collapsing repeated deliveries."""
    s = T.statuses(spark, tables_dir)
    return scoring.dedup_statuses(s, ["created_at", "user_id", "lang", "text", "lon", "lat"])


STATUS_DEDUP_SQL = "SELECT DISTINCT * FROM statuses"


def language_filter(spark: SparkSession, tables_dir: str, languages=("en",)) -> DataFrame:
    """Posts whose language code is in ``languages``."""
    return filters.language_filter(T.statuses(spark, tables_dir), list(languages))


LANGUAGE_FILTER_SQL = "SELECT DISTINCT status_id, created_at, lang, text FROM statuses WHERE lang = 'en'"


def bbox_filter(spark: SparkSession, tables_dir: str, west=-180.0, south=-90.0,
                east=180.0, north=90.0) -> DataFrame:
    """Posts located inside the box, bounds inclusive."""
    return filters.bbox_filter(T.statuses(spark, tables_dir), west, south, east, north)


BBOX_FILTER_SQL = """
SELECT DISTINCT status_id, lon, lat FROM statuses
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""

# Tracked words become a literal array in the filter expression.
MAX_TRACKED_WORDS = 10_000


def keyword_filter(spark: SparkSession, tables_dir: str, words: list[str] | None = None) -> DataFrame:
    """Posts containing any tracked word as a whole token.

    Without ``words``, tracks the words of the active subscriptions (a small
    configuration table, so collecting it is bounded).
    """
    if words is None:
        subs = T.subscriptions(spark, tables_dir).where(F.col("active") & F.col("track").isNotNull())
        tracked = subs.select(F.explode("track").alias("w")).where(F.col("w").isNotNull()).distinct()
        rows = tracked.limit(MAX_TRACKED_WORDS + 1).collect()
        if len(rows) > MAX_TRACKED_WORDS:
            raise ValueError(f"more than {MAX_TRACKED_WORDS} tracked words; pass words explicitly")
        words = sorted(r["w"] for r in rows)
    return filters.keyword_filter(T.statuses(spark, tables_dir), words)


KEYWORD_FILTER_SQL = f"""
WITH {_STATUS_CTE},
words AS (SELECT DISTINCT lower(w) AS w FROM (SELECT unnest(track) AS w FROM subscriptions WHERE active) WHERE w IS NOT NULL),
tok AS (SELECT status_id, text, list_distinct({_tokens_sql('text')}) AS tokens FROM st)
SELECT status_id, text, list_sort(list_intersect(tokens, (SELECT list(w) FROM words))) AS matched
FROM tok WHERE len(list_intersect(tokens, (SELECT list(w) FROM words))) > 0
"""


def status_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post and problem that keeps scoring or location filters from using it."""
    return quality.status_validation(T.statuses(spark, tables_dir))


STATUS_VALIDATION_SQL = f"""
WITH {_STATUS_CTE}
SELECT status_id, reason FROM (
  SELECT status_id, 'null_text' AS reason FROM st WHERE text IS NULL
  UNION ALL SELECT status_id, 'empty_text' FROM st WHERE text IS NOT NULL AND regexp_full_match(text, '[ \\t\\n\\r]*')
  UNION ALL SELECT status_id, 'no_language' FROM st WHERE lang IS NULL OR lang = 'und'
  UNION ALL SELECT status_id, 'half_location' FROM st WHERE (lon IS NULL) <> (lat IS NULL)
  UNION ALL SELECT status_id, 'bad_location' FROM st WHERE lon < -180 OR lon > 180 OR lat < -90 OR lat > 90
  UNION ALL SELECT status_id, 'null_island' FROM st WHERE lon = 0 AND lat = 0
  UNION ALL SELECT status_id, 'redelivered' FROM st WHERE copies > 1)
"""


def subscription_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (active subscription, post) pair whose filters the post passes."""
    return filters.subscription_match(T.statuses(spark, tables_dir), T.subscriptions(spark, tables_dir))


SUBSCRIPTION_MATCH_SQL = f"""
WITH {_STATUS_CTE},
tok AS (SELECT status_id, lang, lon, lat, {_tokens_sql('text')} AS tokens FROM st),
subs AS (SELECT sub_id, topic, languages, bbox,
                CASE WHEN track IS NULL THEN NULL ELSE [lower(w) FOR w IN track] END AS track
         FROM subscriptions WHERE active)
SELECT sub_id, topic, status_id
FROM subs JOIN tok ON (languages IS NULL OR list_contains(languages, lang))
WHERE (bbox IS NULL OR (lon IS NOT NULL AND lat IS NOT NULL
       AND lon BETWEEN bbox.west AND bbox.east AND lat BETWEEN bbox.south AND bbox.north))
  AND (track IS NULL OR len(list_intersect(tokens, track)) > 0)
"""


# --- broker records ---------------------------------------------------------

def message_decode(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Post texts of one topic's records, invalid UTF-8 repaired."""
    return decode_messages(T.messages(spark, tables_dir), topic)


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts as UTF-8 record values with a null key, one per post."""
    posts = scoring.dedup_statuses(T.statuses(spark, tables_dir).where(F.col("text").isNotNull()), ["text"])
    return encode_statuses(posts)


MESSAGE_ENCODE_SQL = """
SELECT DISTINCT status_id, CAST(NULL AS BLOB) AS key, encode(text) AS value
FROM statuses WHERE text IS NOT NULL
"""


def message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable broker records per topic, partition and problem."""
    return quality.message_validation(T.messages(spark, tables_dir))


def status_publish(spark: SparkSession, tables_dir: str, languages=("en",),
                   box=filters.WHOLE_GLOBE, track: list[str] | None = None,
                   topic: str = DEFAULT_TOPIC, out_dir: str | None = None,
                   kafka_servers: str | None = None) -> DataFrame:
    """Filter posts and publish each kept text once as a UTF-8 record to ``topic``.

    Records go to the Kafka topic when ``kafka_servers`` is given. Otherwise they
    are written in files of at most 1,000 records to a fresh folder for this run,
    under ``out_dir`` or the shared root, and read back.
    """
    kept = filters.publish_filter(T.statuses(spark, tables_dir), list(languages), box, track)
    records = (encode_statuses(scoring.dedup_statuses(kept, ["text"]))
               .withColumn("topic", F.lit(topic)))
    if kafka_servers:
        write_kafka(records, kafka_servers, topic)
        return records
    folder = work_dir(spark, "status_publish", out_dir)
    write_record_folder(records, folder, batch_records=1000)
    return spark.read.schema("status_id bigint, key binary, value binary, topic string").parquet(folder)


STATUS_PUBLISH_SQL = """
SELECT DISTINCT status_id, CAST(NULL AS BLOB) AS key, encode(text) AS value, 'social.posts' AS topic
FROM statuses
WHERE lang = 'en' AND text IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""


MESSAGE_VALIDATION_SQL = """
WITH r AS (SELECT topic, partition, "offset", key, value,
                  CASE WHEN value IS NULL THEN 'null_value'
                       WHEN octet_length(value) = 0 THEN 'empty_value'
                       WHEN try(decode(value)) IS NULL THEN 'invalid_utf8' END AS bad
           FROM messages),
firsts AS (SELECT topic, partition, key, value, min("offset") AS first_offset
           FROM r WHERE bad IS NULL GROUP BY topic, partition, key, value),
tagged AS (SELECT r.topic, r.partition, r."offset",
                  coalesce(r.bad, CASE WHEN r."offset" > f.first_offset THEN 'retry' ELSE 'ok' END) AS issue
           FROM r LEFT JOIN firsts f
             ON r.bad IS NULL AND f.topic = r.topic AND f.partition = r.partition
            AND f.key IS NOT DISTINCT FROM r.key AND f.value = r.value)
SELECT topic, partition, issue, CAST(count(*) AS BIGINT) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM tagged GROUP BY topic, partition, issue
"""


def account_polarity_share(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per hour, the share of English posts and lexicon hits written by the ten busiest accounts."""
    return scoring.heavy_account_share(T.statuses(spark, tables_dir), _lexicon(spark, tables_dir), top)


ACCOUNT_POLARITY_SHARE_SQL = f"""
WITH {_SCORES_CTE},
users AS (SELECT status_id, any_value(user_id) AS user_id FROM statuses WHERE lang = 'en' GROUP BY status_id),
pp AS (SELECT epoch_us(s.created_at) - (epoch_us(s.created_at) % 3600000000) AS ws, u.user_id,
              s.positive + s.negative AS hits
       FROM scores s JOIN users u USING (status_id) WHERE s.lang = 'en'),
pu AS (SELECT ws, user_id, count(*) AS posts, sum(hits) AS hits FROM pp GROUP BY ws, user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY posts DESC, user_id) AS rk FROM pu),
agg AS (SELECT ws, sum(posts) AS statuses, sum(posts) FILTER (WHERE rk <= 10) AS top_posts,
               sum(hits) AS hits, sum(hits) FILTER (WHERE rk <= 10) AS top_hits
        FROM ranked GROUP BY ws)
SELECT make_timestamp(ws) AS window_start, CAST(statuses AS BIGINT) AS statuses,
       CAST(top_posts AS BIGINT) AS top_posts, top_posts / statuses AS top_post_share,
       CAST(hits AS BIGINT) AS hits, CAST(top_hits AS BIGINT) AS top_hits,
       CASE WHEN hits > 0 THEN top_hits / hits END AS top_hit_share
FROM agg
"""
