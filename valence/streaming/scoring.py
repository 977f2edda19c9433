"""Scored rows shared by the streaming jobs and their batch equivalents.

A record becomes two zero rows (one per polarity, so every window a record
falls in is reported even without hits) plus one row per distinct token that
is a lexicon word. Summing ``n`` over (window, polarity) gives the window
counts. The shape needs only a stream-static join and a sum, so it works in a
micro-batch, in a stateful streaming aggregation, and in a batch job alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.functions.text import decode_utf8, tweet_tokens, window_end, window_start
from valence.sources.lexicon import POLARITIES, bounded_broadcast

WINDOW_SECONDS = 10

_MARK = "__marker__"


def scored_rows(rows: DataFrame, lexicon: DataFrame, ts_col: str, text_col: str,
                seconds: int = WINDOW_SECONDS, event_time: bool = False) -> DataFrame:
    """window_start, polarity, n rows for ``rows`` (each row counts once).

    With ``event_time`` the timestamp column is kept as it is instead of being
    turned into a window start, so a watermarked stream can window on it.
    ``lexicon`` (polarity, word) is joined to each token, never scanned per row.
    """
    markers = [F.struct(F.lit(_MARK).alias("word"), F.lit(p).alias("mark"), F.lit(0).alias("n"))
               for p in POLARITIES]
    tokens = F.transform(tweet_tokens(text_col),
                         lambda t: F.struct(t.alias("word"), F.lit(None).cast("string").alias("mark"),
                                            F.lit(1).alias("n")))
    time_col = F.col(ts_col) if event_time else window_start(ts_col, seconds).alias("window_start")
    time_name = ts_col if event_time else "window_start"
    exploded = rows.select(time_col, F.explode(F.concat(F.array(*markers), tokens)).alias("e"))
    exploded = exploded.select(time_name, "e.word", "e.mark", "e.n")
    lex = bounded_broadcast(lexicon.select(F.col("word").alias("lex_word"), "polarity"))
    joined = exploded.join(lex, (F.col("mark").isNull()) & (F.col("word") == F.col("lex_word")), "left")
    return (joined.select(time_name, F.coalesce("mark", "polarity").alias("polarity"),
                          F.col("n").cast("long").alias("n"))
            .where(F.col("polarity").isNotNull()))


def message_texts(records: DataFrame, topic: str) -> DataFrame:
    """timestamp and decoded text of the records of ``topic`` (null value as '')."""
    return records.where(F.col("topic") == topic).select("timestamp", decode_utf8("value").alias("text"))


def window_totals(scored: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """window_start, window_end, polarity, n summed over scored rows."""
    return (scored.groupBy("window_start", "polarity").agg(F.sum("n").cast("long").alias("n"))
            .select("window_start", window_end("window_start", seconds).alias("window_end"), "polarity", "n"))


def message_window_counts(records: DataFrame, lexicon: DataFrame, topic: str,
                          seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Batch form of the streaming record counts: every record of the topic counts."""
    texts = message_texts(records, topic)
    return window_totals(scored_rows(texts, lexicon, "timestamp", "text", seconds), seconds)
