"""Structured Streaming jobs over broker records and posts.

Every job reads its input as a file stream (or a Kafka topic via
``valence.sources.messages.read_kafka``), keeps its checkpoint and output under
one work folder, and returns the job's output read back as a batch DataFrame.
Passing the same ``work`` folder again resumes from the checkpoint.

By default a job runs until the input present at start is consumed, however long
that takes. ``run_once=False`` switches to a processing-time trigger for a run
of ``duration`` seconds (``None``: until stopped), which ends after the batch in
flight.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.text import encode_utf8, is_valid_utf8, window_start
from valence.operators import filters
from valence.operators.scoring import lexicon_scores, polarity_unpivot
from valence.session import work_dir
from valence.sources import tables as T
from valence.sources.lexicon import POLARITIES, load_lexicon
from valence.sources.messages import DEFAULT_TOPIC
from valence.streaming import runner
from valence.streaming.scoring import WINDOW_SECONDS, message_texts, scored_rows, window_totals

RUN_SECONDS = 100.0
TRIGGER_SECONDS = 10.0


def _lexicon(spark, tables_dir):
    return load_lexicon(T.lexicon_entries(spark, tables_dir))


def _work(spark, work, name):
    return work or work_dir(spark, name)


# --- lexicon counts per batch, kept in a replay-safe history -------------------------

def run_polarity_counts(spark: SparkSession, records: DataFrame, lexicon: DataFrame, work: str,
                        topic: str = DEFAULT_TOPIC, seconds: int = WINDOW_SECONDS,
                        duration: float | None = RUN_SECONDS, run_once: bool = True,
                        console: bool = True, arrival: bool = False) -> DataFrame:
    """Count lexicon words per window in each micro-batch of ``records``.

    Windows follow the record timestamp by default. With ``arrival`` every
    record of a batch counts in the window of the batch's processing time, so
    each processing-time trigger yields one positive and one negative total
    (the arrival-time form; a replayed batch may land in a later window but
    still replaces its earlier rows).

    Each batch's (window, polarity) counts go to the history under ``work``
    partitioned by batch id; a replayed batch overwrites its partition. Returns
    the history merged by window and polarity.
    """
    history = f"{work}/history"
    lexicon = lexicon.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        texts = message_texts(batch, topic)
        ts_col = "timestamp"
        if arrival:
            ts_col = "arrival"
            texts = texts.withColumn(ts_col, F.timestamp_seconds(F.lit(int(time.time()))))
        counts = window_totals(scored_rows(texts, lexicon, ts_col, "text", seconds), seconds)
        runner.write_batch_partition(counts, batch_id, history)
        if console:
            runner.console_totals(spark.read.schema(runner.HISTORY_SCHEMA).parquet(history)
                                  .where(F.col("batch_id") == batch_id), batch_id)

    query = (records.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS))
             .start())
    runner.run_bounded(query, None if run_once else duration)
    lexicon.unpersist()
    return runner.merged_history(spark, history)


def stream_polarity_counts(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                           duration: float | None = RUN_SECONDS, run_once: bool = True,
                           work: str | None = None, console: bool = True,
                           arrival: bool = False, kafka_servers: str | None = None) -> DataFrame:
    """Broker records read as a stream, scored, counted per 10-second window of record time
    (or of arrival time with ``arrival``).

    Records come from the ``messages`` table files, or from the Kafka topic when
    ``kafka_servers`` is given (needs Spark's Kafka connector); both have the
    broker record schema. The word lists are read from ``tables_dir``.
    """
    if kafka_servers:
        from valence.sources.messages import read_kafka
        records = read_kafka(spark, kafka_servers, topic, starting_offsets="earliest")
    else:
        records = T.stream_table(spark, tables_dir, "messages")
    return run_polarity_counts(spark, records, _lexicon(spark, tables_dir),
                               _work(spark, work, "stream_polarity_counts"), topic,
                               duration=duration, run_once=run_once, console=console, arrival=arrival)


def stream_count_history(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                         max_files_per_trigger: int | None = None, work: str | None = None,
                         run_once: bool = True, duration: float | None = RUN_SECONDS) -> DataFrame:
    """The per-batch count history, merged by window and polarity.

    A batch takes all files that have arrived, or ``max_files_per_trigger`` of them.
    """
    records = T.stream_table(spark, tables_dir, "messages", max_files_per_trigger=max_files_per_trigger)
    return run_polarity_counts(spark, records, _lexicon(spark, tables_dir),
                               _work(spark, work, "stream_count_history"), topic,
                               duration=duration, run_once=run_once, console=False)


def stream_bounded_run(spark: SparkSession, tables_dir: str, duration: float = RUN_SECONDS,
                       run_once: bool = True, work: str | None = None) -> DataFrame:
    """Run the count job until the input present at start is consumed, or timed for ``duration`` seconds."""
    records = T.stream_table(spark, tables_dir, "messages")
    return run_polarity_counts(spark, records, _lexicon(spark, tables_dir),
                               _work(spark, work, "stream_bounded_run"), DEFAULT_TOPIC,
                               duration=duration, run_once=run_once, console=False)


def record_polarity_windows(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Lexicon words per 10-second window of record time over every record of the topic.

    The batch form of the streaming counts, for backfills and for checking a
    stream's history: each record counts, producer retries included.
    """
    from valence.streaming.scoring import message_window_counts
    return message_window_counts(T.messages(spark, tables_dir), _lexicon(spark, tables_dir), topic)


# --- running totals -------------------------------------------------------------------

def stream_running_totals(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                          work: str | None = None,
                          run_once: bool = True, duration: float | None = RUN_SECONDS) -> DataFrame:
    """Cumulative positive and negative counts since the stream started (complete mode)."""
    work = _work(spark, work, "stream_running_totals")
    lexicon = _lexicon(spark, tables_dir)
    records = T.stream_table(spark, tables_dir, "messages")
    totals = (scored_rows(message_texts(records, topic), lexicon, "timestamp", "text")
              .groupBy("polarity").agg(F.sum("n").cast("long").alias("n")))
    emitted = f"{work}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(emitted))

    query = (totals.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS)).start())
    runner.run_bounded(query, None if run_once else duration)
    polarities = spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in POLARITIES])).alias("polarity"))
    history = runner.read_written(spark, emitted, "polarity string, n bigint, batch_id bigint")
    last = history.agg(F.max("batch_id").alias("b")).first()["b"]
    latest = history.where(F.col("batch_id") == F.lit(last)).select("polarity", "n")
    return (polarities.join(latest, "polarity", "left")
            .select("polarity", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


# --- posts read as a stream ----------------------------------------------------------------

SCORES_SCHEMA = "status_id bigint, created_at timestamp, positive bigint, negative bigint, batch_id bigint"


def stream_status_polarity_windows(spark: SparkSession, tables_dir: str, work: str | None = None, run_once: bool = True,
                                   duration: float | None = RUN_SECONDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """English posts read as a stream, counted per 10-second window of creation time.

    Every batch keeps one narrow row per post with its scores. Posts delivered
    again, in whatever batch and however late, are collapsed when these rows are
    added up per window, so the stream holds no state and drops nothing.
    """
    work = _work(spark, work, "stream_status_polarity_windows")
    lexicon = _lexicon(spark, tables_dir).cache()
    posts = T.stream_table(spark, tables_dir, "statuses", max_files_per_trigger=max_files_per_trigger).where(F.col("lang") == "en")

    def write(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch_partition(lexicon_scores(batch, lexicon).drop("lang"), batch_id, f"{work}/scores")

    query = (posts.select("status_id", "created_at", "lang", "text").writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS)).start())
    runner.run_bounded(query, None if run_once else duration)
    lexicon.unpersist()
    once = runner.read_written(spark, f"{work}/scores", SCORES_SCHEMA).dropDuplicates(["status_id"])
    return window_totals(polarity_unpivot(once.withColumn("window_start", window_start("created_at", WINDOW_SECONDS)), ["window_start"]))


def stream_watermark_windows(spark: SparkSession, tables_dir: str, lateness: str = "1 minute",
                             topic: str = DEFAULT_TOPIC, work: str | None = None,
                             max_files_per_trigger: int | None = None,
                             run_once: bool = True, duration: float | None = RUN_SECONDS) -> DataFrame:
    """10-second counts that close a window once the watermark passes its end.

    Records arriving more than ``lateness`` behind the newest record time are
    dropped before counting; closed windows are appended to a Parquet sink
    exactly once.
    """
    work = _work(spark, work, "stream_watermark_windows")
    records = (T.stream_table(spark, tables_dir, "messages", max_files_per_trigger=max_files_per_trigger)
               .where(F.col("topic") == topic)
               .withWatermark("timestamp", lateness)
               # (topic, partition, offset) names a record; de-duplicating on it drops
               # records behind the watermark (an aggregation alone only may drop them)
               # and absorbs records delivered again, with state bounded by the lateness.
               .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    texts = message_texts(records, topic)
    scored = scored_rows(texts, _lexicon(spark, tables_dir), "timestamp", "text", event_time=True)
    counts = (scored.groupBy(F.window("timestamp", f"{WINDOW_SECONDS} seconds").alias("w"), "polarity")
              .agg(F.sum("n").cast("long").alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "polarity", "n"))
    out = f"{work}/windows"
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("path", out).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS)).start())
    runner.run_bounded(query, None if run_once else duration)
    return runner.read_written(spark, out, "window_start timestamp, window_end timestamp, polarity string, n bigint")


def stream_message_decode(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                          work: str | None = None, kafka_servers: str | None = None,
                          run_once: bool = True, duration: float | None = RUN_SECONDS) -> DataFrame:
    """Land each record's decoded text in a table (exactly once, via the file sink log).

    Records come from the ``messages`` table files, or from the Kafka topic when
    ``kafka_servers`` is given (needs Spark's Kafka connector).
    """
    work = _work(spark, work, "stream_message_decode")
    from valence.sources.messages import decode_messages, read_kafka
    records = (read_kafka(spark, kafka_servers, topic, starting_offsets="earliest") if kafka_servers
               else T.stream_table(spark, tables_dir, "messages"))
    decoded = decode_messages(records, topic)
    out = f"{work}/decoded"
    query = (decoded.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS)).start())
    runner.run_bounded(query, None if run_once else duration)
    return runner.read_written(spark, out, "partition int, offset bigint, timestamp timestamp, text string")


def stream_message_quarantine(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                              work: str | None = None,
                              run_once: bool = True, duration: float | None = RUN_SECONDS) -> DataFrame:
    """Set aside records of the topic whose payload is null or not valid UTF-8."""
    work = _work(spark, work, "stream_message_quarantine")
    records = T.stream_table(spark, tables_dir, "messages").where(F.col("topic") == topic)
    issue = (F.when(F.col("value").isNull(), F.lit("null_value"))
             .when(~F.coalesce(is_valid_utf8("value"), F.lit(False)), F.lit("invalid_utf8")))
    bad = (records.select("partition", "offset", "timestamp", "value", issue.alias("issue"))
           .where(F.col("issue").isNotNull()))
    out = f"{work}/quarantine"
    query = (bad.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS)).start())
    runner.run_bounded(query, None if run_once else duration)
    return runner.read_written(spark, out, "partition int, offset bigint, timestamp timestamp, value binary, issue string")


def stream_status_publish(spark: SparkSession, tables_dir: str, languages=("en",),
                          box=filters.WHOLE_GLOBE, track: list[str] | None = None,
                          topic: str = DEFAULT_TOPIC, work: str | None = None,
                          kafka_servers: str | None = None,
                          run_once: bool = True, duration: float | None = RUN_SECONDS) -> DataFrame:
    """Filter arriving posts and publish each kept row's text as a record, as it arrives.

    Offline the records land in a Parquet folder of the broker schema (files of
    at most 1,000 records); with ``kafka_servers`` they go to the Kafka topic and
    the result lists the posts that now pass the filters.
    """
    work = _work(spark, work, "stream_status_publish")
    posts = T.stream_table(spark, tables_dir, "statuses")
    kept = filters.publish_filter(posts, list(languages), box, track)
    records = kept.select("status_id", F.lit(None).cast("binary").alias("key"),
                          encode_utf8("text").alias("value"), F.lit(topic).alias("topic"))
    out = f"{work}/records"
    writer = (records.writeStream.option("checkpointLocation", f"{work}/checkpoint")
              .trigger(**runner.trigger_options(run_once, TRIGGER_SECONDS)))
    if kafka_servers:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                  .option("kafka.linger.ms", "10000"))
    else:
        writer = writer.format("parquet").option("path", out).option("maxRecordsPerFile", 1000)
    query = writer.start()
    runner.run_bounded(query, None if run_once else duration)
    if kafka_servers:
        passing = filters.publish_filter(T.statuses(spark, tables_dir), list(languages), box, track)
        return passing.select("status_id", F.lit(None).cast("binary").alias("key"), encode_utf8("text").alias("value"),
                              F.lit(topic).alias("topic"))
    return runner.read_written(spark, out, "status_id bigint, key binary, value binary, topic string")


# --- SQL statements of the record counts -------------------------------------------------

def _ascii_bytes_sql(blob: str) -> str:
    """The ASCII bytes of a payload as text (what decoding, repair and the ASCII strip leave).

    DuckDB shows a blob as text with every non-printable byte and the backslash
    escaped as \\xNN: drop the escapes of bytes >= 0x80, then undo the rest.
    """
    expr = f"regexp_replace(CAST(coalesce({blob}, ''::BLOB) AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '', 'g')"
    for code in [*range(0, 32), 127, 92]:
        expr = f"replace({expr}, '\\x{code:02X}', chr({code}))"
    return expr


_RECORD_SCORES_CTE = f"""
lex AS (SELECT DISTINCT polarity, word FROM lexicon_entries
        WHERE word <> '' AND NOT starts_with(word, ';') AND polarity IN ('positive', 'negative')),
rec AS (SELECT topic, partition, "offset", epoch_us("timestamp") - (epoch_us("timestamp") % 10000000) AS ws,
               list_distinct(string_split(lower({_ascii_bytes_sql('value')}), ' ')) AS tokens
        FROM messages WHERE topic = 'social.posts'),
hits AS (SELECT x.ws, l.polarity FROM (SELECT ws, unnest(tokens) AS w FROM rec) x JOIN lex l ON l.word = x.w),
win AS (SELECT DISTINCT ws FROM rec),
hc AS (SELECT ws, count(*) FILTER (WHERE polarity = 'positive') AS p,
              count(*) FILTER (WHERE polarity = 'negative') AS q
       FROM hits GROUP BY ws),
counts AS (SELECT ws, 'positive' AS polarity, CAST(coalesce(p, 0) AS BIGINT) AS n FROM win LEFT JOIN hc USING (ws)
           UNION ALL
           SELECT ws, 'negative', CAST(coalesce(q, 0) AS BIGINT) FROM win LEFT JOIN hc USING (ws))
"""

STREAM_POLARITY_COUNTS_SQL = f"""
WITH {_RECORD_SCORES_CTE}
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, polarity, n FROM counts
"""

STREAM_RUNNING_TOTALS_SQL = f"""
WITH {_RECORD_SCORES_CTE}
SELECT p.polarity, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n
FROM (VALUES ('positive'), ('negative')) p(polarity) LEFT JOIN counts c ON c.polarity = p.polarity
GROUP BY p.polarity
"""

STREAM_MESSAGE_QUARANTINE_SQL = """
SELECT partition, "offset", "timestamp", value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS issue
FROM messages
WHERE topic = 'social.posts' AND (value IS NULL OR try(decode(value)) IS NULL)
"""

STREAM_STATUS_PUBLISH_SQL = """
SELECT status_id, CAST(NULL AS BLOB) AS key, encode(text) AS value, 'social.posts' AS topic
FROM statuses
WHERE lang = 'en' AND text IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""


# --- publish and read back ----------------------------------------------------------------

PUBLISHED_SCHEMA = "status_id bigint, key binary, value binary, topic string"


def message_roundtrip(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                      work: str | None = None) -> DataFrame:
    """Publish every post text once as a UTF-8 record, read the records back as a stream and decode them.

    Returns status_id and the decoded text, which equals the original text
    byte for byte (the end-to-end check of the encode, sink, source and decode
    steps).
    """
    from valence.operators.scoring import dedup_statuses
    from valence.sources.messages import encode_statuses, write_record_folder
    from valence.functions.text import decode_utf8

    work = _work(spark, work, "message_roundtrip")
    posts = dedup_statuses(T.statuses(spark, tables_dir).where(F.col("text").isNotNull()), ["text"])
    write_record_folder(encode_statuses(posts).withColumn("topic", F.lit(topic)), f"{work}/topic")
    stream = (spark.readStream.schema(PUBLISHED_SCHEMA).option("pathGlobFilter", "*.parquet")
              .parquet(f"{work}/topic"))
    decoded = stream.where(F.col("topic") == topic).select("status_id", decode_utf8("value").alias("text"))
    query = (decoded.writeStream.format("parquet").option("path", f"{work}/decoded")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    runner.run_bounded(query, None)
    return spark.read.schema("status_id bigint, text string").parquet(f"{work}/decoded")


MESSAGE_ROUNDTRIP_SQL = "SELECT DISTINCT status_id, text FROM statuses WHERE text IS NOT NULL"
