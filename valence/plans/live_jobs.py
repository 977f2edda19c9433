"""A live topic scored batch by batch until somebody asks the job to stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.text import decode_utf8, is_valid_utf8, tweet_tokens
from valence.plans.stream_jobs import _RECORD_SCORES_CTE
from valence.sources.lexicon import bounded_broadcast
from valence.sources.messages import DEFAULT_TOPIC
from valence.streaming import runner

COUNTS_SCHEMA = "partition int, records bigint, last_offset bigint, unreadable bigint, positive bigint, negative bigint, batch_id bigint"


def partition_counts(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Records, last offset, unreadable records and lexicon words of every partition.

    ``rows`` has partition, offset, text and readable; ``lexicon`` has polarity and word.
    """
    seen = rows.groupBy("partition").agg(F.count("*").alias("records"), F.max("offset").alias("last_offset"),
                                         F.count_if(~F.col("readable")).alias("unreadable"))
    words = rows.select("partition", F.explode(tweet_tokens("text")).alias("word")).join(lexicon, "word")
    hits = words.groupBy("partition").agg(*(F.count_if(F.col("polarity") == p).alias(p) for p in ("positive", "negative")))
    zero = F.lit(0).cast("long")
    return seen.join(hits, "partition", "left").select(*seen.columns, *(F.coalesce(p, zero).alias(p) for p in ("positive", "negative")))


def score_until_stopped(spark: SparkSession, records: DataFrame, lexicon: DataFrame, work: str, topic: str = DEFAULT_TOPIC,
                        interval_seconds: float = 10.0, poll_seconds: float = 1.0) -> DataFrame:
    """Score the records of ``topic`` as they arrive, one batch every ``interval_seconds``, until asked to stop.

    ``runner.request_stop(spark, work)`` asks, from this or another session;
    the batch in flight is finished first. The next run with the same folder
    goes on where this one ended.

    Every batch writes three tables under ``work``, each by batch number, so a
    batch that is repeated after a failure replaces itself in all of them:
    ``texts`` (decoded records), ``unreadable`` (null or not UTF-8) and
    ``counts``. The counts are printed too. Returns them added up per partition.
    """
    words = bounded_broadcast(lexicon.select("polarity", "word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        readable = F.coalesce(is_valid_utf8("value"), F.lit(False))
        rows = batch.where(F.col("topic") == topic).select(
            "partition", "offset", "timestamp", "value", decode_utf8("value").alias("text"), readable.alias("readable")).persist()
        runner.write_batch_partition(rows.where("readable").select("partition", "offset", "timestamp", "text"), batch_id, f"{work}/texts")
        runner.write_batch_partition(rows.where("not readable").select("partition", "offset", "timestamp", "value"), batch_id, f"{work}/unreadable")
        runner.write_batch_partition(partition_counts(rows, words), batch_id, f"{work}/counts")
        rows.unpersist()
        written = runner.read_written(spark, f"{work}/counts", COUNTS_SCHEMA).where(F.col("batch_id") == batch_id)
        for r in written.orderBy("partition").collect():
            print(f"batch {batch_id} partition {r['partition']}: records={r['records']} unreadable={r['unreadable']} "
                  f"positive={r['positive']} negative={r['negative']}", flush=True)

    def start():
        return (records.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
                .trigger(processingTime=f"{interval_seconds} seconds").start())

    runner.run_until_stopped(spark, start, work, poll_seconds)
    sums = [F.sum(c).cast("long").alias(c) for c in ("unreadable", "positive", "negative")]
    return runner.read_written(spark, f"{work}/counts", COUNTS_SCHEMA).groupBy("partition").agg(
        F.sum("records").cast("long").alias("records"), F.max("last_offset").alias("last_offset"), *sums)


#: The counts per partition in plain SQL over the messages and lexicon_entries tables.
PARTITION_COUNTS_SQL = f"""
WITH {_RECORD_SCORES_CTE},
words AS (SELECT x.partition, count(*) FILTER (WHERE l.polarity = 'positive') AS positive,
                 count(*) FILTER (WHERE l.polarity = 'negative') AS negative
          FROM (SELECT partition, unnest(tokens) AS w FROM rec) x JOIN lex l ON l.word = x.w GROUP BY x.partition),
seen AS (SELECT partition, count(*) AS records, max("offset") AS last_offset,
                count(*) FILTER (WHERE value IS NULL OR try(decode(value)) IS NULL) AS unreadable
         FROM messages WHERE topic = 'social.posts' GROUP BY partition)
SELECT partition, records, last_offset, unreadable, CAST(coalesce(positive, 0) AS BIGINT) AS positive,
       CAST(coalesce(negative, 0) AS BIGINT) AS negative
FROM seen LEFT JOIN words USING (partition)
"""
