"""Jobs that follow what posts are about: topics on the rise, and what was sent to each subscription's topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valence.functions.text import encode_utf8, tweet_tokens, window_start
from valence.operators.filters import subscription_match
from valence.operators.scoring import lexicon_scores
from valence.plans.status_jobs import LEXICON_SCORES_SQL, SUBSCRIPTION_MATCH_SQL
from valence.session import cut_lineage, work_dir
from valence.sources import tables as T
from valence.sources.lexicon import bounded_broadcast, load_lexicon
from valence.streaming import runner

HOUR = 3600
BASE_HOURS = 24
TOPIC = "^[#@][a-z0-9_]+"


def trending_topics(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """The topics of English posts that gain most authors each hour over the day before, and the tone of their posts.

    Topics are the #tags and @names in a post. ``rise`` compares an hour's
    distinct authors with the mean of the 24 hours before, so an account that
    repeats itself has no weight. Only topics that rise are listed, at most
    ``most`` an hour.
    """
    posts = T.statuses(spark, tables_dir).where("lang = 'en'")
    topics = F.array_distinct(F.transform(tweet_tokens("text"), lambda t: F.regexp_extract(t, TOPIC, 0)))
    named = cut_lineage(posts.select("status_id", "user_id", window_start("created_at", HOUR).alias("window_start"), F.explode(topics).alias("topic"))
                        .where("topic <> ''").dropDuplicates(["status_id", "topic"]))
    hours = named.groupBy("topic", "window_start").agg(F.count_distinct("user_id").alias("authors"), F.count("*").alias("posts"))
    day_before = Window.partitionBy("topic").orderBy(F.unix_seconds("window_start")).rangeBetween(-BASE_HOURS * HOUR, -1)
    rise = BASE_HOURS * F.col("authors") - F.col("before")
    rising = hours.withColumn("before", F.coalesce(F.sum("authors").over(day_before), F.lit(0))).withColumn("rise", rise).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("rise"), "topic"))
    top = cut_lineage(rising.withColumn("rank", rank).where(F.col("rank") <= most).drop("rise"))
    listed = named.join(bounded_broadcast(top.select("topic", "window_start")), ["topic", "window_start"])
    scores = lexicon_scores(posts, load_lexicon(T.lexicon_entries(spark, tables_dir))).select("status_id", "positive", "negative")
    tone = listed.join(scores, "status_id").groupBy("topic", "window_start").agg(
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    return top.join(tone, ["topic", "window_start"]).select(
        "window_start", "rank", "topic", "authors", "before", "posts", "positive", "negative")


TRENDING_TOPICS_SQL = f"""
WITH posts AS (SELECT DISTINCT status_id, user_id, date_trunc('hour', created_at) AS window_start, text FROM statuses WHERE lang = 'en'),
tokens AS (SELECT status_id, user_id, window_start,
                  unnest(string_split(lower(regexp_replace(text, '[^\\x00-\\x7F]', '', 'g')), ' ')) AS token FROM posts),
named AS (SELECT DISTINCT status_id, user_id, window_start, regexp_extract(token, '^[#@][a-z0-9_]+') AS topic FROM tokens),
hours AS (SELECT n.topic, n.window_start, count(DISTINCT user_id) AS authors, count(*) AS posts,
                 CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(negative) AS BIGINT) AS negative
          FROM named n JOIN ({LEXICON_SCORES_SQL}) s USING (status_id) WHERE n.topic <> '' GROUP BY ALL),
based AS (SELECT h.*, CAST(coalesce((SELECT sum(b.authors) FROM hours b WHERE b.topic = h.topic AND b.window_start < h.window_start
                                     AND b.window_start >= h.window_start - INTERVAL 24 HOUR), 0) AS BIGINT) AS before FROM hours h),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY 24 * authors - before DESC, topic) AS rank
           FROM based WHERE 24 * authors > before)
SELECT window_start, CAST(rank AS INT) AS rank, topic, authors, before, posts, positive, negative FROM ranked WHERE rank <= 10
"""


# --- posts sent to the topics of subscriptions ---------------------------------------------

MATCHED_SCHEMA = ("topic string, status_id bigint, created_at timestamp, deliveries bigint, bytes bigint, is_new boolean, "
                  "batch_id bigint, day date")


def subscription_delivery(spark: SparkSession, tables_dir: str, work: str | None = None, run_once: bool = True,
                          duration: float | None = None, max_files_per_trigger: int | None = None,
                          kafka_servers: str | None = None) -> DataFrame:
    """Send arriving posts to the topics of the subscriptions they match, and report per topic and hour what was sent.

    A post goes to a topic once, however many of its subscriptions match and
    however often the post is delivered. Posts without text are withheld. The
    table ``matched`` under ``work`` lists every match by batch and day of
    creation; a batch looks up earlier matches only on the days of its own posts.

    Records go to the folder ``records``, where a repeated batch replaces
    itself, or to the broker at ``kafka_servers``. A broker can receive the
    records of a batch again if the job dies between sending and noting them.
    A record that can't be sent ends the job with an error.
    """
    work = work or work_dir(spark, "subscription_delivery")
    subscriptions = T.subscriptions(spark, tables_dir).cache()

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        topics = subscription_match(batch, subscriptions).select("topic", "status_id").distinct()
        posts = batch.groupBy("status_id").agg(F.first("created_at").alias("created_at"), F.first("text").alias("text"), F.count("*").alias("deliveries"))
        found = topics.join(posts, "status_id").withColumn("day", F.to_date("created_at"))
        days = [r["day"] for r in batch.select(F.to_date("created_at").alias("day")).distinct().collect()]
        earlier = (runner.read_written(spark, f"{work}/matched", MATCHED_SCHEMA).where(F.col("batch_id") < batch_id)
                   .where(F.col("day").isin(days)).select("topic", "status_id", F.lit(True).alias("known")).distinct())
        found = cut_lineage(found.join(earlier, ["topic", "status_id"], "left").withColumn("is_new", F.col("known").isNull()).drop("known"))
        records = found.where("is_new and text is not null").select(F.lit(None).cast("binary").alias("key"), encode_utf8("text").alias("value"), "topic")
        if kafka_servers:
            records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
        else:
            runner.write_batch_partition(records, batch_id, f"{work}/records")
        noted = found.select("topic", "status_id", "created_at", "deliveries", F.octet_length("text").cast("long").alias("bytes"), "is_new",
                             F.lit(batch_id).cast("long").alias("batch_id"), "day")
        noted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "day").parquet(f"{work}/matched")
        batch.unpersist()

    query = (T.stream_table(spark, tables_dir, "statuses", max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(deliver)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(**runner.trigger_options(run_once, 10.0)).start())
    runner.run_bounded(query, None if run_once else duration)
    subscriptions.unpersist()
    new = F.col("is_new")
    return (runner.read_written(spark, f"{work}/matched", MATCHED_SCHEMA)
            .groupBy("topic", window_start("created_at", HOUR).alias("window_start")).agg(
                F.count_if(new & F.col("bytes").isNotNull()).alias("sent"),
                F.coalesce(F.sum(F.when(new, F.col("bytes"))), F.lit(0)).cast("long").alias("bytes"),
                F.count_if(new & F.col("bytes").isNull()).alias("withheld"),
                (F.sum("deliveries") - F.count_if(new)).cast("long").alias("repeats")))


SUBSCRIPTION_DELIVERY_SQL = f"""
WITH matched AS (SELECT DISTINCT topic, status_id FROM ({SUBSCRIPTION_MATCH_SQL})),
posts AS (SELECT status_id, created_at, text, count(*) AS deliveries FROM statuses GROUP BY ALL)
SELECT topic, date_trunc('hour', created_at) AS window_start, count(text) AS sent, CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS bytes,
       count(*) - count(text) AS withheld, CAST(sum(deliveries - 1) AS BIGINT) AS repeats
FROM matched JOIN posts USING (status_id) GROUP BY ALL
"""
