"""Broker records: decoding, encoding, and the Kafka ends.

Records have the broker schema (key, value, topic, partition, offset,
timestamp, timestampType). Offline the same schema is read from and written to
Parquet folders; with a broker the Kafka source and sink are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.text import decode_utf8, encode_utf8

DEFAULT_TOPIC = "social.posts"


def decode_messages(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Post texts from the records of one topic; the key is ignored.

    Invalid UTF-8 becomes U+FFFD and a null value gives ''. Retries stay.
    """
    return (records.where(F.col("topic") == topic)
            .select("partition", "offset", "timestamp", decode_utf8("value").alias("text")))


def encode_statuses(posts: DataFrame) -> DataFrame:
    """Record values for publishing: the post text as UTF-8 bytes and a null key."""
    return (posts.where(F.col("text").isNotNull())
            .select("status_id",
                    F.lit(None).cast("binary").alias("key"),
                    encode_utf8("text").alias("value")))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", stream: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                linger_ms: int = 10_000, batch_records: int = 1000) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic in one batch job.

    The producer sends at least every ``linger_ms`` milliseconds; Kafka sizes
    batches in bytes, so ``batch_records`` is turned into a byte budget.
    """
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .option("kafka.linger.ms", str(linger_ms))
     .option("kafka.batch.size", str(batch_records * 512))
     .save())


def write_record_folder(records: DataFrame, folder: str, batch_records: int = 1000) -> None:
    """Offline stand-in for a topic: Parquet files of at most ``batch_records`` rows."""
    (records.write.mode("append").option("maxRecordsPerFile", int(batch_records))
     .parquet(folder))
