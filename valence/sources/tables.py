"""Readers for the Parquet tables the jobs consume.

Each reader takes the folder holding the tables and returns a lazy DataFrame,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATUSES_SCHEMA = ("status_id bigint, created_at timestamp, user_id bigint, lang string, "
                   "text string, lon double, lat double")
MESSAGES_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                   "timestamp timestamp, timestampType int")
REVIEWS_SCHEMA = "doc_id bigint, path string, text string"
LEXICON_ENTRIES_SCHEMA = "entry_id bigint, polarity string, line_no int, word string"
STOP_WORDS_SCHEMA = "word string"
SUBSCRIPTIONS_SCHEMA = ("sub_id bigint, topic string, languages array<string>, "
                        "bbox struct<west: double, south: double, east: double, north: double>, "
                        "track array<string>, active boolean")
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

SCHEMAS = {
    "statuses": STATUSES_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "lexicon_entries": LEXICON_ENTRIES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference pass over the files)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def statuses(spark, tables_dir):
    return read_table(spark, tables_dir, "statuses")


def messages(spark, tables_dir):
    return read_table(spark, tables_dir, "messages")


def reviews(spark, tables_dir):
    return read_table(spark, tables_dir, "reviews")


def lexicon_entries(spark, tables_dir):
    return read_table(spark, tables_dir, "lexicon_entries")


def stop_words(spark, tables_dir):
    return read_table(spark, tables_dir, "stop_words")


def subscriptions(spark, tables_dir):
    return read_table(spark, tables_dir, "subscriptions")


def embeddings(spark, tables_dir):
    return read_table(spark, tables_dir, "embeddings")


def find_paths(spark: SparkSession, path: str) -> list:
    """Hadoop's status of everything that ``path``, which may be a glob, matches on its own file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(system.globStatus(hadoop_path) or [])


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None):
    """Read the ``name`` table under ``folder`` as a file stream.

    A table stored as a folder (``<folder>/<name>.parquet/``) is streamed from
    that folder, so new files landing in it are picked up. A table stored as a
    single file is read by watching ``folder`` for files named like it
    (``glob``, default ``<name>*.parquet``); ``folder`` may itself be a glob
    such as ``landing/*``. Raises when there is no such table or folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    table = table_path(folder, name)
    found = find_paths(spark, table if glob is None else folder)
    if not found and not (glob is None and find_paths(spark, f"{folder.rstrip('/')}/{name}*.parquet")):
        raise FileNotFoundError(f"no table {name} in {folder}")
    if glob is None and found and found[0].isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").parquet(table)
    return reader.option("pathGlobFilter", glob or f"{name}*.parquet").parquet(folder)
