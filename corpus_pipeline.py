"""Clean a corpus for training and pack it into sequences.

Every stage is a function of (spark, documents, tables_dir). Its result is
written to the shared work folder as Parquet and read back as the next stage's
documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.llm import jaccard_groups, packing, phrase_index, quality_forest, repeated_windows
from valence.session import cut_lineage, work_dir
from valence.sources.lexicon import bounded_broadcast
from valence.sources.tables import read_table


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_forest.keep_good(documents, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles are at least 80 percent similar."""
    return jaccard_groups.keep_one_of_each(documents, length=5, percent=80)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    others = tuple(name for name in documents.columns if name not in ("doc_id", "text"))
    cut = repeated_windows.remove_repeats(documents, carried=others)
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cut.select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item."""
    index = phrase_index.store_index(phrase_index.build_index(documents))
    found = phrase_index.search_index(index, read_table(spark, tables_dir, "benchmark"))
    leaks = cut_lineage(found.where(F.size("matches") > 0).select(F.col("id").alias("doc_id")).distinct())
    return documents.join(bounded_broadcast(leaks), "doc_id", "left_anti").select(documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    return packing.pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages and return the packed pieces."""
    documents = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
