"""Corpus jobs: each takes a session and the folder of the tables and returns its full result.

The operators return texts, spans and token ids; the jobs reduce those to
counts and digests that are small enough to keep for every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.llm import (block_names, chat_format, frequency_bloom, jaccard_groups, packing, phrase_index, quality_forest, repeated_windows,
                         site_style, token_counts, token_links, toxicity_pu)
from valence.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of a benchmark item, and the items found.

    The index is stored in the shared work folder before it is searched.
    """
    index = phrase_index.store_index(phrase_index.build_index(_documents(spark, tables_dir)))
    found = phrase_index.search_index(index, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", phrase_index.covered_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same 13 in a row, and a digest of the rest."""
    cut = repeated_windows.remove_repeats(_documents(spark, tables_dir))
    kept = F.trim(F.regexp_replace("text", r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: 3-word shingles, at least 90 percent similar."""
    return jaccard_groups.jaccard_components(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and the verdict of a forest calibrated on the quality labels."""
    return quality_forest.judge_documents(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation: its turns, and the text under the loss mask."""
    done = chat_format.format_conversations(turns)
    read = done.select("conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
                       chat_format.read_turns(F.col("formatted")).alias("turns"),
                       chat_format.loss_text(F.col("segments")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "valid")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    pages = site_style.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learnt from two thirds of the labelled rows; the rest is held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity_pu.score_documents(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity_pu.DECISION).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = frequency_bloom.score_texts(_documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, the case of A-Z aside."""
    return block_names.find_copies(_documents(spark, tables_dir))


def linked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return token_links.link_tokens(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
