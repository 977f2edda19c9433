"""Approximate monitoring jobs: vocabulary drift, heavy tokens, score quantiles,
corpus vocabulary size and pruned document frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.operators import features, sketches
from valence.plans import corpus_jobs
from valence.sources import tables as T
from valence.sources.lexicon import load_lexicon


def _english(spark, tables_dir):
    return T.statuses(spark, tables_dir).where(F.col("lang") == "en").select("status_id", "created_at", "text")


def approx_distinct_tokens_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct English posts (exact) and distinct tokens (estimated) per hour."""
    return sketches.distinct_tokens_per_window(_english(spark, tables_dir), sketches.HOUR)


def approx_heavy_tokens(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens present in at least ``share`` of a UTC day's English posts, with post counts."""
    return sketches.heavy_tokens(_english(spark, tables_dir), share)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and estimated distinct words per corpus and split."""
    return sketches.vocabulary_size(corpus_jobs.corpus_tokens_frame(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly quantiles of post length and lexicon hits, and the share of posts with a hit."""
    lexicon = load_lexicon(T.lexicon_entries(spark, tables_dir))
    return sketches.score_quantiles(T.statuses(spark, tables_dir), lexicon)


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class document frequencies of the words that have minimum support.

    A first pass over hash buckets finds the candidates, so rare words are never
    counted one by one. The counts returned are exact.
    """
    fs = corpus_jobs.binary_feature_set(spark, tables_dir)
    words = features.training_words(fs.tokens, T.stop_words(spark, tables_dir))
    return sketches.supported_document_frequency(words, fs.sizes)


APPROX_DOCUMENT_FREQUENCY_SQL = corpus_jobs.MIN_SUPPORT_WORDS_SQL
