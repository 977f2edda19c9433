"""Word features for the labelled corpora.

Selection keeps words that are not stop words, that occur in at least one
percent (truncated) of the training documents of either class, and that occur
in at least twice as many documents of one class as of the other (words seen
in one class only are dropped). All of it is one aggregate on (corpus, word)
followed by filters, with a single shuffle on the word.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.functions.text import corpus_tokens
from valence.operators.ordering import bucketed_row_number
from valence.sources.lexicon import bounded_broadcast

# Vocabularies are bounded by the support rule: a word passing 1% of a class
# of N documents needs N/100 documents, so a class contributes at most
# 100 x (mean distinct words per document) words. Above this size the join to
# documents shuffles instead of replicating the vocabulary.
VOCABULARY_BROADCAST_MAX = 5_000_000


class EmptyVocabularyError(ValueError):
    """Raised when selection keeps no word for a corpus."""


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """doc_id, corpus, split, label, tokens (ordered, repeats kept)."""
    return docs.select("doc_id", "corpus", "split", "label", corpus_tokens("text").alias("tokens"))


def remove_stop_words(df: DataFrame, stop_words: list[str], input_col: str = "tokens",
                      output_col: str = "tokens") -> DataFrame:
    """Drop tokens equal to a stop word (exact, case-sensitive), keeping order and repeats."""
    tmp = f"_{output_col}_kept"
    remover = StopWordsRemover(inputCol=input_col, outputCol=tmp, stopWords=list(stop_words),
                               caseSensitive=True)
    out = remover.transform(df)
    if output_col in df.columns:
        out = out.drop(output_col)
    return out.withColumnRenamed(tmp, output_col)


def stop_word_list(stop_words: DataFrame, max_words: int = 100_000) -> list[str]:
    """Collect a stop-word table after checking its size (it configures a transformer)."""
    rows = stop_words.where(F.col("word").isNotNull()).select("word").distinct().limit(max_words + 1).collect()
    if len(rows) > max_words:
        raise ValueError(f"stop-word list larger than {max_words} words")
    return sorted(r["word"] for r in rows)


def training_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """corpus, label, word: the distinct words of every training document, stop words removed.

    The stop words go by an anti-join against their size-checked, replicated table.
    """
    words = (tokens.where(F.col("split") == "train")
             .select("corpus", "label", F.explode(F.array_distinct("tokens")).alias("word")))
    stops = bounded_broadcast(stop_words.select("word").where(F.col("word").isNotNull()).distinct())
    return words.join(stops, "word", "left_anti").select("corpus", "label", "word")


def count_by_class(words: DataFrame, *keys: str) -> DataFrame:
    """keys, df_pos, df_neg: rows of each class per key, from one partial-then-final aggregate."""
    return words.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("df_pos"),
        F.count_if(F.col("label") == 0).alias("df_neg"))


def document_frequency(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """corpus, word, df_pos, df_neg over training documents, stop words removed."""
    return count_by_class(training_words(tokens, stop_words), "corpus", "word")


def class_sizes(docs: DataFrame) -> DataFrame:
    """corpus, n_pos, n_neg, min_pos, min_neg over training documents, blank ones included."""
    return (docs.where(F.col("split") == "train")
            .groupBy("corpus")
            .agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                 F.count_if(F.col("label") == 0).alias("n_neg"))
            .select("corpus", "n_pos", "n_neg",
                    F.floor(F.col("n_pos") / 100).cast("long").alias("min_pos"),
                    F.floor(F.col("n_neg") / 100).cast("long").alias("min_neg")))


def _with_sizes(df_words: DataFrame, sizes: DataFrame) -> DataFrame:
    # One row per corpus: tiny and replicated.
    return df_words.join(F.broadcast(sizes), "corpus")


def with_min_support(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """The rows of ``counts`` with df_pos >= floor(n_pos/100) or df_neg >= floor(n_neg/100)."""
    return (_with_sizes(counts, sizes)
            .where((F.col("df_pos") >= F.col("min_pos")) | (F.col("df_neg") >= F.col("min_neg")))
            .select(*counts.columns))


def min_support_words(df_words: DataFrame, sizes: DataFrame) -> DataFrame:
    """corpus, word, df_pos, df_neg of the words with minimum support in either class."""
    return with_min_support(df_words, sizes).select("corpus", "word", "df_pos", "df_neg")


def class_ratio_condition() -> F.Column:
    p, n = F.col("df_pos"), F.col("df_neg")
    return (p > 0) & (n > 0) & ((p >= 2 * n) | (n >= 2 * p))


def class_ratio_words(df_words: DataFrame) -> DataFrame:
    """Words in both classes and in at least twice as many documents of one class."""
    return df_words.where(class_ratio_condition()).select("corpus", "word", "df_pos", "df_neg")


def feature_vocabulary(df_words: DataFrame, sizes: DataFrame) -> DataFrame:
    """corpus, word, index, df_pos, df_neg: the selected words, indexed in byte order.

    Indexes are numbered within buckets of the words' first two bytes in
    parallel and shifted by the sizes of the earlier buckets.
    """
    kept = (_with_sizes(df_words, sizes)
            .where((F.col("df_pos") >= F.col("min_pos")) | (F.col("df_neg") >= F.col("min_neg")))
            .where(class_ratio_condition()))
    numbered = bucketed_row_number(kept, ["corpus"], ["word"], byte_prefix_bucket("word"), "index")
    return numbered.select("corpus", "word", F.col("index").cast("int").alias("index"), "df_pos", "df_neg")


def byte_prefix_bucket(word_col: str) -> F.Column:
    """0..65535 from a string's first two UTF-8 bytes; never decreases in byte order."""
    prefix = F.hex(F.substring(F.encode(F.col(word_col), "UTF-8"), 1, 2))
    return F.conv(F.rpad(prefix, 4, "0"), 16, 10).cast("long")


def check_vocabulary(vocab: DataFrame, sizes: DataFrame) -> None:
    """Raise naming the corpus and thresholds when a corpus with training documents selects no word."""
    empty = (sizes.join(vocab.groupBy("corpus").agg(F.count(F.lit(1)).alias("words")), "corpus", "left")
             .where(F.col("words").isNull()).collect())
    if empty:
        r = empty[0]
        raise EmptyVocabularyError(
            f"no feature word survives selection for corpus {r['corpus']!r}: "
            f"support thresholds min_pos={r['min_pos']} (n_pos={r['n_pos']}), "
            f"min_neg={r['min_neg']} (n_neg={r['n_neg']}), class ratio 2")


def binary_features(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """doc_id, corpus, index, word: which feature words each document contains."""
    present = tokens.select("doc_id", "corpus", F.explode(F.array_distinct("tokens")).alias("word"))
    words = bounded_broadcast(vocab.select("corpus", "word", "index"), VOCABULARY_BROADCAST_MAX)
    return present.join(words, ["corpus", "word"]).select("doc_id", "corpus", "index", "word")


def word_numbers(tokens: DataFrame, numbers: DataFrame, keep: list[str]) -> DataFrame:
    """doc_id, corpus, keep..., words: the numbers of the feature words in each document, none for some.

    ``numbers`` has corpus, word and number.
    """
    found = (tokens.select("doc_id", "corpus", F.explode(F.array_distinct("tokens")).alias("word"))
             .join(bounded_broadcast(numbers, VOCABULARY_BROADCAST_MAX), ["corpus", "word"])
             .groupBy("doc_id").agg(F.collect_list("number").alias("words")))
    return (tokens.select("doc_id", "corpus", *keep).join(found, "doc_id", "left")
            .withColumn("words", F.coalesce("words", F.array().cast("array<int>"))))
