"""Vocabulary of the labelled corpora, and the thinning of very frequent tokens.

Both come before word vectors are learned. The thinning is a seeded keep test,
so a run repeats exactly for the same seed and input.

The keep test for a token of word w with corpus share f(w) is

    keep  iff  u < min(1, sqrt(t / f) + t / f)

where u in [0, 1) is a hash of (seed, doc_id, position). Only words with
f > t can be dropped, and there are fewer than 1 / t of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.operators.ordering import uniform_hash

VECTOR_SIZE = 100
SUBSAMPLE_T = 1e-4


def embedding_vocabulary(tokens: DataFrame, min_count: int = 1) -> DataFrame:
    """corpus, word, count, share over all given documents (repeats counted)."""
    words = tokens.select("corpus", F.explode("tokens").alias("word"))
    counts = words.groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("corpus").agg(F.sum("count").alias("_total"))
    return (counts.join(F.broadcast(totals), "corpus")
            .select("corpus", "word", "count", (F.col("count") / F.col("_total")).alias("share"))
            .where(F.col("count") >= int(min_count)))


def _unit_hash(seed: int, *cols) -> F.Column:
    return uniform_hash(*cols, seed=seed) / F.lit(float(1 << 63))


def subsample_tokens(tokens: DataFrame, vocab: DataFrame, seed: int = 0, t: float = SUBSAMPLE_T) -> DataFrame:
    """doc_id, corpus, tokens: each token kept independently with its word's keep probability.

    Only words that can be dropped (share > t) are looked up; that table has
    fewer than 1/t rows per corpus, so it is replicated to every task. Kept
    tokens stay in their original order. Documents are dealt out by id before
    their tokens are exploded, so regrouping them moves nothing.
    """
    frequent = vocab.where(F.col("share") > F.lit(t)).select(
        "corpus", "word", F.least(F.lit(1.0), F.sqrt(F.lit(t) / F.col("share")) + F.lit(t) / F.col("share"))
        .alias("p"))
    rows = tokens.select("doc_id", "corpus", "tokens").repartition("doc_id").select("doc_id", "corpus", F.posexplode_outer("tokens").alias("pos", "word"))
    joined = rows.join(F.broadcast(frequent), ["corpus", "word"], "left")
    u = _unit_hash(seed, F.col("doc_id"), F.col("pos"))
    kept = F.when(F.col("word").isNotNull() & (F.col("p").isNull() | (u < F.col("p"))),
                  F.struct(F.col("pos"), F.col("word")))
    grouped = joined.groupBy("doc_id", "corpus").agg(F.collect_list(kept).alias("_kept"))
    return grouped.select("doc_id", "corpus",
                          F.transform(F.array_sort("_kept"), lambda s: s["word"]).alias("tokens"))
