"""Paragraph vectors: a vector of its own for every document, learned together with word vectors.

The distributed-memory model (Le and Mikolov, 2014) predicts each word from the
mean of its document's vector and the vectors of the words around it, against a
few words drawn at random (negative sampling).

All parameters are tables. In every round, documents are dealt into new groups
of bounded size. A group meets the vectors of the words that it contains, trains
on them, and gives back its document vectors and its versions of the word
vectors, which are averaged per word. So neither the driver nor any task holds
the whole vocabulary, and each round is kept in the shared checkpoint folder.

A group brings a version of nearly every common word, so a large corpus gets
larger groups rather than ever more of them. Words travel as 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.operators.embedding import embedding_vocabulary, subsample_tokens
from valence.session import cut_lineage

VECTOR_SIZE = 100
WINDOW = 10
NEGATIVES = 5
SHARED_NEGATIVES = 500
ROUNDS = 5
PASSES = 2
GROUP_TOKENS = 500_000
#: A corpus has more groups than this only if they would pass MOST_TOKENS.
GROUPS = 48
MOST_TOKENS = 5_000_000
#: Words whose versions are merged together.
MERGED_WORDS = 1_000
BLOCK_TOKENS = 1_000
STEP = 0.05
UNIGRAM_POWER = 0.75

TRAINED = ("doc_id bigint, corpus string, tokens array<bigint>, vector array<float>, "
           "word string, group bigint, count bigint, output array<float>, uses bigint")
WORDS = "corpus string, word string, count bigint, vector array<float>, output array<float>"


def _chance(score: np.ndarray) -> np.ndarray:
    """The logistic function, in place of ``score``."""
    np.clip(score, -30, 30, out=score)
    np.negative(score, out=score)
    np.exp(score, out=score)
    score += 1
    return np.reciprocal(score, out=score)


class _Vectors:
    """Rows of parameters that take steps of their own size (AdaGrad, one scale per row)."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float32)
        self._seen = np.full(len(rows), 1e-8, np.float32)

    def move(self, at: np.ndarray, gradients: np.ndarray) -> None:
        """Step up the gradients; those of the same row are added up first."""
        order = np.argsort(at, kind="stable")
        at = at[order]
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        total, at = np.add.reduceat(gradients[order], first, axis=0), at[first]
        seen = self._seen[at] + np.einsum("ij,ij->i", total, total) / total.shape[1]
        self._seen[at] = seen
        total *= (STEP / np.sqrt(seen))[:, None]
        self.rows[at] += total


def train(texts: list[np.ndarray], counts: np.ndarray, documents: np.ndarray, inputs: np.ndarray, outputs: np.ndarray,
          random: np.random.Generator, passes: int = PASSES, window: int = WINDOW, negatives: int = NEGATIVES
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train the vectors of documents and words, and return them.

    ``texts`` holds the word numbers of every document and ``counts`` how often
    each word occurs in the corpus. Documents come in a new order in every pass.
    The positions of a block share their random words, which together weigh as
    much as ``negatives`` words of their own.
    """
    documents, inputs, outputs = _Vectors(documents), _Vectors(inputs), _Vectors(outputs)
    chances = np.cumsum(counts.astype(float) ** UNIGRAM_POWER)
    for _ in range(passes):
        order = random.permutation(len(texts))
        stream = np.concatenate([texts[i] for i in order])
        owners = np.repeat(order, [len(texts[i]) for i in order])
        places = np.repeat(np.arange(len(order)), [len(texts[i]) for i in order])
        for start in range(0, len(stream), BLOCK_TOKENS):
            words, owner, place = (column[start : start + BLOCK_TOKENS] for column in (stream, owners, places))
            position = np.arange(len(words))
            low = np.maximum(position - window, np.searchsorted(place, place, "left"))
            high = np.minimum(position + window + 1, np.searchsorted(place, place, "right"))

            def around(rows: np.ndarray) -> np.ndarray:
                """For every position, the sum of the rows near it in its document, without its own."""
                sums = np.concatenate([np.zeros_like(rows[:1]), np.cumsum(rows, axis=0)])
                return sums[high] - sums[low] - rows

            size = (high - low).astype(np.float32)[:, None]  # the words around, and the document in place of the word itself
            hidden = (around(inputs.rows[words]) + documents.rows[owner]) / size
            drawn = np.minimum(np.searchsorted(chances, random.random(SHARED_NEGATIVES) * chances[-1], "right"), len(counts) - 1)
            own, others = outputs.rows[words], outputs.rows[drawn]
            right = 1 - _chance(np.sum(hidden * own, axis=1))[:, None]
            wrong = _chance(hidden @ others.T)
            wrong *= np.float32(negatives / SHARED_NEGATIVES)
            hit = np.flatnonzero(np.isin(words, drawn))
            wrong[hit] *= words[hit, None] != drawn
            back = (right * own - wrong @ others) / size
            outputs.move(np.concatenate([words, drawn]), np.concatenate([right * hidden, -wrong.T @ hidden]))
            inputs.move(words, around(back))
            documents.move(owner, back)
    return documents.rows, inputs.rows, outputs.rows


def _first_vector(seed: int, size: int, *key: str) -> Column:
    """Small values that depend only on the key and the seed."""
    steps = 1 << 20
    return F.transform(F.sequence(F.lit(1), F.lit(size)), lambda j: (
        (F.pmod(F.xxhash64(*key, j, F.lit(seed)), F.lit(steps)) / steps - 0.5) / size).cast("float"))


def _merge(versions: pd.DataFrame) -> pd.DataFrame:
    """One row per word, with the means of its vectors weighted by how often each version was used."""
    versions = versions.sort_values(["word", "group"], ignore_index=True)
    words, uses = versions["word"].to_numpy(object), versions["uses"].to_numpy(float)
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    merged = versions.loc[first, ["corpus", "word", "count"]]
    for name in ("vector", "output"):
        sums = np.add.reduceat(np.stack(versions[name]) * uses[:, None], first, axis=0)
        merged[name] = list((sums / np.add.reduceat(uses, first)[:, None]).astype(np.float32))
    return merged


def group_count(tokens: Column, group_tokens: int) -> Column:
    """Groups of about ``group_tokens`` words, or larger ones once there are ``GROUPS`` of them."""
    return F.greatest(F.lit(1), F.least(F.ceil(tokens / group_tokens), F.lit(GROUPS)), F.ceil(tokens / MOST_TOKENS))


def fit_paragraph_vectors(documents: DataFrame, seed: int = 0, size: int = VECTOR_SIZE, rounds: int = ROUNDS, passes: int = PASSES,
                          group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """doc_id, corpus, vector (array<double>) for every document, each corpus learned by itself.

    ``documents`` has doc_id (unique), corpus and tokens. Very frequent words
    are thinned out first. Each of the ``rounds`` deals the documents into new
    groups of about ``group_tokens`` words, or more if the corpus is large,
    which make ``passes`` passes over theirs. Documents without words keep their first, random vector.
    """
    vocabulary = embedding_vocabulary(documents)
    thinned = subsample_tokens(documents, vocabulary, seed)
    texts = cut_lineage(thinned.withColumn("tokens", F.transform("tokens", lambda word: F.xxhash64(word))).withColumn("vector", _first_vector(seed, size, "corpus", "doc_id")))
    words = cut_lineage(vocabulary.select("corpus", "word", "count", _first_vector(seed, size, "corpus", "word").alias("vector"),
                                          F.array_repeat(F.lit(0.0).cast("float"), size).alias("output")))
    groups = cut_lineage(texts.groupBy("corpus").agg(group_count(F.sum(F.size("tokens")), group_tokens).alias("groups")))
    part = F.pmod(F.xxhash64("word"), F.lit(1 + words.count() // MERGED_WORDS))

    def train_group(key: tuple, texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        texts, words = texts.sort_values("doc_id", ignore_index=True), words.sort_values("word", ignore_index=True)
        if not len(words):
            return texts[["doc_id", "corpus", "tokens", "vector"]].assign(word=None, group=None, count=None, output=None, uses=None)
        keys = words["key"].to_numpy()
        order = np.argsort(keys)
        numbers = [order[np.searchsorted(keys, tokens, sorter=order)] for tokens in texts["tokens"]]
        random = np.random.default_rng([seed, int(key[1]), int(key[2])])
        vectors, inputs, outputs = train(numbers, words["count"].to_numpy(), *map(np.stack, (texts["vector"], words["vector"], words["output"])),
                                         random, passes)
        uses = np.bincount(np.concatenate(numbers), minlength=len(words))
        done = texts[["doc_id", "corpus", "tokens"]].assign(vector=list(vectors), word=None, group=None, count=None, output=None, uses=None)
        learnt = words[["corpus", "word", "count"]].assign(vector=list(inputs), output=list(outputs), uses=uses, group=key[1], doc_id=None, tokens=None)
        return pd.concat([done.astype(object), learnt.astype(object)]).astype({"doc_id": "Int64", "group": "Int64", "count": "Int64", "uses": "Int64"})

    for number in range(rounds):
        group = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(number)), F.col("groups"))
        dealt = texts.join(F.broadcast(groups), "corpus").withColumn("group", group).drop("groups")  # one row per corpus
        used = dealt.select(F.col("corpus").alias("corpus"), F.col("group").alias("group"), F.explode(F.array_distinct("tokens")).alias("key")).distinct()
        texts_by_group, words_by_group = (frame.groupBy("corpus", "group", F.lit(number).alias("round"))
                                          for frame in (dealt, used.join(words.withColumn("key", F.xxhash64("word")), ["corpus", "key"])))
        trained = cut_lineage(texts_by_group.cogroup(words_by_group).applyInPandas(train_group, TRAINED))
        texts = trained.where("word is null").select("doc_id", "corpus", "tokens", "vector")
        versions = trained.where("word is not null").drop("doc_id", "tokens")
        words = cut_lineage(versions.groupBy("corpus", part).applyInPandas(_merge, WORDS))
    return texts.select("doc_id", "corpus", F.col("vector").cast("array<double>").alias("vector"))
