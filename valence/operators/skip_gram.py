"""Skip-gram word vectors for corpora of any size, and the mean vectors of their documents.

Skip-gram (Mikolov et al., 2013) learns vectors with which a word predicts the
words around it, against words drawn at random. Nearer words weigh more.

Documents are dealt into groups of bounded size. In every pass each group
trains its own versions of the vectors of its words, and the versions of a word
are then averaged. Vectors travel as blocks, one for each group and range of
words, so neither the driver nor any task holds a whole large vocabulary, and
there are few rows to move.

Within a group, a stretch of the text is trained at once: its words share their
random words, which makes all scores a few matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.words import mix
from valence.operators.ordering import uniform_hash
from valence.operators.paragraph_vectors import MERGED_WORDS, group_count
from valence.session import cut_lineage

GROUP_TOKENS = 100_000
NEGATIVES = 5
SHARED_NEGATIVES = 64
STRETCH = 128
#: Share of the gradient that the first pass steps; later passes step less.
STEP = 0.1
#: A vector moves no further than this at once, as steps for a whole stretch may overshoot.
LONGEST_STEP = 0.5
UNIGRAM_POWER = 0.75

GROUPS = "corpus string, group long, keys binary, stream binary, ends binary"
BLOCKS = "corpus string, group long, part long, keys binary, uses binary, vectors binary"


def _first_vectors(keys: np.ndarray, size: int, seed: int) -> np.ndarray:
    """For each word small input values, which depend only on it and the seed, and then output values of zero."""
    drawn = mix(keys[:, None] ^ mix(np.arange(size, dtype=np.uint64) + np.uint64(1 + size * seed)))
    return np.hstack([(drawn / 2.0**64 - 0.5) / size, np.zeros((len(keys), size))]).astype(np.float32)


def _move(rows: np.ndarray, at: np.ndarray, gradients: np.ndarray, step: float) -> None:
    """Step up the gradients; those of the same row are added up first."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    last = np.flatnonzero(np.concatenate([at[1:] != at[:-1], [True]]))
    total, at = np.cumsum(gradients[order], axis=0)[last], at[last]
    total[1:] -= total[:-1].copy()
    length = np.sqrt(np.einsum("ij,ij->i", total, total))
    total *= np.minimum(step, LONGEST_STEP / np.maximum(length, 1e-9)).astype(np.float32)[:, None]
    rows[at] += total


def _chance(scores: np.ndarray) -> np.ndarray:
    """The logistic function, in place of ``scores``."""
    np.negative(scores, out=scores)
    np.minimum(scores, 30, out=scores)
    np.exp(scores, out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


def train(stream: np.ndarray, places: np.ndarray, counts: np.ndarray, vectors: np.ndarray, window: int, step: float,
          random: np.random.Generator) -> np.ndarray:
    """The vectors after one pass over a text. ``stream`` has its word numbers and ``places`` the document of each.

    A row of ``vectors`` is a word's input and output vector.
    """
    inputs, outputs = (half.copy() for half in np.hsplit(vectors, 2))
    apart = np.abs(np.arange(STRETCH)[:, None] + window - np.arange(STRETCH + 2 * window))
    nearness = np.where(apart > 0, np.maximum(window + 1 - apart, 0) / window, 0).astype(np.float32)
    chances = np.cumsum(counts.astype(float) ** UNIGRAM_POWER)
    for start in range(0, len(stream), STRETCH):
        end = min(start + STRETCH, len(stream))
        low, high = max(start - window, 0), min(end + window, len(stream))
        words, near = stream[start:end], stream[low:high]
        weights = nearness[: end - start, low - start + window : high - start + window]
        if places[low] != places[high - 1]:
            weights = weights * (places[start:end, None] == places[low:high])
        drawn = np.minimum(np.searchsorted(chances, random.random(SHARED_NEGATIVES) * chances[-1], "right"), len(counts) - 1)
        own, around, others = inputs[words], outputs[near], outputs[drawn]
        right = weights * _chance(-own @ around.T)
        wrong = _chance(own @ others.T) * (weights.sum(axis=1, keepdims=True) * np.float32(NEGATIVES / SHARED_NEGATIVES))
        _move(inputs, words, right @ around - wrong @ others, step)
        _move(outputs, np.concatenate([near, drawn]), np.concatenate([right.T @ own, -(wrong.T @ own)]), step)
    return np.hstack([inputs, outputs])


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _blocks(corpus: str, group: int, keys: np.ndarray, uses: np.ndarray, vectors: np.ndarray, parts: int) -> pd.DataFrame:
    """The words of a group, one row for each range of keys."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    rows = [(corpus, group, p, keys[at].tobytes(), uses[at].tobytes(), vectors[at].tobytes()) for p in np.unique(part) for at in [part == p]]
    return pd.DataFrame(rows, columns=["corpus", "group", "part", "keys", "uses", "vectors"])


def _averaged(versions: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their uses in all groups, their mean vectors weighted by use, and which key each version has."""
    keys, at = np.unique(_joined(versions["keys"], np.uint64), return_inverse=True)
    uses = _joined(versions["uses"], np.int64)
    total = np.bincount(at, uses, len(keys)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    weighted = _joined(versions["vectors"], np.float32).reshape(-1, width)[order] * uses[order, None].astype(np.float32)
    sums = np.add.reduceat(weighted, np.searchsorted(at[order], np.arange(len(keys))), axis=0)
    return keys, total, sums / np.maximum(total, 1)[:, None].astype(np.float32), at


@dataclass
class WordVectors:
    """Learned vectors: every group's version of its words' vectors, and how many groups each corpus has."""

    versions: DataFrame
    groups: DataFrame
    size: int
    min_count: int

    def words(self, vocabulary: DataFrame) -> DataFrame:
        """corpus, word, vector (array<double>) for the words of ``vocabulary`` that have a vector."""
        size, width, min_count = self.size, 2 * self.size, self.min_count

        def finish(versions: pd.DataFrame) -> pd.DataFrame:
            keys, uses, vectors, _ = _averaged(versions, width)
            known = uses >= max(min_count, 1)
            return pd.DataFrame({"corpus": versions["corpus"].iloc[0], "key": keys[known].view(np.int64), "vector": pd.Series(list(vectors[known, :size].astype(float)), dtype=object)})

        found = self.versions.groupBy("corpus", "part").applyInPandas(finish, "corpus string, key long, vector array<double>")
        return vocabulary.select("corpus", "word", F.xxhash64("word").alias("key")).join(found, ["corpus", "key"]).select("corpus", "word", "vector")

    def means(self, documents: DataFrame) -> DataFrame:
        """``documents`` with the mean vector of their tokens as ``embedding``, in place of ``tokens``.

        Tokens without a vector count as zeros. The documents must be those that were dealt out for the training.
        """
        size, width, min_count = self.size, 2 * self.size, self.min_count
        kept = [name for name in documents.columns if name != "tokens"]
        schema = ", ".join([f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept] + ["embedding array<double>"])

        def mean(texts: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
            keys, uses = _joined(blocks["keys"], np.uint64), _joined(blocks["uses"], np.int64)
            vectors = _joined(blocks["vectors"], np.float32).reshape(-1, width)[:, :size] * (uses >= max(min_count, 1))[:, None]
            order = np.argsort(keys)
            found = [vectors[order[np.searchsorted(keys, tokens.view(np.uint64), sorter=order)]].sum(axis=0, dtype=float) / len(tokens)
                     if len(tokens) else np.zeros(size) for tokens in texts["tokens"]]
            return texts[kept].assign(embedding=pd.Series(found, texts.index, object))

        dealt = _dealt(documents, self.groups)
        return dealt.groupBy("corpus", "group").cogroup(_merged(self.versions, width).groupBy("corpus", "group")).applyInPandas(mean, schema)


def _dealt(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """``documents`` with their group, and 64-bit hashes in place of their words."""
    group: Column = F.pmod(F.xxhash64("doc_id", F.lit("group")), F.col("groups"))
    return (documents.withColumn("tokens", F.transform("tokens", lambda word: F.xxhash64(word)))
            .join(F.broadcast(groups), "corpus").withColumn("group", group).drop("groups"))  # one row per corpus


def _merged(versions: DataFrame, width: int) -> DataFrame:
    """The same blocks with averaged vectors, and with the uses of all groups."""
    def merge(versions: pd.DataFrame) -> pd.DataFrame:
        versions = versions.sort_values("group", ignore_index=True)
        _, uses, vectors, at = _averaged(versions, width)
        ends = np.cumsum(versions["keys"].str.len() // 8)[:-1]
        return versions.assign(uses=[uses[own].tobytes() for own in np.split(at, ends)], vectors=[vectors[own].tobytes() for own in np.split(at, ends)])

    return versions.groupBy("corpus", "part").applyInPandas(merge, BLOCKS)


def fit_skip_gram(sequences: DataFrame, documents: DataFrame | None = None, seed: int = 0, size: int = 100, window: int = 10, passes: int = 5,
                  min_count: int = 1, group_tokens: int = GROUP_TOKENS) -> WordVectors:
    """Learn the vectors of the words of ``sequences`` (doc_id, corpus, tokens), each corpus by itself.

    Every group makes ``passes`` passes over its sequences in a seeded random
    order. Words that occur less than ``min_count`` times are skipped. To have
    mean vectors of ``documents``, with the same columns, give them here too.
    """
    width = 2 * size
    sequences = cut_lineage(sequences.select("doc_id", "corpus", "tokens"))  # read twice
    known = sequences.select("corpus", F.size("tokens").alias("n"))
    if documents is not None:
        known = known.union(documents.select("corpus", F.lit(0)))
    groups = cut_lineage(known.groupBy("corpus").agg(group_count(F.sum("n"), group_tokens).alias("groups")))
    tasks = 2 * (groups.agg(F.sum("groups")).first()[0] or 1)  # so that few groups share a task
    rows = _dealt(sequences, groups).withColumn("place", uniform_hash(F.col("doc_id"), seed=seed))
    if documents is not None:
        others = _dealt(documents.select("doc_id", "corpus", F.array_distinct("tokens").alias("tokens")), groups)
        rows = rows.unionByName(others.withColumn("place", F.lit(None).cast("long")))

    def pack(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        trained = texts[texts["place"].notna()].sort_values(["place", "doc_id"])["tokens"]
        stream = np.concatenate([np.zeros(0, np.int64), *trained])
        keys = np.unique(np.concatenate([stream, *texts.loc[texts["place"].isna(), "tokens"]]).astype(np.int64).view(np.uint64))
        numbers = np.searchsorted(keys, stream.astype(np.int64).view(np.uint64)).astype(np.int32)
        ends = np.cumsum([len(tokens) for tokens in trained], dtype=np.int64)
        return pd.DataFrame([(*key, keys.tobytes(), numbers.tobytes(), ends.tobytes())], columns=["corpus", "group", "keys", "stream", "ends"])

    packed = cut_lineage(rows.groupBy("corpus", "group").applyInPandas(pack, GROUPS))
    parts = 1 + (packed.agg(F.max(F.octet_length("keys"))).first()[0] or 0) // 8 // MERGED_WORDS

    def begin(batches):
        for batch in batches:
            for row in batch.itertuples():
                keys, stream = np.frombuffer(row.keys, np.uint64), np.frombuffer(row.stream, np.int32)
                yield _blocks(row.corpus, row.group, keys, np.bincount(stream, minlength=len(keys)), _first_vectors(keys, size, seed), parts)

    def train_group(key: tuple, texts: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        corpus, group, number = key
        keys, stream = np.frombuffer(texts["keys"][0], np.uint64), np.frombuffer(texts["stream"][0], np.int32)
        order = np.argsort(_joined(blocks["keys"], np.uint64))
        counts = _joined(blocks["uses"], np.int64)[order]
        vectors = _joined(blocks["vectors"], np.float32).reshape(-1, width)[order]
        places = np.searchsorted(np.frombuffer(texts["ends"][0], np.int64), np.arange(len(stream)), "right")
        taken = counts[stream] >= min_count
        if taken.any():
            vectors = train(stream[taken], places[taken], np.where(counts >= min_count, counts, 0), vectors, window,
                            STEP * (1 - number / passes), np.random.default_rng([seed, int(number), int(group)]))
        return _blocks(corpus, group, keys, np.bincount(stream, minlength=len(keys)), vectors, parts)

    versions = packed.mapInPandas(begin, BLOCKS)
    for number in range(passes):
        key = ["corpus", "group", "pass"]
        texts, blocks = (frame.withColumn("pass", F.lit(number)).repartition(tasks, *key).groupBy(*key) for frame in (packed, _merged(versions, width)))
        versions = cut_lineage(texts.cogroup(blocks).applyInPandas(train_group, BLOCKS))
    return WordVectors(versions, groups, size, min_count)
