"""An n-gram language model whose counts live in a log-frequency Bloom filter.

The filter stores an n-gram of quantised count level q as q members: the n-gram
with 1, with 2, up to q. A count is read back by probing the levels one after
another until one is missing. Every n-gram that occurs at least twice enters it,
so its size follows the number of these. The filter of the words is sent to
every worker whole. The filter of the pairs is sent in parts of bounded size, each
a run of key ranges; a text's score is the sum of what every part gives for the
pairs in its ranges.

Counting runs on all training text. Keys and counts travel as blocks, one per
key range; the task that adds up a range also builds that range's part of the
filter. The exact word counts stay in Spark as a table of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.key_exchange import by_group, group_count, range_of
from valence.llm.words import BASE, SPACE_SEPARATED, mix, scan, text_bytes, text_slices
from valence.session import cut_lineage

LEAST = 2
BYTES_PER_MEMBER = 2
PART_BYTES = 128 << 20
FETCH_BYTES = 8 << 20
PROBES = 3
LEVEL_STEP = 1.25
MOST_LEVELS = 120
COMMON_WORDS = 1 << 19
SMOOTHING = 0.1
OCTAVE_STEPS = 32
OCTAVES = 64
END_OF_TEXT = np.uint64(0x5851F42D4C957F2D)
BLOCK = "part int, keys binary, counts binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end mark after each, and where each text's tokens begin and the last end."""
    words = scan(*text_bytes(texts), SPACE_SEPARATED, fold_case=True)
    return np.insert(words.hashes, words.first[1:], END_OF_TEXT), words.first + np.arange(len(words.first))


def pairs(stream: np.ndarray) -> np.ndarray:
    """A key for every token together with the one before it; a text follows the end mark of another."""
    before = np.concatenate([[END_OF_TEXT], stream[:-1]]) if len(stream) else stream
    return mix(before * np.uint64(BASE) + stream)


def _unpack(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _sums(owners: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    return pa.array(np.bincount(owners, values, count).astype(float))


def _block(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["part", "keys", "counts"])


def count_blocks(texts: DataFrame, ranges: int, length: int) -> DataFrame:
    """Counts of the single tokens (``length`` 1) or pairs (2) of each slice of texts, one block per key range."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            stream, _ = tokens(part.column("text"))
            keys, counts = np.unique(stream if length == 1 else pairs(stream), return_counts=True)
            yield _block(list(by_group(range_of(keys, ranges).astype(np.int64), keys, counts.astype(np.uint32))))

    return texts.mapInArrow(count, BLOCK)


def _place(keys: np.ndarray, level: int, probe: int, width: np.ndarray | np.uint64) -> np.ndarray:
    spread = mix(keys + np.uint64((level * PROBES + probe + 1) * BASE % 2**64))
    return ((spread >> np.uint64(32)) * width) >> np.uint64(32)


def filter_of(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of one key range, as large as its members need."""
    kept = counts >= LEAST
    keys, levels = keys[kept], np.round(np.log(counts[kept] / LEAST) / np.log(LEVEL_STEP)).astype(int)
    found = np.zeros(8 * max(1, BYTES_PER_MEMBER * int(np.sum(levels + 1))), bool)
    for level in range(min(int(levels.max(initial=-1)) + 1, MOST_LEVELS)):
        members = keys[levels >= level]
        for probe in range(PROBES):
            found[_place(members, level, probe, np.uint64(len(found)))] = True
    return np.packbits(found, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """Quantised counts of the n-grams in the key ranges from ``first`` on, of ``ranges`` in all.

    ``starts`` says at which byte of ``bits`` each range begins and the last ends.
    """

    ranges: int
    first: int
    starts: np.ndarray
    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which keys fall in the ranges of this filter."""
        at = range_of(keys, self.ranges)
        return (at >= np.uint64(self.first)) & (at < np.uint64(self.first + len(self.starts) - 1))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count that each key is stored with, 0 for keys that are not in the filter."""
        found, left = np.zeros(len(keys)), np.arange(len(keys))
        at = range_of(keys, self.ranges).astype(np.int64) - self.first
        start, width = self.starts[at], (np.diff(self.starts) * np.uint64(8))[at]
        for level in range(MOST_LEVELS):
            for probe in range(PROBES):
                place = _place(keys[left], level, probe, width[left])
                byte = self.bits[start[left] + (place >> np.uint64(3))]
                left = left[(byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
            if not len(left):
                break
            found[left] = LEAST * LEVEL_STEP**level
        return found


def filter_starts(stored: DataFrame, ranges: int) -> np.ndarray:
    """At which byte each key range begins in the whole filter, and the last ends; a range without a block takes one byte."""
    sizes = np.ones(ranges, np.int64)
    for part, size in stored.select("part", F.length("keys")).collect():
        sizes[part] = size
    return np.concatenate([[0], np.cumsum(sizes)])


def cuts(starts: np.ndarray, first: int, end: int, most: int) -> Iterator[tuple[int, int]]:
    """Cut the key ranges from ``first`` to before ``end`` into runs of about ``most`` bytes."""
    number = (starts[first:end] - starts[first]) // most
    return pairwise([first, *(np.flatnonzero(np.diff(number)) + first + 1).tolist(), end])


def fetch_filter(stored: DataFrame, starts: np.ndarray, first: int, end: int) -> CountFilter:
    """The filter of the key ranges from ``first`` to before ``end``, read from a table of blocks a few at a time."""
    bits = np.zeros(starts[end] - starts[first], np.uint8)
    for begin, stop in cuts(starts, first, end, FETCH_BYTES):
        for part, piece in stored.where(F.col("part").between(begin, stop - 1)).select("part", "keys").collect():
            bits[starts[part] - starts[first] : starts[part + 1] - starts[first]] = np.frombuffer(piece, np.uint8)
    return CountFilter(len(starts) - 1, first, (starts[first : end + 1] - starts[first]).astype(np.uint64), bits)


@dataclass(frozen=True)
class LanguageModel:
    """Word probabilities from a filter, to be mixed with those of word pairs, and exact counts of the commonest words."""

    stored: CountFilter
    n_tokens: int
    n_types: int
    rare_tokens: int
    rare_types: int
    words: np.ndarray
    word_counts: np.ndarray

    def probabilities(self, stream: np.ndarray, together: CountFilter, discount: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens whose pair falls in the ranges of ``together``, with two probabilities for each.

        These are its probability on its own, and after the token before it (0
        for pairs that are not stored). Words that occur once share the tokens of
        all such words, with as many unseen words.
        """
        words, which = np.unique(stream, return_inverse=True)
        counts = self.stored.counts(words)[which]
        rare = max(self.rare_tokens, 1) / (2 * self.rare_types + 1)
        before = np.concatenate([self.stored.counts(np.array([END_OF_TEXT])), counts[:-1]])[: len(counts)]
        keys = pairs(stream)
        at = np.flatnonzero(together.holds(keys))
        found, which = np.unique(keys[at], return_inverse=True)
        counts, before = counts[at], before[at]
        after = np.minimum(np.maximum(together.counts(found)[which] - discount, 0) / np.maximum(before, LEAST), 1.0)
        return at, np.where(counts > 0, counts, rare) / max(self.n_tokens, 1), np.where(before > 0, after, 0.0)

    def scores(self, stream: np.ndarray, first: np.ndarray, together: CountFilter, pair_weight: float) -> pa.Array:
        """For every text, the log10 probabilities of its tokens whose pair falls in the ranges of ``together``, added up."""
        at, alone, after = self.probabilities(stream, together)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return _sums(owner[at], np.log10(pair_weight * after + (1 - pair_weight) * alone), len(first) - 1)


def learn(texts: DataFrame, ranges: int) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """The model of all ``texts`` (id, text), and one block per key range of the exact word counts and of the pair filter."""
    def add_up(table: pa.Table) -> pa.Table:
        keys, counts = _add_up(_unpack(table, "keys", np.uint64), _unpack(table, "counts", np.uint32).astype(np.int64))
        return pa.Table.from_batches([_block([(table.column("part")[0].as_py(), keys.tobytes(), counts.tobytes())])])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _unpack(batch, "counts", np.int64)
            sizes = np.log2(counts).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(64)), pa.array(np.bincount(sizes, minlength=64)),
                 pa.array(np.bincount(sizes, counts, 64).astype(np.int64))], ["size", "types", "tokens"])

    vocabulary = cut_lineage(count_blocks(texts, ranges, 1).groupBy("part").applyInArrow(add_up, BLOCK))
    sizes = vocabulary.mapInArrow(measure, "size long, types long, tokens long").groupBy("size").agg(
        F.sum("types").alias("types"), F.sum("tokens").alias("tokens"))
    types, total = np.zeros(64, np.int64), np.zeros(64, np.int64)
    for size, n_types, n_tokens in sizes.collect():
        types[size], total[size] = n_types, n_tokens
    common_size = int(np.argmax(np.cumsum(types[::-1])[::-1] <= COMMON_WORDS))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = _unpack(batch, "keys", np.uint64), _unpack(batch, "counts", np.int64)
            kept = counts >= 1 << common_size
            yield _block([(-1, keys[kept].tobytes(), counts[kept].tobytes())])

    def store(table: pa.Table) -> pa.Table:
        keys, counts = _add_up(_unpack(table, "keys", np.uint64), _unpack(table, "counts", np.uint32).astype(np.int64))
        return pa.Table.from_batches([_block([(table.column("part")[0].as_py(), filter_of(keys, counts), b"")])])

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _block([(part, filter_of(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64)), b"")
                          for part, keys, counts in zip(*(batch.column(name).to_pylist() for name in ("part", "keys", "counts")))])

    together = cut_lineage(count_blocks(texts, ranges, 2).groupBy("part").applyInArrow(store, BLOCK))
    words = vocabulary.mapInArrow(common, BLOCK).collect()
    keys, counts = _add_up(np.frombuffer(b"".join(bytes(r.keys) for r in words), np.uint64),
                           np.frombuffer(b"".join(bytes(r.counts) for r in words), np.int64))
    alone = cut_lineage(vocabulary.mapInArrow(store_words, BLOCK))
    model = LanguageModel(fetch_filter(alone, filter_starts(alone, ranges), 0, ranges), int(total.sum()), int(types.sum()),
                          int(total[0]), int(types[0]), keys, counts)
    return model, vocabulary, together


def tune(shared: Broadcast, parts: list[Broadcast], texts: DataFrame) -> float:
    """The weight of pairs that makes all training texts likeliest, each pair left out of its own count once.

    The weight depends on how much likelier each token is after the one before
    it than on its own. These ratios are counted in narrow steps.
    """
    def ratios(part: Broadcast) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 * OCTAVES * OCTAVE_STEPS + 1, np.int64)
            for batch in text_slices(batches):
                _, alone, after = shared.value.probabilities(tokens(batch.column("text"))[0], part.value, discount=1.0)
                steps = np.round(np.log2(np.maximum(after / alone, 2.0**-OCTAVES)) * OCTAVE_STEPS).astype(np.int64)
                total += np.bincount(np.minimum(steps + OCTAVES * OCTAVE_STEPS, len(total) - 1), minlength=len(total))
            step = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(total[step])], ["step", "tokens"])

        return texts.select("text").mapInArrow(count, "step long, tokens long")

    found = reduce(DataFrame.union, map(ratios, parts)).groupBy("step").agg(F.sum("tokens")).collect()
    if not found:
        return 0.0
    step, number = np.array(sorted(map(tuple, found)), float).T
    ratio = np.where(step > 0, 2.0 ** (step / OCTAVE_STEPS - OCTAVES), 0.0)
    weight = 0.5
    for _ in range(50):
        weight = float(np.average(weight * ratio / (weight * ratio + 1 - weight), weights=number))
    return weight


def score_texts(documents: DataFrame, training: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the model, and under exact smoothed word counts.

    The model learns from the rows that meet ``training``, a condition on the id
    column; a null condition counts as not met. Tokens are words between ASCII
    white space, A-Z as a-z, and one end mark; a null text is the end mark alone.
    Returns id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score and score for every input row; null and repeated ids are allowed.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    learnt = documents.where(F.lit(True) if training is None else training).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ranges = group_count(rows)
    model, vocabulary, together = learn(learnt, ranges)
    shared = spark.sparkContext.broadcast(model)
    starts = filter_starts(together, ranges)
    parts = [spark.sparkContext.broadcast(fetch_filter(together, starts, *run)) for run in cuts(starts, 0, ranges, PART_BYTES)]
    weight = tune(shared, parts, learnt)
    first_part = parts[0]
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    if len(parts) > 1:
        rows = cut_lineage(rows)  # a row has the same number for every part

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            stream, first = tokens(part.column("text"))
            owner = np.repeat(np.arange(len(part)), np.diff(first))
            at = np.minimum(np.searchsorted(model.words, stream), max(len(model.words) - 1, 0))
            common = model.words[at] == stream if len(model.words) else np.zeros(len(stream), bool)
            logs = np.log10(model.word_counts[at[common]] + SMOOTHING)
            rare = np.split(stream[~common], np.searchsorted(owner[~common], np.arange(1, len(part))))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("row"), pa.array(np.diff(first)), pa.array(np.bincount(owner[common], minlength=len(part))),
                 _sums(owner[common], logs, len(part)), model.scores(stream, first, first_part.value, weight),
                 pa.array([r.tobytes() for r in rare], pa.binary())], ["id", "row", "n_tokens", "known", "logs", "score", "rare"])

    def score_more(stored: Broadcast) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), shared.value.scores(*tokens(part.column("text")), stored.value, weight)], ["row", "more"])

        return rows.select("row", "text").mapInArrow(add, "row long, more double")

    scored = cut_lineage(rows.mapInArrow(score, f"id {id_type}, row long, n_tokens long, known long, logs double, score double, rare binary"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _unpack(batch, "rare", np.uint64)
            sizes = np.array([len(r) // 8 for r in batch.column("rare").to_pylist()], np.int64)
            yield _block(list(by_group(range_of(keys, ranges).astype(np.int64), keys, np.repeat(np.asarray(batch.column("row")), sizes))))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, rows = _unpack(asked, "keys", np.uint64), _unpack(asked, "counts", np.int64)
        words, counts = _unpack(known, "keys", np.uint64), _unpack(known, "counts", np.int64)
        at = np.minimum(np.searchsorted(words, keys), max(len(words) - 1, 0))
        found = np.where(words[at] == keys, counts[at], 0) if len(words) else np.zeros(len(keys), np.int64)
        row, which = np.unique(rows, return_inverse=True)
        return pa.table({"row": row, "rare_known": np.bincount(which, found > 0, len(row)).astype(np.int64),
                         "rare_logs": _sums(which, np.log10(found + SMOOTHING), len(row))})

    asked = scored.where(F.length("rare") > 0).select("row", "rare").mapInArrow(ask, BLOCK)
    answers = asked.groupBy("part").cogroup(vocabulary.groupBy("part")).applyInArrow(answer, "row long, rare_known long, rare_logs double")
    answers = reduce(lambda all_rows, more: all_rows.unionByName(more, allowMissingColumns=True), map(score_more, parts[1:]),
                     answers.withColumn("more", F.lit(0.0)))
    answers = answers.groupBy("row").agg(*(F.sum(name).alias(name) for name in ("rare_known", "rare_logs", "more")))
    scale = float(np.log10(model.n_tokens + SMOOTHING * (model.n_types + 1)))
    whole = scored.join(answers, "row", "left")
    return whole.select(
        F.col("id").alias(id_column), "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
