"""Quality rules judged together by an isolation forest.

Rules measure each document: symbols, repeated lines and passages, capitals,
word lengths. A forest of random splits, grown on a bounded sample, isolates
documents with unusual statistics after few splits. The path length at which a
document counts as anomalous is calibrated on rows labelled good or bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.key_exchange import sorted_runs
from valence.llm.words import (LINES, SPACE_SEPARATED, byte_table, covered, mix, per_text, scan, text_bytes, text_slices,
                               windows)

SYMBOLS = byte_table(b"#*$%&|<>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CAPITALS = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = byte_table(b"!?.,;:")
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LABELLED_ROWS = 20_000
NORMAL_SHARE = 0.999
LOST_GOOD_WEIGHT = 3


def _in_document(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(docs.astype(np.uint64)))


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rule counts (one row per text, columns ``COUNTS``) and the ratios that the forest sees."""
    data, offsets = text_bytes(texts)
    words = scan(data, offsets, SPACE_SEPARATED)
    n_words = words.counts
    starts_character = (data & 0xC0) != 0x80
    word_chars = per_text(starts_character & SPACE_SEPARATED[data], offsets)
    symbols = per_text(SYMBOLS[data], offsets)

    lines = scan(data, offsets, LINES)
    held = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owners, _, _ = sorted_runs(lines.doc[held], lines.hashes[held])
    n_lines = np.bincount(lines.doc[held], minlength=len(n_words))
    dup_lines = n_lines - np.bincount(owners, minlength=len(n_words))

    hashes, at = windows(words, REPEAT_WINDOW)
    keys = _in_document(hashes, words.doc[at])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else at
    repeat_words = per_text(covered(again, REPEAT_WINDOW, len(words.starts)), words.first)

    distinct, _, _ = sorted_runs(words.doc, words.hashes)
    n_distinct = np.bincount(distinct, minlength=len(n_words))
    many, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    counts = np.stack([n_words, word_chars, symbols, dup_lines, repeat_words], axis=1).astype(np.int64)
    ratios = np.stack([
        symbols / chars, dup_lines / np.maximum(n_lines, 1), repeat_words / many, word_chars / many,
        per_text(CAPITALS[data], offsets) / chars, per_text(MARKS[data], offsets) / many,
        np.log(many) - np.log(np.maximum(n_distinct, 1))], axis=1)
    return counts, ratios


def _mean_path(size: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``size`` rows."""
    size = np.maximum(np.asarray(size, float), 1.0)
    return np.where(size > 1, 2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size, 0.0)


@dataclass
class Forest:
    """Random split trees as arrays: per node its column (-1 in a leaf), its split value and its left child or path length."""

    column: np.ndarray
    value: np.ndarray
    left: np.ndarray
    scale: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: 2 to the power of minus the mean path length over the expected one."""
        total = np.zeros(len(rows))
        for column, value, left in zip(self.column, self.value, self.left):
            node = np.zeros(len(rows), np.int64)
            while (inner := column[node] >= 0).any():
                go = np.flatnonzero(inner)
                at = node[go]
                node[go] = left[at] + (rows[go, column[at]] >= value[at])
            total += value[node]
        return 2.0 ** (-total / len(self.column) / self.scale)


def grow(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> Forest:
    """Grow ``trees`` trees, each on ``sample`` random rows, by random columns and split values."""
    random = np.random.default_rng(seed)
    size = min(sample, len(rows))
    depth = int(np.ceil(np.log2(max(size, 2))))
    grown = []
    for _ in range(trees):
        column, value, left = [-1], [0.0], [0]
        pending = [(0, rows[random.choice(len(rows), size, replace=False)], 0)]
        while pending:
            node, part, level = pending.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            open_columns = np.flatnonzero(high > low)
            if level >= depth or not len(open_columns):
                value[node] = level + float(_mean_path(len(part)))
                continue
            chosen = int(random.choice(open_columns))
            split = random.uniform(low[chosen], high[chosen])
            column[node], value[node], left[node] = chosen, split, len(column)
            below = part[:, chosen] < split
            for side in (part[below], part[~below]):
                if not len(side):
                    side = part
                pending.append((len(column), side, level + 1))
                column.append(-1)
                value.append(0.0)
                left.append(0)
        grown.append((column, value, left))
    width = max(len(tree[0]) for tree in grown)
    fill = lambda i, pad: np.array([list(tree[i]) + [pad] * (width - len(tree[i])) for tree in grown])
    return Forest(fill(0, -1), fill(1, 0.0), fill(2, 0), float(_mean_path(size)) or 1.0)


@dataclass
class Judge:
    """A forest over rule excesses, and the anomaly from which a document is rejected."""

    low: np.ndarray
    high: np.ndarray
    forest: Forest
    threshold: float

    def excess(self, ratios: np.ndarray) -> np.ndarray:
        """How far each ratio lies outside its normal range, on a coarse logarithmic scale that ignores small steps."""
        outside = np.maximum(np.maximum(self.low - ratios, ratios - self.high), 0)
        return np.round(np.log1p(outside / np.maximum(self.high - self.low, 1e-3)), 1)

    def anomaly(self, ratios: np.ndarray) -> np.ndarray:
        return self.forest.score(self.excess(ratios)) if len(ratios) else np.zeros(0)


def base_failures(counts: np.ndarray) -> np.ndarray:
    """Documents with too few words or too many repeated ones."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def fit_judge(ratios: np.ndarray, good: np.ndarray) -> Judge | None:
    """Normal ranges from the good rows, a forest from all rows, and the threshold with the fewest errors.

    A lost good document weighs ``LOST_GOOD_WEIGHT`` times a missed bad one.
    Without good rows there is no judge; without bad ones it rejects only what
    is more unusual than every good row.
    """
    if not good.any():
        return None
    low, high = np.quantile(ratios[good], [(1 - NORMAL_SHARE) / 2, (1 + NORMAL_SHARE) / 2], axis=0)
    judge = Judge(low, high, None, 1.0)
    judge.forest = grow(judge.excess(ratios))
    scores = judge.anomaly(ratios)
    levels = np.unique(scores)
    cuts = np.append((levels[1:] + levels[:-1]) / 2, (levels[-1] + 1) / 2)
    lost = good.sum() - np.searchsorted(np.sort(scores[good]), cuts)
    missed = np.searchsorted(np.sort(scores[~good]), cuts)
    judge.threshold = float(cuts[np.argmin(LOST_GOOD_WEIGHT * lost + missed)])
    return judge


def verdicts(texts: pa.Array, judge: Judge | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rule counts, base failures, anomalies, and which texts are kept."""
    counts, ratios = measure(texts)
    failed = base_failures(counts)
    anomaly = judge.anomaly(ratios) if judge else np.zeros(len(counts))
    return counts, failed, anomaly, ~failed & (anomaly < judge.threshold if judge else True)


def judge_from_labels(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> Judge | None:
    """Fit a judge on at most ``most`` labelled rows, picked by a hash of their ids. ``quality`` is 1 for good."""
    picked = (labels.where("quality is not null and id is not null").select("id", "quality")
              .orderBy(F.xxhash64("id"), "id", "quality").limit(most))
    rows = documents.join(F.broadcast(picked), "id").select("text", "quality")

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts, values = measure(part.column("text"))
            kept = ~base_failures(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values[kept]), pa.list_(pa.float64())), part.column("quality").filter(pa.array(kept)).cast(pa.int32())],
                ["ratios", "quality"])

    found = sorted(map(tuple, rows.mapInArrow(ratios, "ratios array<double>, quality int").collect()))
    if not found:
        return None
    return fit_judge(np.array([values for values, _ in found]), np.array([quality == 1 for _, quality in found]))


def judge_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    quality_column: str = "quality") -> DataFrame:
    """Rule counts of every document, whether it fails the base rules, its anomaly, and whether it is kept.

    One row per input row, in the input's partitions. A null text has no words
    and fails the base rules. Null and repeated ids are passed through. Without
    labelled good rows, the base rules alone decide.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    judge = judge_from_labels(rows, labels.select(labels[id_column].alias("id"), labels[quality_column].alias("quality")))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts, failed, anomaly, kept = verdicts(part.column("text"), judge)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(column) for column in counts.T), pa.array(failed), pa.array(anomaly), pa.array(kept)],
                ["id", *COUNTS, "base_failed", "anomaly", "kept"])

    counted = ", ".join(f"{name} long" for name in COUNTS)
    judged = rows.mapInArrow(decide, f"id {id_type}, {counted}, base_failed boolean, anomaly double, kept boolean")
    return judged.withColumnRenamed("id", id_column)


def keep_good(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              quality_column: str = "quality") -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns as they are."""
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    judge = judge_from_labels(rows, labels.select(labels[id_column].alias("id"), labels[quality_column].alias("quality")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            yield part.filter(pa.array(verdicts(part.column(text_column), judge)[3]))

    return documents.mapInArrow(keep, documents.schema)
