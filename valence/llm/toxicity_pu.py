"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so it can't stand for clean text.
Non-negative positive-unlabelled learning corrects for that: with a share
``prior`` of toxic documents, the risk on clean text is the risk on unlabelled
text minus ``prior`` times the risk of taking toxic text for clean. When that
difference falls below zero the model has begun to learn the sample by heart,
and the step is taken back instead.

The model is linear over the words of a document, each counted once. It is
fitted with numpy on a bounded sample and then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.llm.key_exchange import sorted_runs
from valence.llm.words import ALPHANUMERIC, scan, text_bytes, text_slices

TOXIC_ROWS = 4_000
UNLABELLED_ROWS = 12_000
CALIBRATION_ROWS = 8_000
MIN_EVIDENCE = 14.0
DECISION = 0.7


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, word hash) of every distinct word of every text, A-Z as a-z."""
    words = scan(*text_bytes(texts), ALPHANUMERIC, fold_case=True)
    rows, hashes, _ = sorted_runs(words.doc, words.hashes)
    return rows, hashes


@dataclass
class Model:
    """Sorted word hashes, their weights, and the line from a document's sum to its score."""

    words: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def sums(self, rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
        if not len(self.words):
            return np.zeros(count)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.bincount(rows, np.where(self.words[at] == hashes, self.weights[at], 0.0), count)

    def score(self, rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
        return _sigmoid(self.slope * self.sums(rows, hashes, count) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Words that toxic texts have more often than unlabelled ones, by a likelihood-ratio test of ``MIN_EVIDENCE``."""
    words, inside = np.unique(np.concatenate(toxic), return_counts=True)
    others, outside = np.unique(np.concatenate(unlabelled), return_counts=True)
    at = np.minimum(np.searchsorted(others, words), len(others) - 1) if len(others) else np.zeros(len(words), int)
    outside = np.where(others[at] == words, outside[at], 0) if len(others) else np.zeros(len(words))
    n, m = len(toxic), len(unlabelled)
    overall = (inside + outside) / (n + m)

    def surprise(seen: np.ndarray, total: int, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / (total * expected)), 0.0)

    evidence = 2 * (surprise(inside, n, overall) + surprise(n - inside, n, np.maximum(1 - overall, 1e-12))
                    + surprise(outside, m, overall) + surprise(m - outside, m, np.maximum(1 - overall, 1e-12)))
    return words[(evidence >= MIN_EVIDENCE) & (inside * m > outside * n)]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05,
        penalty: float = 0.002) -> Model:
    """Minimise the non-negative risk by gradient steps of adaptive size.

    Only telling words carry weight, and ``penalty`` pulls their weights to zero.
    """
    words = telling_words(toxic, unlabelled)

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        hashes = np.concatenate(texts)
        at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
        known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
        return rows[known], at[known]

    sides = [(*matrix(toxic), len(toxic)), (*matrix(unlabelled), len(unlabelled))]
    weights, bias = np.zeros(len(words)), 0.0
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        outputs = [np.bincount(rows, weights[at], count) + bias for rows, at, count in sides]
        toxic_output, other_output = outputs
        clean_risk = np.logaddexp(0, other_output).mean() - prior * np.logaddexp(0, toxic_output).mean()
        as_clean = [prior * _sigmoid(toxic_output) / len(toxic), _sigmoid(other_output) / len(unlabelled)]
        if clean_risk >= 0:
            slopes = [-prior * _sigmoid(-toxic_output) / len(toxic) - as_clean[0], as_clean[1]]
        else:
            slopes = [as_clean[0], -as_clean[1]]
        gradient = sum(np.append(np.bincount(at, slope[rows], len(words)), slope.sum()) for (rows, at, _), slope in zip(sides, slopes))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        moved = weights - change[:-1]
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        bias -= change[-1]
    return Model(words, weights, 1.0, bias)


def calibrate(model: Model, sums: np.ndarray, toxic: np.ndarray) -> None:
    """Shift scores so that ``DECISION`` falls on the cut with the fewest errors among labelled rows."""
    levels = np.unique(sums)
    if len(levels) < 2 or toxic.all() or not toxic.any():
        return
    cuts = (levels[1:] + levels[:-1]) / 2
    missed = np.searchsorted(np.sort(sums[toxic]), cuts)
    wrong = (~toxic).sum() - np.searchsorted(np.sort(sums[~toxic]), cuts)
    cut = cuts[np.argmin(missed + wrong)]
    model.offset = float(np.log(DECISION / (1 - DECISION)) - model.slope * cut)


def learn(documents: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS,
          calibration_rows: int = CALIBRATION_ROWS) -> Model:
    """Fit on at most so many toxic, unlabelled and calibration rows, picked by a hash of their ids.

    ``documents`` has the columns id and text, ``labels`` id and toxic. The share
    of toxic documents is that of the calibration rows.
    """
    def pick(rows: DataFrame, role: str, most: int) -> DataFrame:
        return (rows.select("id", F.lit(role).alias("role"), F.col("toxic").cast("int").alias("toxic")).distinct()
                .orderBy(F.xxhash64("id"), "id", "toxic").limit(most))

    known = labels.where("id is not null and toxic is not null")
    picked = (pick(known.where("toxic = 1"), "toxic", toxic_rows).union(pick(known, "calibration", calibration_rows))
              .union(pick(documents.where("id is not null").withColumn("toxic", F.lit(None)), "unlabelled", unlabelled_rows)))
    rows = documents.join(F.broadcast(picked), "id").select("text", "role", "toxic")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owners, hashes = distinct_words(part.column("text"))
            own = np.split(hashes, np.searchsorted(owners, np.arange(1, len(part))))
            yield pa.RecordBatch.from_arrays(
                [part.column("role"), part.column("toxic"), pa.array([h.tobytes() for h in own], pa.binary())], ["role", "toxic", "words"])

    sample = sorted(rows.mapInArrow(words, "role string, toxic int, words binary").collect(), key=lambda r: (r.role, bytes(r.words)))
    by_role = {role: [np.frombuffer(r.words, np.uint64) for r in sample if r.role == role] for role in ("toxic", "unlabelled", "calibration")}
    toxic = np.array([r.toxic == 1 for r in sample if r.role == "calibration"], bool)
    if not by_role["toxic"] or not by_role["unlabelled"]:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 1.0, -5.0)
    model = fit(by_role["toxic"], by_role["unlabelled"], float(toxic.mean()))
    checked = by_role["calibration"]
    sums = model.sums(np.repeat(np.arange(len(checked)), [len(w) for w in checked]), np.concatenate(checked), len(checked))
    calibrate(model, sums, toxic)
    return model


def score_documents(documents: DataFrame, labels: DataFrame, training: Column | None = None, id_column: str = "doc_id",
                    text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Toxicity from 0 to 1 of every text; ``DECISION`` and more counts as toxic.

    ``training`` is a condition on the id column; rows that fail it take no part
    in learning. Only the words of a text decide its score, so a null text gets
    that of an empty one. Null and repeated ids are passed through. Without
    toxic rows to learn from, every score is near zero.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    usable = F.lit(True) if training is None else training
    model = learn(documents.where(usable).select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                  labels.where(usable).select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = model.score(*distinct_words(part.column("text")), len(part))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], ["id", "score"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_column)
