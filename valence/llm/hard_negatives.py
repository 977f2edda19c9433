"""Hard negatives of anchor vectors: rows of another label that score almost as high as a positive.

Vectors are ordered along a Hilbert curve, so neighbours lie in the same block,
and every block keeps the lowest and highest value of each dimension. From
these, interval arithmetic gives the range in which an anchor's scores with a
block must lie. An anchor reads only the blocks whose range meets the scores it
looks for: first those of its positives, then the windows below each positive.
All results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from valence.llm.stored import store
from valence.operators.naive_bayes import finite_vectors

BLOCK_ROWS = 1024
#: Anchors that are sent to the tasks together; more take further passes over their blocks.
ANCHORS_AT_ONCE = 16_384
CURVE_DIMS, CURVE_BITS = 8, 7
#: Scaled components are held to this range.
LARGEST = 2**31 - 1
#: Blocks to read are named in a filter by this many ranges of block numbers at most.
RANGES = 100
BLOCK_TYPE = pa.struct([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64())), ("least", pa.int64())])
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
NONE = np.iinfo(np.int64).min


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of every row of ``cells``, whose columns are coordinates of ``bits`` bits.

    Follows the transposed form of Skilling (2004): undo the rotations from the
    highest bit down, then Gray-decode and interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for row in x:
            flip = (row & q) != 0
            swap = np.where(flip, 0, (x[0] ^ row) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    keys = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> b) & 1)
    return keys


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """List column as rows of ``dims`` numbers; shorter lists end in zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten())
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    full = np.zeros((len(column), dims), values.dtype)
    full[np.arange(dims) < lengths[:, None]] = values
    return full


def scores(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Inner products of integer rows; floating point is used where it is exact."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * max(1, one.shape[1])
    return (one.astype(float) @ two.T.astype(float)).astype(np.int64) if largest < 2**53 else one @ two.T


def score_ranges(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with a row between ``low`` and ``high``, per block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return scores(up, low) + scores(down, high), scores(up, high) + scores(down, low)


def _best(values: np.ndarray, allowed: np.ndarray, most: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` greatest allowed values of each row that reach ``least``, and all ties with the last."""
    values = np.where(allowed, values, NONE)
    if values.shape[1] > most:
        least = np.maximum(least, np.partition(values, -most, axis=1)[:, -most])
    return np.nonzero(allowed & (values >= least[:, None]))


@dataclass
class Search:
    """What a group of anchors looks for: in each window, the best rows of the same or of another label.

    ``lowest`` and ``highest`` are the scores that bound the windows, one column per window.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same: bool
    most: int

    def needs(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchors (rows) must read which blocks (columns)."""
        least, greatest = score_ranges(self.vectors, low, high)
        met = (greatest[:, :, None] >= self.lowest[:, None]) & (least[:, :, None] <= self.highest[:, None])
        return met.any(axis=2)

    def choose(self, blocks: DataFrame) -> DataFrame:
        """The blocks that any anchor must read, found from their value ranges alone."""
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                low, high = (_matrix(batch.column(c), self.vectors.shape[1]) for c in ("low", "high"))
                yield pa.RecordBatch.from_arrays([batch.column("block").filter(pa.array(self.needs(low, high).any(axis=0)))], ["block"])

        numbers = np.sort([r["block"] for r in blocks.select("block", "low", "high").mapInArrow(chosen, "block long").collect()])
        if not len(numbers):
            return blocks.where("false")
        gaps = np.diff(numbers)
        cuts = np.sort(np.argsort(gaps, kind="stable")[::-1][: RANGES - 1])
        cuts = cuts[gaps[cuts] > 1]
        ranges = zip(numbers[np.concatenate([[0], cuts + 1])], numbers[np.concatenate([cuts, [len(numbers) - 1]])])
        wanted = F.lit(False)
        for begin, end in ranges:
            wanted = wanted | F.col("block").between(int(begin), int(end))
        return blocks.where(wanted)

    def run(self, blocks: DataFrame) -> DataFrame:
        """anchor (its place), part (window), id, score: the best rows of every window."""
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = self.lowest.shape[1]
            least = self.lowest.copy()
            best = np.zeros((0, 4), np.int64)
            for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
                dims = self.vectors.shape[1]
                at = np.flatnonzero(self.needs(*(_matrix(block.column(c), dims) for c in ("low", "high")))[:, 0])
                if not len(at):
                    continue
                ids, labels = (np.asarray(block.column(c).flatten()) for c in ("ids", "labels"))
                values = scores(self.vectors[at], np.asarray(block.column("vectors").flatten()).astype(np.int64).reshape(-1, dims))
                allowed = ((labels == self.labels[at, None]) == self.same) & (ids != self.ids[at, None])
                new = [best]
                for w in range(windows):
                    row, column = _best(values, allowed & (values >= self.lowest[at, w, None]) & (values <= self.highest[at, w, None]), self.most, least[at, w])
                    new.append(np.stack([at[row], np.full(len(row), w), ids[column], values[row, column]], axis=1))
                best = np.concatenate(new)
                best = best[np.lexsort((best[:, 2], -best[:, 3], best[:, 1], best[:, 0]))]
                key = best[:, 0] * windows + best[:, 1]
                place = np.arange(len(key)) - np.searchsorted(key, key)
                best, key, place = best[place < self.most], key[place < self.most], place[place < self.most]
                full = place == self.most - 1
                least.reshape(-1)[key[full]] = best[full, 3]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], ["anchor", "part", "id", "score"])

        rows = self.choose(blocks).select("low", "high", "ids", "labels", "vectors").mapInArrow(found, "anchor long, part long, id long, score long")
        order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.most)


def build_blocks(rows: DataFrame, positives: int) -> DataFrame:
    """Blocks of the rows (id, label, vector, anchor) in curve order, with their value ranges.

    ``anchors`` lists the anchors of a block, each with a score that its positives reach at least.
    """
    spread = rows.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim").agg(F.avg("x").alias("mean"), F.coalesce(F.stddev_pop("x"), F.lit(0.0)).alias("sd")).collect()
    dims = 1 + max((r["dim"] for r in spread), default=0)
    axes = sorted(spread, key=lambda r: (-r["sd"], r["dim"]))[:CURVE_DIMS]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), dims)
            cells = [((x[:, a["dim"]] - a["mean"]) / (a["sd"] or 1) * 2 ** (CURVE_BITS - 1) / 3).clip(-(2 ** (CURVE_BITS - 1)), 2 ** (CURVE_BITS - 1) - 1) for a in axes]
            keys = hilbert_keys(np.floor(np.stack(cells, axis=1)) + 2 ** (CURVE_BITS - 1), CURVE_BITS) if cells else np.zeros(len(x), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(batch.column(c) for c in ("id", "label", "vector", "anchor"))], ["key", "id", "label", "vector", "anchor"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.Table] = []

        def block(table: pa.Table) -> pa.RecordBatch:
            ids, labels, anchor = (np.asarray(table[c]) for c in ("id", "label", "anchor"))
            x = _matrix(table["vector"].combine_chunks(), dims)
            at = np.flatnonzero(anchor)
            near = np.where((labels == labels[at, None]) & (ids != ids[at, None]), scores(x[at], x), NONE)
            near = np.sort(near, axis=1)[:, -positives] if near.shape[1] >= positives else np.full(len(at), NONE)
            anchors = [{"id": ids[i], "label": labels[i], "vector": x[i], "least": n} for i, n in zip(at, near)]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([x.min(axis=0)]), pa.array([x.max(axis=0)]), pa.array([ids]), pa.array([labels]),
                 pa.array([x.astype(np.int32).reshape(-1)]), pa.array([anchors], pa.list_(BLOCK_TYPE))],
                ["block", "low", "high", "ids", "labels", "vectors", "anchors"])

        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            while sum(map(len, waiting)) >= BLOCK_ROWS:
                held = pa.concat_tables(waiting)
                waiting = [held.slice(BLOCK_ROWS)]
                yield block(held.slice(0, BLOCK_ROWS))
                number += 1
        if sum(map(len, waiting)):
            yield block(pa.concat_tables(waiting))

    keyed = rows.mapInArrow(place, "key long, id long, label long, vector array<long>, anchor boolean")
    ordered = keyed.repartitionByRange("key", "id").dropDuplicates(["key", "id", "label", "vector"]).sortWithinPartitions("key", "id", "label", "vector")
    return store(ordered.mapInArrow(cut, "block long, low array<long>, high array<long>, ids array<long>, labels array<long>, vectors array<int>, "
                                         "anchors array<struct<id: long, label: long, vector: array<long>, least: long>>"), "vector-blocks")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80,
                        id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the vectors' components times ``scale``,
    rounded down. The positives of an anchor are its ``positives`` best other
    rows of the same label, ties going to the smaller id. For each of them, the
    best ``negatives`` rows of another label are returned whose score lies
    between ``percent`` percent of the positive's and the positive's own.

    Rows take no part if their id or label is null, or if their vector is null
    or has a null or non-finite component. Missing components of a shorter
    vector are zeros. Repeated rows count once. Different rows with one id are
    candidates of their own, but never for each other; the one with the
    smallest label, then vector, is the anchor. Other columns are ignored.
    """
    named = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].cast("long").alias("label"),
                           vectors[vector_column].alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    scaled = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    rows = finite_vectors(named.where("id is not null and label is not null"), "vector").withColumn("vector", scaled)
    blocks = build_blocks(rows, positives)
    held = blocks.select("block", F.explode("anchors").alias("a")).groupBy("a.id").agg(F.min(F.struct("a.label", "a.vector", "a.least", "block")).alias("a"))
    held = store(held.select("id", "a.*"), "anchors")
    groups = -(-held.count() // ANCHORS_AT_ONCE)
    if not groups:
        return vectors.sparkSession.createDataFrame([], RESULT)
    edges = held.approxQuantile("block", [i / groups for i in range(1, groups)], 0.01) if groups > 1 else []
    group = sum((F.when(F.col("block") > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    results = [_mine(blocks, held.where(group == i), positives, negatives, percent) for i in range(groups)]
    mined = results[0]
    for result in results[1:]:
        mined = mined.union(result)
    return mined


def _mine(blocks: DataFrame, anchors: DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    """Hard negatives of a group of anchors that is small enough to be sent to every task."""
    rows = anchors.orderBy("id").collect()
    ids, labels, least = (np.array([r[c] for r in rows], np.int64) for c in ("id", "label", "least"))
    x = np.array([r["vector"] for r in rows], np.int64)
    free = np.full((len(rows), 1), np.iinfo(np.int64).max)
    found = Search(ids, labels, x, least[:, None], free, True, positives).run(blocks).collect()
    partner, score = np.full((2, len(rows), positives), -1, np.int64)
    for r in found:
        partner[r["anchor"], r["rank"] - 1], score[r["anchor"], r["rank"] - 1] = r["id"], r["score"]
    known = np.zeros(score.shape, bool)
    known[[r["anchor"] for r in found], [r["rank"] - 1 for r in found]] = True
    lowest = np.where(known & (score >= 0), -(-percent * score // 100), 1)
    highest = np.where(known & (score >= 0), score, 0)
    hard = Search(ids, labels, x, lowest, highest, False, negatives).run(blocks)
    pairs = [(a, p, int(ids[a]), int(partner[a, p]), int(score[a, p])) for a, p in zip(*(c.tolist() for c in np.nonzero(known)))]
    pairs = blocks.sparkSession.createDataFrame(pairs, "anchor long, part long, anchor_id long, positive_id long, positive_score long")
    return hard.join(F.broadcast(pairs), ["anchor", "part"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
