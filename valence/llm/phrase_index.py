"""A positional inverted index of a corpus, and exact phrase and proximity search in it.

The index is a table of segments. A segment covers a few megabytes of documents
and holds, for each of its terms, the sorted positions where the term occurs.
Segments are written by the tasks that read the documents and searched where
they are read, so neither step shuffles, and a term that occurs everywhere only
adds to the segments it occurs in.

A search looks the query terms up in a segment, starts each phrase from its
rarest term there, and intersects the lists of the other terms, each shifted by
the term's offset in the phrase. Exact phrases whose hash no run of words in the
segment has are left out beforehand, so a segment takes time for the phrases it
may hold and not for all phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.words import ALPHANUMERIC, Words, scan, text_bytes, text_slices, windows
from valence.session import work_dir

QUERY_BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item: string, start: int, end: int>>"
#: A segment is a row of several megabytes. By default, Parquet looks at its buffers after every hundred rows only.
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20, "parquet.enable.dictionary": False,
                "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1,
                "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1}


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per segment: its documents' ids, their first words, and the postings of its terms.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z. Null
    and empty texts stay in the index as documents without words.
    """
    id_type = documents.schema[id_column].dataType.simpleString()

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = scan(*text_bytes(part.column("text")), ALPHANUMERIC, fold_case=True)
            order = np.argsort(words.hashes, kind="stable")
            ordered = words.hashes[order]
            begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
            ids = part.column("id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), _packed(words.first, np.int32),
                 _packed(ordered[begins], np.uint64), _packed(begins, np.int32), _packed(order, np.int32)],
                ["ids", "first_words", "terms", "term_starts", "positions"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return rows.mapInArrow(
        segment, f"ids array<{id_type}>, first_words binary, terms binary, term_starts binary, positions binary")


def store_index(index: DataFrame, job: str = "phrase-index") -> DataFrame:
    """Write ``index`` to the shared work folder in row groups of a few segments, and read it back.

    A reader holds one row group at a time, so its memory does not grow with the files.
    """
    path = work_dir(index.sparkSession, job)
    index.write.options(**FILE_OPTIONS).parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def _packed(values: np.ndarray, kind: type) -> pa.Array:
    return pa.array([values.astype(kind).tobytes()], pa.binary())


@dataclass
class Phrases:
    """Query phrases as rows of term numbers, -1 past a phrase's end, and the item each came from."""

    terms: np.ndarray
    grid: np.ndarray
    lengths: np.ndarray
    item: np.ndarray


@dataclass
class PhraseTable:
    """All query phrases, ordered by hash: where each begins in ``words``, its length and its item."""

    keys: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    words: np.ndarray
    names: list[str]

    def take(self, at: np.ndarray) -> Phrases:
        """The phrases with the numbers ``at``."""
        lengths = self.lengths[at].astype(np.int64)
        steps = np.arange(lengths.max(initial=1))
        inside = steps < lengths[:, None]
        terms, numbers = np.unique(self.words[(self.first[at, None] + steps)[inside]], return_inverse=True)
        grid = np.full(inside.shape, -1)
        grid[inside] = numbers
        return Phrases(terms, grid, lengths, self.item[at].astype(np.int64))

    def marks(self) -> np.ndarray:
        """Which leading bits the hashes have, so that most other hashes need no search."""
        bits = min(len(self.keys).bit_length() + 4, 26)
        marks = np.zeros(1 << bits, bool)
        marks[self.keys >> np.uint64(64 - bits)] = True
        return marks

    def possible(self, row: dict, marks: np.ndarray) -> np.ndarray:
        """Numbers of the phrases whose hash some run of words in a segment has, which includes all that occur there."""
        first = np.frombuffer(row["first_words"], np.int32).astype(np.int64)
        hashes = np.zeros(first[-1], np.uint64)
        sizes = np.diff(np.append(np.frombuffer(row["term_starts"], np.int32), first[-1]))
        hashes[np.frombuffer(row["positions"], np.int32)] = np.repeat(np.frombuffer(row["terms"], np.uint64), sizes)
        words = Words(None, None, np.repeat(np.arange(len(first) - 1), np.diff(first)), first, hashes)
        shift = np.uint64(65 - len(marks).bit_length())
        runs = (windows(words, int(size))[0] for size in np.unique(self.lengths))
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *(hashes[marks[hashes >> shift]] for hashes in runs)]))
        begin, end = (np.searchsorted(self.keys, found, side) for side in ("left", "right"))
        same = end - begin
        return np.repeat(begin - np.cumsum(same) + same, same) + np.arange(same.sum())


def cut_phrases(names: list[str], texts: list[str | None], length: int) -> PhraseTable:
    """Every ``length`` consecutive words of each text; a shorter text is one phrase, one without words none."""
    words = scan(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC, fold_case=True)
    keys, first, lengths = [], [], []
    for size in range(1, length + 1):
        hashes, at = windows(words, size)
        taken = np.full(len(at), True) if size == length else words.counts[words.doc[at]] == size
        keys.append(hashes[taken])
        first.append(at[taken])
        lengths.append(np.full(taken.sum(), size))
    keys, first, lengths = (np.concatenate(parts) for parts in (keys, first, lengths))
    order = np.argsort(keys, kind="stable")
    first = first[order]
    return PhraseTable(keys[order], first.astype(np.int32), lengths[order].astype(np.int32), words.doc[first].astype(np.int32), words.hashes, names)


class Segment:
    """One row of the index, with its postings as one sorted array of (term, position) keys."""

    def __init__(self, row: dict, terms: np.ndarray):
        self.first = np.frombuffer(row["first_words"], np.int32).astype(np.int64)
        own = np.frombuffer(row["terms"], np.uint64)
        bounds = np.append(np.frombuffer(row["term_starts"], np.int32), self.first[-1]).astype(np.int64)
        positions = np.frombuffer(row["positions"], np.int32)
        at = np.minimum(np.searchsorted(own, terms), max(len(own) - 1, 0))
        found = own[at] == terms if len(own) else np.zeros(len(terms), bool)
        self.counts = np.where(found, bounds[at + 1] - bounds[at], 0) if len(own) else np.zeros(len(terms), np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        taken = np.repeat(np.where(found, bounds[at], 0) - self.offsets[:-1], self.counts) + np.arange(self.offsets[-1])
        self.keys = np.repeat(np.arange(len(terms)) << 32, self.counts) + positions[taken]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1

    def candidates(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases whose terms all occur here, repeated for every posting of their rarest term; its column and position."""
        counts = np.where(phrases.grid >= 0, self.counts[phrases.grid], np.iinfo(np.int64).max)
        rarest = counts.argmin(axis=1)
        lowest = counts[np.arange(len(counts)), rarest]
        alive = np.flatnonzero(lowest)
        lowest, term = lowest[alive], phrases.grid[alive, rarest[alive]]
        before = np.cumsum(lowest) - lowest
        posting = np.repeat(self.offsets[term] - before, lowest) + np.arange(lowest.sum())
        return np.repeat(alive, lowest), np.repeat(rarest[alive], lowest), self.keys[posting] & 0xFFFFFFFF

    def phrase_matches(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first word, end) of every place where the phrase's words follow each other in one document."""
        phrase, column, position = self.candidates(phrases)
        start = position - column
        size = phrases.lengths[phrase]
        inside = (start >= 0) & (start + size <= self.first[-1])
        inside[inside] = self.owner(start[inside]) == self.owner(start[inside] + size[inside] - 1)
        phrase, start = phrase[inside], start[inside]
        by_count = np.argsort(np.where(phrases.grid >= 0, self.counts[phrases.grid], np.iinfo(np.int64).max), axis=1, kind="stable")
        for rank in range(phrases.grid.shape[1]):
            step = by_count[phrase, rank]
            term = phrases.grid[phrase, step]
            wanted = (term << 32) + start + step
            at = np.minimum(np.searchsorted(self.keys, wanted), max(len(self.keys) - 1, 0))
            kept = (term < 0) | (self.keys[at] == wanted) if len(self.keys) else np.zeros(len(phrase), bool)
            phrase, start = phrase[kept], start[kept]
        return phrase, start, start + phrases.lengths[phrase]

    def proximity_matches(self, phrases: Phrases, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first word, end) of stretches of one document, ``span`` words or less, that hold all its words.

        A stretch begins and ends with one of the words.
        """
        phrase, _, position = self.candidates(phrases)
        owner = self.owner(position)
        start = (position[:, None] - np.arange(span)).ravel()
        phrase, owner = np.repeat(phrase, span), np.repeat(owner, span)
        kept = start >= self.first[owner]
        phrase, start, owner = phrase[kept], start[kept], owner[kept]
        begin, end = start + span, start.copy()
        for column in range(phrases.grid.shape[1]):
            term = phrases.grid[phrase, column]
            at = np.searchsorted(self.keys, np.maximum(term, 0) * (1 << 32) + start)
            following = self.keys[np.minimum(at, max(len(self.keys) - 1, 0))]
            kept = (term < 0) | ((at < len(self.keys)) & (following >> 32 == term))
            position = following & 0xFFFFFFFF
            begin, end = np.where(term < 0, begin, np.minimum(begin, position)), np.where(term < 0, end, np.maximum(end, position + 1))
            phrase, start, owner, begin, end = phrase[kept], start[kept], owner[kept], begin[kept], end[kept]
        kept = (begin == start) & (end - start <= span) & (end <= self.first[owner + 1])
        found = np.unique(np.stack([phrase[kept], start[kept], end[kept]]), axis=1)
        return found[0], found[1], found[2]


def _runs(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the matches of one item that overlap or touch into maximal stretches."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    if not len(item):
        return item, start, end
    group = np.cumsum(np.concatenate([[False], item[1:] != item[:-1]])) << 32
    reach = np.maximum.accumulate(end + group) - group
    new = np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] > reach[:-1])])
    last = np.append(np.flatnonzero(new)[1:], len(item)) - 1
    return item[new], start[new], reach[last]


def _search_block(index: DataFrame, table: PhraseTable, span: int | None, every: bool) -> DataFrame:
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, marks = table.take(np.arange(len(table.keys) if span else 0)), table.marks()
        for batch in batches:
            for number in range(len(batch)):
                row = {name: batch.column(name)[number].as_buffer() for name in ("first_words", "terms", "term_starts", "positions")}
                if not span:
                    phrases = table.take(table.possible(row, marks))
                segment = Segment(row, phrases.terms)
                found = segment.proximity_matches(phrases, span) if span else segment.phrase_matches(phrases)
                owner = segment.owner(found[1])
                item, start, end = _runs(phrases.item[found[0]] * len(segment.first) + owner, found[1], found[2])
                owner, item = item % len(segment.first), item // len(segment.first)
                order = np.argsort(owner, kind="stable")
                counts = np.bincount(owner, minlength=len(segment.first) - 1)
                begins = segment.first[owner[order]]
                matches = pa.StructArray.from_arrays(
                    [pa.array([table.names[i] for i in item[order]], pa.string()),
                     pa.array(start[order] - begins, pa.int32()), pa.array(end[order] - begins, pa.int32())],
                    ["item", "start", "end"])
                out = pa.RecordBatch.from_arrays(
                    [batch.column("segment")[number : number + 1].take(pa.array(np.zeros(len(counts), np.int64))),
                     pa.array(np.arange(len(counts), dtype=np.int32)), batch.column("ids")[number].values,
                     pa.array(np.diff(segment.first)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), matches)],
                    ["segment", "row", "id", "n_words", "matches"])
                yield out if every else out.filter(pa.array(counts > 0))

    rows = index.withColumn("segment", F.monotonically_increasing_id())
    return rows.mapInArrow(search, f"segment long, row int, id {id_type}, n_words long, matches {MATCHES}")


def search_index(index: DataFrame, items: DataFrame, length: int = 10, span: int | None = None,
                 id_column: str = "item_id", text_column: str = "text", block_bytes: int = QUERY_BLOCK_BYTES) -> DataFrame:
    """Where the phrases of ``items`` occur: id, n_words and matches (item, start, end in words) of every document.

    A phrase is ``length`` consecutive words of an item, or all of a shorter
    item. With ``span``, the words may stand in any order within ``span`` words.
    Overlapping matches of one item are joined. Items are read in blocks of
    ``block_bytes`` of text, so only one bounded block at a time is sent to the
    tasks; items without an id or without words match nothing.
    """
    blocks, names, texts, size = [], [], [], 0
    wanted = items.where(items[id_column].isNotNull() & items[text_column].isNotNull())
    for name, text in wanted.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text.encode())
        if size >= block_bytes:
            blocks.append(cut_phrases(names, texts, length))
            names, texts, size = [], [], 0
    if texts or not blocks:
        blocks.append(cut_phrases(names, texts, length))
    found = _search_block(index, blocks[0], span, every=True)
    for block in blocks[1:]:
        found = found.unionByName(_search_block(index, block, span, every=False))
    if len(blocks) > 1:
        found = found.groupBy("segment", "row").agg(
            F.max("id").alias("id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("id", "n_words", "matches")


def covered_words(matches) -> F.Column:
    """How many words lie in at least one of ``matches``."""
    step = F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach")),
        lambda done, m: F.struct(
            (done["total"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], done["reach"]))).alias("total"),
            F.greatest(done["reach"], m["end"]).alias("reach")))
    return step["total"]
