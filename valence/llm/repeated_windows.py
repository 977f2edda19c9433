"""Remove passages that an earlier document already contains.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes are
counted across the corpus: a window repeats when a document with a smaller id
has the same one. Repeated windows that overlap or touch merge into maximal
intervals, and the words in them are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valence.llm.key_exchange import by_group, group_count, range_of, sorted_runs
from valence.llm.words import SPACE_SEPARATED, covered, mix, per_text, scan, text_bytes, text_slices, windows

BLOCK = "part int, documents binary, hashes binary"
PRIME, FACTOR = 2**31 - 1, 950_706_376


def group_of(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group of a document. Ids in even steps spread over all groups."""
    return ids % PRIME * FACTOR % PRIME % groups


def group_column(column: str, groups: int) -> Column:
    """:func:`group_of` as a column expression."""
    return F.expr(f"int(pmod({column}, {PRIME}L) * {FACTOR}L % {PRIME}L % {groups})")


def _blocks(parts: Iterator[tuple]) -> pa.RecordBatch:
    rows = list(parts)
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, ["part", "documents", "hashes"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, documents) of all blocks of a table."""
    return (np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64),
            np.frombuffer(b"".join(table.column("documents").to_pylist()), np.int64))


def find_repeats(documents: DataFrame, length: int, groups: int) -> DataFrame:
    """Blocks of (document, hash) pairs of repeated windows; ``part`` is the document's group.

    ``documents`` has the columns id and text. Repeats among the documents that
    a task reads together are settled there; only the first holder of each
    window goes on to its hash range, where it meets the holders from other
    tasks. Settled blocks travel along under negative numbers.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            part = part.filter(part.column("id").is_valid())
            words = scan(*text_bytes(part.column("text")), SPACE_SEPARATED)
            hashes, at = windows(words, length)
            owners = np.asarray(part.column("id"), np.int64)[words.doc[at]]
            hashes, owners, first = sorted_runs(hashes, owners)
            in_order = np.flatnonzero(first)[np.argsort(owners[first], kind="stable")]  # runs of one owner compress well
            yield _blocks(by_group(range_of(hashes[in_order], groups).astype(np.int64), owners[in_order], hashes[in_order]))
            hashes, owners = hashes[~first], owners[~first]
            yield _blocks(by_group(-1 - group_of(owners, groups), owners, hashes))

    def meet(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        hashes, owners = _unpacked(table)
        if part >= 0:
            hashes, owners, first = sorted_runs(hashes, owners)
            hashes, owners = hashes[~first], owners[~first]
        return pa.Table.from_batches([_blocks(by_group(group_of(owners, groups), owners, hashes))])

    return documents.mapInArrow(local, BLOCK).groupBy("part").applyInArrow(meet, BLOCK)


def _pair_keys(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return mix(hashes ^ mix(owners.astype(np.uint64)))


def cut_words(part: pa.RecordBatch, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """Remove the words in repeated windows from each text. ``repeated`` holds sorted (document, hash) keys."""
    data, offsets = text_bytes(part.column("text"))
    words = scan(data, offsets, SPACE_SEPARATED)
    hashes, at = windows(words, length)
    ids = part.column("id")
    keys = _pair_keys(hashes, np.asarray(ids.fill_null(0), np.int64)[words.doc[at]])
    near = np.minimum(np.searchsorted(repeated, keys), max(len(repeated) - 1, 0))
    again = (repeated[near] == keys) & np.asarray(ids.is_valid())[words.doc[at]] if len(repeated) else np.zeros(len(keys), bool)
    gone = covered(at[again], length, len(words.starts))
    following = np.minimum(np.append(words.starts[1:], len(data)), offsets[words.doc + 1]) if len(words.starts) else words.starts
    edges = np.bincount(words.starts[gone], minlength=len(data) + 1) - np.bincount(following[gone], minlength=len(data) + 1)
    kept = np.cumsum(edges)[: len(data)] == 0
    new_offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    texts = pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(new_offsets.astype(np.int64)), pa.py_buffer(data[kept].tobytes()))
    return pa.RecordBatch.from_arrays(
        [ids, texts.cast(pa.string()), pa.array(words.counts), pa.array(per_text(gone, words.first)), part.column("rest")],
        ["id", "text", "n_words", "n_removed", "rest"])


def remove_repeats(documents: DataFrame, length: int = 13, id_column: str = "doc_id", text_column: str = "text",
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """Every document without the words that lie in a window also found in a document with a smaller id.

    Windows are ``length`` consecutive words and are judged on the input, so
    removals do not depend on each other. Returns id, text, n_words, n_removed
    and the ``carried`` columns for every input row. A null text is empty; a document with a null
    id keeps all its words and removes none elsewhere; rows that repeat an id
    do not count as earlier than each other. Ids are whole numbers.
    """
    rest = F.struct(*(documents[name] for name in carried)) if carried else F.lit(None).cast("boolean")
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"), rest.alias("rest"))
    groups = group_count(rows)
    repeats = find_repeats(rows.select("id", "text"), length, groups)

    def cut(texts: pa.Table, blocks: pa.Table) -> pa.Table:
        repeated = np.sort(_pair_keys(*_unpacked(blocks)))
        parts = list(text_slices(iter(texts.combine_chunks().to_batches()))) or [pa.RecordBatch.from_pylist([], texts.schema)]
        return pa.Table.from_batches([cut_words(part, repeated, length) for part in parts])

    def count_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield cut_words(part, np.zeros(0, np.uint64), length)

    schema = T.StructType([*rows.select("id", "text").schema, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), rows.schema["rest"]])
    parted = rows.where("id is not null").withColumn("part", group_column("id", groups))
    cut_texts = parted.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(cut, schema).union(
        rows.where("id is null").mapInArrow(count_only, schema))
    return cut_texts.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_words", "n_removed",
                            *(F.col("rest")[name].alias(name) for name in carried))
