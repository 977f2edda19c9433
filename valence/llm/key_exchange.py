"""Bring equal 64-bit keys of different documents together without a row per key.

A task turns the keys of the documents in a slice into one block of bytes per
key range. Within a block each key appears once, with the smallest document
that has it, so a key shared by very many documents reaches its range once per
slice. Blocks of one range are then grouped, and ranges are numerous enough for
each group to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 6 << 20


def group_count(documents: DataFrame, text_column: str = "text", group_bytes: int = GROUP_BYTES) -> int:
    """How many groups hold about ``group_bytes`` of text each."""
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return 1 + size // group_bytes


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range, from 0 to ``ranges`` - 1, that each key falls in; ranges are equally wide."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def sorted_runs(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and owners ordered by key, then owner, each pair once, and which rows begin a new key."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    kept = new_key | np.concatenate([[True], owners[1:] != owners[:-1]])[: len(keys)]
    return keys[kept], owners[kept], new_key[kept]


def by_group(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(group, its part of each column as bytes) for every group that occurs; rows keep their order."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    cuts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else []
    columns = [column[order] for column in columns]
    for begin, end in zip(cuts, [*cuts[1:], len(groups)]):
        yield int(groups[begin]), *(column[begin:end].tobytes() for column in columns)
