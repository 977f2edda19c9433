"""Pack token streams into fixed-length training sequences of balanced attention cost.

A piece of ``n`` tokens costs ``n + n * n / quadratic_scale``: the linear part
stands for the feed-forward layers, the quadratic part for attention, which
stays inside a document. Pieces are placed in descending order, each into the
cheapest sequence that still has room for it. A piece is cut only when it fits
nowhere whole.

Every task packs its own documents and carries what does not fill a sequence
over to the documents it reads next. What is left when the task ends goes into
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from valence.llm.words import SPACE_SEPARATED, release_memory, scan, text_bytes, text_slices

CACHED_WORDS = 500_000
PIECES = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def _kinds(letters: bytes, marks: bytes) -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[np.frombuffer(letters, np.uint8)] = 1
    kinds[np.frombuffer(marks, np.uint8)] = 2
    return kinds


# Where one of the first kind meets one of the second, a text can be cut; other bytes stay with their neighbours.
CUT_KINDS = _kinds(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!\"#$%&()*+,-./:;=?@[]^_`{}~")
PROBES = ["an answer", "1 a\n\t 2", "it 's, it's", "(a,b.) x1!? #y", "end."]


class TextEncoder:
    """Token ids of whole texts, the same as the tokenizer gives them, with repeated words encoded once.

    Words are encoded apart only if the tokenizer drops white space and cuts
    between letters and marks, so that no token can reach across. A tokenizer
    for which that fails on ``PROBES`` encodes every text whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()
        self.by_word = True
        ids, begins = self(pa.array(PROBES))
        self.by_word = all(ids[b:e].tolist() == whole for b, e, whole in zip(begins, begins[1:], self._encode(PROBES)))

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [encoded.ids for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin and the last end."""
        if not self.by_word:
            encoded = self._encode(texts.fill_null("").to_pylist())
            return np.array(sum(encoded, []), np.uint32), np.cumsum([0, *map(len, encoded)])
        data, offsets = text_bytes(texts)
        kinds = CUT_KINDS[data]
        cuts = np.flatnonzero(kinds[1:] + kinds[:-1] == 3) + 1
        words = scan(data, offsets, SPACE_SEPARATED, cuts=cuts)
        which, distinct = pd.factorize(words.hashes)
        example = np.zeros(len(distinct), np.int64)
        example[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) > CACHED_WORDS:
            self.forget()
        keys = distinct.tolist()
        number = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(number < 0)
        if len(new):
            raw = data.tobytes()
            encoded = self._encode([raw[b:e].decode() for b, e in zip(words.starts[example[new]].tolist(), words.ends[example[new]].tolist())])
            number[new] = np.arange(len(self.begins) - 1, len(self.begins) - 1 + len(new))
            self.known.update(zip(distinct[new].tolist(), number[new].tolist()))
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(x) for x in encoded])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        number = number[which]
        begins, lengths = self.begins[number], self.begins[number + 1] - self.begins[number]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[words.first]


def place(lengths: list[int], rooms: list[int], quadratic_scale: float) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences of the given rooms with pieces: (piece, start in it, length, sequence, offset).

    The rooms must add up to the lengths, so every sequence ends up full.
    """
    room, capacity, cost = np.array(rooms, np.int64), np.array(rooms, np.int64), np.zeros(len(rooms))
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            sequence = int(np.where(fits, cost, np.inf).argmin())
            size = min(left, int(room[sequence]))
            placed.append((piece, start, size, sequence, int(capacity[sequence] - room[sequence])))
            room[sequence] -= size
            cost[sequence] += size + size * size / quadratic_scale
            start, left = start + size, left - size
    return placed


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   quadratic_scale: float = 4096.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``capacity`` tokens, a power of two.

    Returns one row per piece: its document, where it starts among the
    document's tokens, its ids (unsigned 32-bit, little-endian), the document's
    token count, and its place in a sequence. Every document ends in ``end_id``,
    so a null or empty text is one token. Documents with null or repeated ids
    are packed like any others. Nothing is shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    id_type = documents.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(definition)
        sequence_base = TaskContext.get().partitionId() << 36
        waiting: list[tuple] = []
        id_arrow = None

        def fill(pieces: list[tuple], rooms: list[int]) -> pa.RecordBatch:
            nonlocal sequence_base
            rows = [(pieces[piece], start, size, sequence, offset)
                    for piece, start, size, sequence, offset in place([len(p[2]) for p in pieces], rooms, quadratic_scale)]
            out = pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p, *_ in rows], id_arrow), pa.array([p[1] + start for p, start, *_ in rows], pa.int64()),
                 pa.array([size for _, _, size, _, _ in rows], pa.int64()),
                 pa.array([p[2][start : start + size].tobytes() for p, start, size, *_ in rows], pa.binary()),
                 pa.array([p[3] for p, *_ in rows], pa.int64()),
                 pa.array([sequence_base + sequence for *_, sequence, _ in rows], pa.int64()),
                 pa.array([offset for *_, offset in rows], pa.int64())],
                ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
            sequence_base += len(rooms)
            return out

        for part in text_slices(batches):
            ids, begins = encode(part.column("text"))
            ids = np.insert(ids, begins[1:], end_id).astype("<u4")
            begins = (begins + np.arange(len(begins))).tolist()
            id_arrow = part.column("id").type
            for name, begin, end in zip(part.column("id").to_pylist(), begins, begins[1:]):
                waiting.append((name, 0, ids[begin:end], end - begin))
            spare = sum(len(p[2]) for p in waiting) % capacity
            full = sum(len(p[2]) for p in waiting) // capacity
            if not full:
                continue
            later: list[tuple] = []
            while spare:
                name, start, own, total = waiting.pop()
                cut = max(0, len(own) - spare)
                later.append((name, start + cut, own[cut:].copy(), total))
                if cut:
                    waiting.append((name, start, own[:cut], total))
                spare -= len(own) - cut
            yield fill(waiting, [capacity] * full)
            waiting = later
        rest = sum(len(p[2]) for p in waiting)
        if rest:
            yield fill(waiting, [1 << bit for bit in range(capacity.bit_length()) if rest >> bit & 1])
        del encode, waiting
        release_memory()

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return rows.mapInArrow(pack, f"id {id_type}, {PIECES}").withColumnRenamed("id", id_column)
