"""Align the tokens that two tokenizers give the same text, and link their vocabularies.

All work on tokens is done on Arrow columns, a slice of documents at a time.
Documents are cut into runs of text that both tokenizers encode independently,
mostly words, and equal runs are handled once. Token lists are flattened, token
ends are running byte counts within each run, and a hash join on (run, end)
finds where both tokenizers end a token. These places cut a text into groups;
the tokens of a group are linked with each other. Tasks add up in how many of
their documents each pair of ids is linked, and Spark merges these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.stored import store
from valence.llm.token_counts import load_processor, words_are_independent
from valence.llm.words import byte_table, per_text, release_memory, text_bytes, text_slices
from valence.sources.lexicon import bounded_broadcast

SLICE_BYTES = 2 << 20
#: Runs are handed to the byte-level tokenizer in texts of about this size.
JOINED_BYTES = 1 << 16
#: Pair counts that a task keeps before it hands them on.
PAIRS_KEPT = 1_000_000
PAIRS_BROADCAST = 3_000_000
#: Tokens of groups larger than this are counted before they are linked.
LARGE_GROUP = 64
ID_BITS = 32
#: First bytes of visible characters; the rest may begin white space beyond ASCII.
VISIBLE = byte_table(bytes([*range(0x21, 0x7F), *range(0xC3, 0xE0)]))


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end, and where each list begins."""
    first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int32, int(first[-1])), first


class ByteLevel:
    """A byte-level BPE of the tokenizers library."""

    def __init__(self, model: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        symbols = byte_symbols()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.bytes = pa.array([bytes(symbols.get(c, 63) for c in token) for token in tokens], pa.large_binary())

    def encode(self, runs: pa.Array) -> pa.LargeListArray:
        """The token ids of every run. A token begins with each run, so many runs are read as one text."""
        data, offsets = text_bytes(runs)
        cuts = offsets[np.unique(np.searchsorted(offsets, np.arange(0, len(data) + JOINED_BYTES, JOINED_BYTES)).clip(max=len(runs)))]
        joined = [data[begin:end].tobytes().decode() for begin, end in zip(cuts, cuts[1:])]
        ids, _ = _flat([found.ids for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.cumsum(np.asarray(pc.binary_length(self.bytes.take(pa.array(ids))), np.int64))
        return pa.LargeListArray.from_arrays(np.searchsorted(ends, offsets, side="right"), ids)


class Pieces:
    """A SentencePiece model, which puts the first space before a text by itself."""

    def __init__(self, model: bytes):
        self.processor = load_processor(model)
        self.bytes = pa.array(map(self._piece, range(self.processor.get_piece_size())), pa.large_binary())

    def _piece(self, i: int) -> bytes:
        name = self.processor.id_to_piece(i)
        return bytes([int(name[1:-1], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()

    def encode(self, runs: pa.Array) -> pa.LargeListArray:
        """The token ids of every run."""
        ids, first = _flat(self.processor.encode([run[1:] for run in runs.to_pylist()], num_threads=1))
        return pa.LargeListArray.from_arrays(first, ids)


@lru_cache(maxsize=1)
def _load(first: bytes, second: bytes) -> tuple[ByteLevel, Pieces, bool]:
    return ByteLevel(first), Pieces(second), words_are_independent(second)


def cut_runs(texts: pa.Array, cut: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Runs of text, and where the runs of each text begin. Every text gets a space in front.

    With ``cut``, a run begins at every single space before a visible character.
    Both tokenizers begin a token there whatever surrounds it, so each distinct
    run is encoded and aligned once, for all documents of a slice.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(pa.scalar(" "), texts.cast(pa.string()), ""))
    starts = np.zeros(len(data), bool)
    if cut and len(data) > 2:
        starts[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & VISIBLE[data[2:]]
    starts[offsets[:-1]] = True
    begins = np.flatnonzero(starts)
    ends = np.append(begins, len(data)).astype(np.int64)
    runs = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
    return runs.dictionary_encode(), np.searchsorted(begins, offsets)


class Tokens:
    """The tokens of one tokenizer: their ids, their runs, and at which byte of its run each ends.

    ``exact`` tells which runs the tokens spell byte for byte.
    """

    def __init__(self, vocabulary: ByteLevel | Pieces, runs: pa.Array):
        nested = vocabulary.encode(runs)
        self.ids, self.runs, self.first = nested.values, np.asarray(pc.list_parent_indices(nested)), np.asarray(nested.offsets)
        joined = vocabulary.bytes.take(self.ids)
        ends = np.cumsum(np.asarray(pc.binary_length(joined), np.int64))
        begins = np.concatenate([[0], ends])[self.first]
        self.ends = ends - begins[self.runs]
        data = joined.buffers()[2] or pa.py_buffer(b"")
        spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(runs), [None, pa.py_buffer(begins), data])
        self.exact = np.asarray(pc.equal(spelled, runs.cast(pa.large_binary())))

    def keep(self, kept: np.ndarray) -> None:
        """Drop the tokens of runs that are not ``kept``."""
        stay = kept[self.runs]
        self.ids, self.runs, self.ends = self.ids.filter(pa.array(stay)), self.runs[stay], self.ends[stay]
        self.first = np.searchsorted(self.runs, np.arange(len(kept) + 1))

    def table(self) -> pa.Table:
        return pa.table({"run": self.runs, "end": self.ends, "at": np.arange(len(self.runs))})

    def grouped(self, closing: np.ndarray) -> np.ndarray:
        """The number of each token's group; the tokens at ``closing`` are the last of theirs."""
        closes = np.zeros(len(self.runs), np.int64)
        closes[closing] = 1
        return np.cumsum(closes) - closes

    def listed(self, groups: np.ndarray, count: int) -> pa.Array:
        """The ids of every group, joined by commas."""
        first = np.searchsorted(groups, np.arange(count + 1))
        return pc.binary_join(pa.LargeListArray.from_arrays(first, self.ids.cast(pa.string())), ",")


def _counted(ids: pa.Array, groups: np.ndarray, name: str) -> pa.Table:
    """(group, id, how often) for the tokens of every group; in large groups each id has one row."""
    table = pa.table({"group": groups, name: ids, f"n_{name}": np.ones(len(groups), np.int64)})
    if len(groups) and np.bincount(groups).max() > LARGE_GROUP:
        table = table.group_by(["group", name], use_threads=False).aggregate([(f"n_{name}", "sum")]).rename_columns(table.column_names)
    return table


def align(texts: pa.Array, first: ByteLevel, second: Pieces, cut: bool = True) -> tuple[pa.Table, pa.Table]:
    """Per document n_a, n_b, n_groups, n_links, groups_sha256, and (doc, pair, links) of all linked id pairs.

    ``pair`` holds the id of the first tokenizer in its upper 32 bits.
    """
    texts = texts.fill_null("")
    coded, per_doc = cut_runs(texts, cut)
    distinct, runs = coded.dictionary, np.asarray(coded.indices)
    a, b = Tokens(first, distinct), Tokens(second, distinct)
    exact = a.exact & b.exact
    a.keep(exact)
    b.keep(exact)
    common = a.table().join(b.table(), ["run", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    closing_a, closing_b = (np.sort(np.asarray(common[c])) for c in ("at", "at_b"))
    groups_a, groups_b, count = a.grouped(closing_a), b.grouped(closing_b), len(closing_a)
    group_runs = a.runs[closing_a]
    group_first = np.searchsorted(group_runs, np.arange(len(distinct) + 1))
    described = pc.binary_join_element_wise(a.listed(groups_a, count), b.listed(groups_b, count), "|")
    described = pc.binary_join(pa.LargeListArray.from_arrays(group_first, described), ";")

    links = _counted(a.ids, groups_a, "a").join(_counted(b.ids, groups_b, "b"), "group", join_type="inner", use_threads=False).sort_by("group")
    pairs = (np.asarray(links["a"]).astype(np.int64) << ID_BITS) | np.asarray(links["b"])
    link_first = np.searchsorted(group_runs[np.asarray(links["group"])], np.arange(len(distinct) + 1))
    weights = np.asarray(pc.multiply(links["n_a"], links["n_b"]))

    whole = (per_text(~exact[runs], per_doc) == 0) & (np.asarray(pc.binary_length(texts)) > 0)
    owners = np.repeat(np.arange(len(texts)), np.diff(per_doc))
    chosen = pa.array(np.where(whole[owners], runs, -1))
    chosen = pc.if_else(pc.less(chosen, 0), None, chosen)
    lines = pc.binary_join(pa.LargeListArray.from_arrays(per_doc, pc.fill_null(described.take(chosen), "")), ";").to_pylist()
    linked = pa.LargeListArray.from_arrays(link_first, pairs).take(chosen)
    found = pa.table({"doc": owners[np.asarray(pc.list_parent_indices(linked))], "pair": pc.list_flatten(linked),
                      "links": pc.list_flatten(pa.LargeListArray.from_arrays(link_first, weights).take(chosen))})
    found = found.group_by(["doc", "pair"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["doc", "pair", "links"])
    found = found.sort_by([("doc", "ascending"), ("pair", "ascending")])
    begins = np.searchsorted(np.asarray(found["doc"]), np.arange(len(texts) + 1))

    def added(per_run: np.ndarray) -> np.ndarray:
        return np.where(whole, per_text(per_run[runs], per_doc), 0)

    return pa.table({
        "n_a": added(np.diff(a.first)), "n_b": added(np.diff(b.first)), "n_groups": added(np.diff(group_first)),
        "n_links": per_text(np.asarray(found["links"]), begins),
        "groups_sha256": [hashlib.sha256(line.encode()).hexdigest() if kept else "" for line, kept in zip(lines, whole)],
        "pairs": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), found["pair"].combine_chunks()),
        "links": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), found["links"].combine_chunks()),
    }), found


def _merged(tables: list[pa.Table]) -> pa.Table:
    """Documents per pair, added up over tables of (pair, documents)."""
    return pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("documents", "sum")]).rename_columns(["pair", "documents"])


def link_tokens(documents: DataFrame, byte_level_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how its tokens align, and how common its links are in the corpus.

    n_a, n_b: tokens of the byte-level and of the SentencePiece vocabulary;
    n_groups: parts of the text in which tokens of both begin and end together;
    n_links: pairs of token occurrences that share a group; count_sum: added up
    over the links, in how many documents their id pair is linked; n_best: links
    whose pair is the most common one of its first id; groups_sha256: digest of
    the groups' ids. Texts that are null, empty, or not reproduced byte for byte
    by both vocabularies have no tokens: zeros and an empty digest. Null and
    repeated ids are rows of their own; other columns are ignored.
    """
    with open(byte_level_path, "rb") as one, open(pieces_path, "rb") as two:
        models = one.read(), two.read()
    id_type = documents.schema[id_column].dataType.simpleString()
    fields = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, independent = _load(*models)
        held, id_kind = [], pa.null()

        def counts() -> pa.RecordBatch:
            merged = _merged(held)
            rows = {"pairs": pa.array([np.asarray(merged["pair"])], pa.list_(pa.int64())), "links": pa.array([np.asarray(merged["documents"])], pa.list_(pa.int64()))}
            return pa.RecordBatch.from_arrays([rows.get(f, pa.nulls(1, kinds[f])) for f in fields], fields)

        for part in text_slices(batches, most=SLICE_BYTES):
            found, links = align(part.column("text"), first, second, independent)
            done = found.append_column("row", part.column("row")).append_column("id", part.column("id")).select(fields).combine_chunks()
            kinds = {field.name: field.type for field in done.schema}
            yield from done.to_batches()
            release_memory()
            held.append(links.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "documents"]))
            if sum(map(len, held)) > PAIRS_KEPT:
                held = [_merged(held)]
                if len(held[0]) > PAIRS_KEPT // 2:
                    yield counts()
                    held = []
        if held:
            yield counts()
        release_memory()

    rows = documents.select(F.monotonically_increasing_id().alias("row"), documents[id_column].alias("id"), documents[text_column].alias("text"))
    stored = store(rows.mapInArrow(aligned, f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                            "pairs array<long>, links array<long>"), "token-links")
    linked = stored.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select("row", "link.pairs", "link.links")
    documents_of = linked.where("row is null").groupBy("pairs").agg(F.sum("links").alias("documents"))
    counted = store(documents_of.withColumn("a", F.shiftright("pairs", ID_BITS)), "pair-counts")
    best = counted.groupBy("a").agg(F.max("documents").alias("most"))
    counted = counted.join(best, "a").select("pairs", "documents", (F.col("documents") == F.col("most")).alias("best"))
    scores = (linked.where("row is not null").join(bounded_broadcast(counted, PAIRS_BROADCAST), "pairs").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    zero = F.lit(0).cast("long")
    return (stored.where("row is not null").drop("pairs", "links").join(scores, "row", "left")
            .select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))
