"""Exact Jaccard links between word n-gram sets, found with a grouped prefix join.

1. Documents with equal sets form one class; its smallest id stands for it.
2. A set can only link to another if one more shingle would leave it similar
   enough, which rules out very small sets.
   A class can only have a link if most of its shingles occur elsewhere. That
   is tested on the shingles whose hash falls in the lowest part of the range,
   which is the same part for every document, so no link is lost.
3. The remaining sets are ordered from rare to common shingles. Two sets that
   are similar enough share a shingle within a short prefix of that order.
4. Sets with the same size and the same prefix form one group. The members of
   each group are first compared with one set only: of all groups that share a
   prefix shingle with theirs, the one whose shingles are held most widely.
   These few pairs already join most copies of a text.
5. Then group pairs that share a prefix shingle, pass the size and position
   bounds, and still lie in different components are expanded, and their
   members verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.llm.components import connected_components
from valence.llm.key_exchange import by_group, group_count, range_of, sorted_runs
from valence.llm.words import SPACE_SEPARATED, Words, mix, per_text, scan, text_bytes, text_slices, windows
from valence.session import cut_lineage
from valence.sources.lexicon import bounded_broadcast

SEVERAL = 0
BROADCAST_IDS = 4_000_000
#: Texts whose counts a task keeps before it hands them on.
COUNTS_HELD = 1_000_000
#: Counts are far smaller than the texts, so those of several ranges' worth of text are added up together.
RANGES_PER_TEXT_GROUP = 16
BLOCKS = "part int, owners binary, values binary"


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every text and the rows they belong to; a shorter text is one n-gram."""
    hashes, at = windows(words, length)
    rows = words.doc[at]
    for size in range(1, length):
        short, first = windows(words, size)
        only = words.counts[words.doc[first]] == size
        hashes, rows = np.concatenate([hashes, short[only]]), np.concatenate([rows, words.doc[first][only]])
    return hashes, rows


def _wrapping_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key for the set of every text, whose distinct hashes begin at ``first``."""
    return _wrapping_sums(mix(hashes + np.uint64(1)), first).view(np.int64)


def _text_keys(words: Words) -> np.ndarray:
    """One 64-bit key for the word sequence of every text."""
    place = np.arange(len(words.hashes)) - words.first[words.doc]
    return _wrapping_sums(mix(words.hashes ^ mix(place.astype(np.uint64))), words.first) | np.uint64(1)


def tested_share(percent: int) -> float:
    """The part of the hash range that is tested: twice the share of shingles that a linked set may have alone."""
    return 2 * (100 - percent) / 100


def _tested(hashes: np.ndarray, share: float) -> np.ndarray:
    return hashes < np.uint64(min(int(share * 2**64), 2**64 - 1))


def summarise(documents: DataFrame, length: int, share: float) -> DataFrame:
    """id, n (distinct shingles), n_tested, and keys of the set and of the word sequence, for every row."""
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = scan(*text_bytes(part.column("text")), SPACE_SEPARATED, fold_case=True)
            hashes, rows = shingles(words, length)
            rows, hashes, _ = sorted_runs(rows, hashes)
            first = np.searchsorted(rows, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(first)), pa.array(per_text(_tested(hashes, share), first)),
                 pa.array(_set_keys(hashes, first)), pa.array(_text_keys(words).view(np.int64))],
                ["id", "n", "n_tested", "set_key", "text_key"])

    return documents.mapInArrow(summary, "id long, n long, n_tested long, set_key long, text_key long")


def count_shared(documents: DataFrame, length: int, share: float) -> DataFrame:
    """For every word sequence, how many of its tested shingles occur in another sequence too.

    Within a range, 32 bits of a hash are sent. A rare collision only makes the
    test milder.
    """
    ranges = group_count(documents)
    text_groups = 1 + ranges // RANGES_PER_TEXT_GROUP

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = scan(*text_bytes(part.column("text")), SPACE_SEPARATED, fold_case=True)
            hashes, rows = shingles(words, length)
            kept = _tested(hashes, share)
            hashes, owners, first = sorted_runs(hashes[kept], _text_keys(words)[rows[kept]])
            begins = np.flatnonzero(first)
            alone = np.diff(np.append(begins, len(hashes))) == 1
            settled = np.ones(len(hashes), bool)
            settled[begins[alone]] = False
            sent = np.where(alone, owners[begins], np.uint64(SEVERAL))
            groups = np.minimum((hashes[begins].astype(float) * (ranges / (share * 2**64))).astype(np.int64), ranges - 1)
            order = np.argsort(sent, kind="stable")  # runs of one owner compress well
            rows = list(by_group(groups[order], sent[order], hashes[begins][order].astype(np.uint32)))
            keys, counts = np.unique(owners[settled], return_counts=True)
            yield _blocks(rows)
            yield _blocks([(-1 - int(hashes[0] % np.uint64(ranges)), keys.tobytes(), counts.astype(np.uint64).tobytes())] if len(keys) else [])

    def meet(part: int, owners: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        owners = np.frombuffer(owners, np.uint64)
        if part < 0:
            return owners, np.frombuffer(values, np.int64)
        hashes, owners, first = sorted_runs(np.frombuffer(values, np.uint32), owners)
        begins = np.flatnonzero(first)
        sizes = np.diff(np.append(begins, len(hashes)))
        shared = np.repeat((sizes > 1) | (owners[begins] == SEVERAL), sizes) & (owners != SEVERAL)
        return np.unique(owners[shared], return_counts=True)

    def meet_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ranges of a task one after the other. The counts of its texts leave it as blocks, one per group of texts."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sent() -> pa.RecordBatch:
            keys, counts = held.pop()
            return _blocks(list(by_group(range_of(keys, text_groups).astype(np.int64), keys, counts)))

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, same in groupby(rows, key=lambda row: row[0]):
            _, owners, values = zip(*same)
            held.append(meet(part, b"".join(owners), b"".join(values)))
            if sum(len(keys) for keys, _ in held) > COUNTS_HELD:
                held = [_added_up(held)]
                if len(held[0][0]) > COUNTS_HELD // 2:
                    yield sent()
        if held:
            held = [_added_up(held)]
            yield sent()

    def add_up(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (("owners", np.uint64), ("values", np.int64)))
        return pa.Table.from_batches([_counts(*_added_up([(keys, counts)]))])

    blocks = documents.mapInArrow(local, BLOCKS).repartition("part").sortWithinPartitions("part")
    return blocks.mapInArrow(meet_all, BLOCKS).groupBy("part").applyInArrow(add_up, "text_key long, shared long")


def _added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    keys, at = np.unique(np.concatenate([keys for keys, _ in counts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in counts]), len(keys)).astype(np.int64)


def _counts(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["text_key", "shared"])


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))]
    return pa.RecordBatch.from_arrays(columns, ["part", "owners", "values"])


def shingle_sets(documents: DataFrame, length: int) -> DataFrame:
    """The key of every text's set, as id, and its distinct shingle hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = scan(*text_bytes(part.column("text")), SPACE_SEPARATED, fold_case=True)
            hashes, rows = shingles(words, length)
            rows, hashes, _ = sorted_runs(rows, hashes)
            bounds = np.searchsorted(rows, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_set_keys(hashes, bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                ["id", "tokens"])

    return documents.mapInArrow(sets, "id long, tokens array<long>")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """id, n, n_unique, mean holders of a shingle, and the shared shingles in its prefix, rare ones first.

    Unique shingles come first in the order and match nothing, so they only use
    up the prefix. Sets whose whole prefix is unique have no link and are left out.
    """
    tokens = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    found = tokens.join(common, "token").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared"))
    left = F.expr(f"int(n * (100 - {percent}) / 100) + 1 - n_unique")
    spread = F.aggregate("shared.df", F.lit(0).cast("long"), lambda total, df: total + df) / F.col("n")
    return (found.withColumn("n_unique", F.col("n") - F.size("shared")).withColumn("left", left).where("left > 0")
            .select("id", "n", "n_unique", spread.alias("spread"), F.slice("shared.token", F.lit(1), F.col("left")).alias("prefix")))


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are at least ``percent`` percent similar."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) of every set that has a link; sets are distinct and ids are unique."""
    found = prefixes(sets, percent)
    group = ["n", "n_unique", "prefix"]
    members = cut_lineage(found.join(found.groupBy(group).agg(F.min("id").alias("head")), group))
    heads = members.where("id = head").select("head", "n", "n_unique", "spread", F.posexplode("prefix").alias("at", "token"))
    heads = heads.withColumn("at", F.col("at") + F.col("n_unique"))
    centres = heads.groupBy("token").agg(F.max(F.struct("spread", "head")).alias("centre"))
    nearest = heads.join(centres, "token").groupBy("head").agg(F.max("centre").alias("centre"))
    star = members.join(nearest, "head").select(F.col("centre.head").alias("a"), F.col("id").alias("b")).where("a <> b")
    links = cut_lineage(verify(star, sets, percent))
    components = connected_components(links)

    placed = members.select("head", "id").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = cut_lineage(placed)
    parts = heads.join(placed.select("head", "component").distinct(), "head")
    one = parts.select("token", *(F.col(c).alias(f"{c}_1") for c in ("head", "component", "n", "at")))
    two = parts.select("token", *(F.col(c).alias(f"{c}_2") for c in ("head", "component", "n", "at")))
    pairs = one.join(two, "token").where(f"""
        component_1 <> component_2 and (n_2 < n_1 or n_2 = n_1 and component_2 < component_1)
        and 100 * n_2 >= {percent} * n_1
        and (100 + {percent}) * least(n_1 - at_1, n_2 - at_2) >= {percent} * (n_1 + n_2)""")
    pairs = pairs.select("head_1", "component_1", "head_2", "component_2").distinct()
    expanded = (pairs.join(placed.toDF("a", "head_1", "component_1"), ["head_1", "component_1"])
                .join(placed.toDF("b", "head_2", "component_2"), ["head_2", "component_2"]).select("a", "b").distinct())
    return connected_components(links.union(verify(expanded, sets, percent)))


def jaccard_components(documents: DataFrame, length: int = 3, percent: int = 90, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Size of every document's set of ``length``-word shingles, and the component its links put it in.

    Two documents link when their sets are at least ``percent`` percent similar.
    ``component_id`` is the smallest id that links lead to. Words are separated
    by ASCII white space, A-Z count as a-z. A null or blank text has an empty
    set and stays alone. A row with a null id has a null component unless it
    links to a row with an id. Rows that repeat an id link by their own texts.
    """
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))
    tolerated = f"int(n * (100 - {percent}) / 100)"
    summary = cut_lineage(summarise(rows, length, tested_share(percent)))
    classes = summary.where("n > 0").groupBy("set_key", "n").agg(
        F.min("id").alias("head"), F.min(F.struct("text_key", "n_tested")).alias("text"))
    open_sets = cut_lineage(
        classes.select("set_key", "n", "head", "text.*").where(f"100 * n >= {percent} * (n + 1) and head is not null")
        .join(count_shared(rows, length, tested_share(percent)), "text_key", "left")
        .where(f"n_tested - coalesce(shared, 0) <= {tolerated}").select(F.col("head").alias("id")).distinct())
    texts = rows.join(bounded_broadcast(open_sets, BROADCAST_IDS), "id", "left_semi")
    sets = cut_lineage(shingle_sets(texts, length).dropDuplicates(["id"]))
    components = link_sets(sets, percent).toDF("set_key", "component")
    named = classes.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    named = named.join(named.groupBy("component").agg(F.min("head").alias("component_id")), "component")
    return (summary.join(named.select("set_key", "n", "component_id"), ["set_key", "n"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, length: int = 3, percent: int = 90, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents without near copies: of every component, the one with the smallest id stays.

    All columns stay as they are. Rows with a null id stay, and rows that repeat
    an id stay or go together.
    """
    found = jaccard_components(documents, length, percent, id_column, text_column)
    copies = cut_lineage(found.where(F.col("component_id") < F.col(id_column)).select(id_column).distinct())
    return documents.join(bounded_broadcast(copies, BROADCAST_IDS), id_column, "left_anti").select(documents.columns)
