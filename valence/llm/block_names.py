"""Exact copies of texts, found by giving every text a name that only equal texts share.

1. Texts are cut into blocks of a fixed number of bytes. The distinct blocks of
   the whole corpus are sorted and numbered, so a text becomes a short sequence
   of integers.
2. The distinct pairs of adjacent integers are sorted and numbered in turn,
   which halves every sequence, until each text is a single integer.

Names are given to contents, not to hashes of them: two texts have the same
name exactly if they are equal. Long texts take more rounds, not more memory.
All steps are column expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valence.functions.text import fold_ascii_case
from valence.llm.stored import store

BLOCK_BYTES = 2048


def _folded(text: str) -> Column:
    """The text with A-Z as a-z; ``lower`` does the same to plain ASCII, and faster."""
    plain = F.octet_length(text) == F.length(text)
    return F.coalesce(F.when(plain, F.lower(text)).otherwise(fold_ascii_case(text)), F.lit("")).cast("binary")


def _blocks(data: str, size: int) -> Column:
    """The bytes of ``data`` in blocks of ``size``, the last one shorter; no bytes are one empty block."""
    places = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int"))
    return F.transform(places, lambda i: F.substring(F.col(data), i * size + 1, F.lit(size)))


def hash_key(block: Column, seed: int) -> Column:
    """128 bits that stand for a block while it is looked up."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("high"), F.xxhash64(F.lit(seed + 1), block).alias("low"))


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """``distinct`` with an integer of its own for every row, in sorted order within each partition."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(rows: DataFrame, size: int, key) -> tuple[DataFrame, int]:
    """(key, name) of every distinct block, and the seed under which no two blocks share a key."""
    seed = 0
    while True:
        blocks = rows.select(F.explode(_blocks("data", size)).alias("block")).distinct()
        names = store(_numbered(blocks, ["block"]).select(key(F.col("block"), seed).alias("key"), "name"), "block-names")
        if not names.groupBy("key").count().where("count > 1").limit(1).count():
            return names, seed
        seed += 2


def name_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES,
               key=hash_key) -> DataFrame:
    """row, id, text_sha256, and the name of every text: (rounds, name).

    ``row`` is unique. The digest is that of the folded text in UTF-8.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).select("id", _folded("text").alias("data"))
    names, seed = _name_blocks(rows, block_bytes, key)
    texts = store(rows.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("data", 256).alias("text_sha256"),
        F.transform(_blocks("data", block_bytes), lambda block: key(block, seed)).alias("keys")), "block-keys")
    parts = texts.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("at", "key")).join(names, "key")
    parts = store(parts.select("row", "n", "at", "name"), "block-sequences")
    longest = parts.agg(F.max("n")).first()[0] or 1
    finished, rounds = parts.where("n = 1").select("row", F.lit(0).alias("rounds"), "name"), 0
    while longest > 1:
        rounds, longest = rounds + 1, (longest + 1) // 2
        even = F.col("at") % 2 == 0
        pairs = (parts.where("n > 1").groupBy("row", F.expr("int((n + 1) / 2)").alias("n"), F.expr("int(at / 2)").alias("at"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
        pairs = store(pairs, "block-pairs")
        names = store(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        parts = store(pairs.join(names, ["left", "right"]).select("row", "n", "at", "name"), "block-sequences")
        finished = finished.union(parts.where("n = 1").select("row", F.lit(rounds), "name"))
    return texts.select("row", "id", "text_sha256").join(finished, "row")


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row, the copy of its text that stays: id, keep_id, group_size, kept, text_sha256.

    Texts are copies when they are equal after A-Z became a-z; a null text
    counts as an empty one. Of equal texts the row with the largest id stays.
    If several rows have that id, one of them stays. A null id is smaller than
    any other. Other columns of the input are ignored.
    """
    named = store(name_texts(documents, id_column, text_column, block_bytes), "text-names")
    groups = named.groupBy("rounds", "name").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size")).where("group_size > 1")
    found = named.join(groups, ["rounds", "name"], "left")
    return found.select(
        F.col("id").alias(id_column), F.when(F.col("last").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")
