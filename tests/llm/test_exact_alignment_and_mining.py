"""Exact copies, token alignment and hard negatives against plain Python versions, on rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from valence.llm import block_names, hard_negatives, token_links

SCHEMA = "doc_id long, text string, id string, row int, name int, pairs int, keys int"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    rand = random.Random(3)
    words = ["".join(rand.choices("abcdeé😀", k=rand.randint(1, 7))) for _ in range(60)]
    long = " ".join(rand.choices(words, k=500))
    return [None, "", " ", "  two  spaces ", "a", "A", "É", "é", "<|endoftext|> </s>", "a▁b", "tab\tline\n\n end", "東京 は 雨", "  wide　 space",
            long, long.upper(), long + "x", "x" + long, "=" * 500, *(" ".join(rand.choices(words, k=rand.randint(1, 30))) for _ in range(40)), "a b", "A B", "a b"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "own", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "a", "own", 1, 2, 3, 4)], SCHEMA).repartition(4)


def weak_key(block, seed):
    """A key that almost always collides at first and never once the seed has grown."""
    return F.when(F.lit(seed) < 4, F.struct(F.length(block).cast("long").alias("high"), F.lit(0).cast("long").alias("low"))).otherwise(block_names.hash_key(block, seed))


@pytest.mark.parametrize("size", [64, 2048])
def test_equal_texts_share_a_name(documents, size):
    named = block_names.name_texts(documents, block_bytes=size, key=weak_key).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode().translate(FOLD) for r in documents.collect()}
    assert len(named) == documents.count()
    names = {(r["rounds"], r["name"]): texts[r["id"]] for r in named}
    assert len(names) == len(set(texts.values()))
    assert all(names[r["rounds"], r["name"]] == texts[r["id"]] for r in named)


def test_last_copy_stays(documents):
    rows = block_names.find_copies(documents).collect()
    groups = {}
    for r in documents.collect():
        groups.setdefault((r["text"] or "").encode().translate(FOLD), []).append(r["doc_id"])
    want = Counter((i, max((j for j in ids if j is not None), default=None), len(ids), hashlib.sha256(text).hexdigest())
                   for text, ids in groups.items() for i in ids)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sum(r["kept"] for r in rows) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in rows if r["kept"])


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    assert block_names.find_copies(nothing).count() == 0
    assert token_links.link_tokens(nothing, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0


def aligned(text, one, two):
    """(ids of one, ids of two) of every group, by walking over both token lists."""
    symbols = token_links.byte_symbols()
    a, b = one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)
    spelled_a = [bytes(symbols[c] for c in one.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(two.id_to_piece(i)[1:-1], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
        return []
    groups, ends, at = [([], [])], [0, 0], [0, 0]
    while at[0] < len(a) or at[1] < len(b):
        side = int(ends[0] > ends[1])
        groups[-1][side].append((a, b)[side][at[side]])
        ends[side] += len((spelled_a, spelled_b)[side][at[side]])
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def test_links_between_vocabularies(documents):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    one, two = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    groups = [(r["doc_id"], aligned(r["text"] or "", one, two)) for r in documents.collect()]
    links = [Counter((x, y) for a, b in found for x in a for y in b) for _, found in groups]
    common = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in common.items():
        best[x] = max(n, best.get(x, 0))
    want = Counter()
    for (i, found), linked in zip(groups, links):
        line = ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in found)
        want[i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), linked.total(),
             sum(n for pair, n in linked.items() if common[pair] == best[pair[0]]), sum(n * common[pair] for pair, n in linked.items()),
             hashlib.sha256(line.encode()).hexdigest() if line else ""] += 1
    assert Counter(map(tuple, token_links.link_tokens(documents, *paths).collect())) == want


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), axis=-1).reshape(-1, dims)
    keys = hard_negatives.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_ranges_hold_every_score():
    rand = np.random.default_rng(1)
    rows, anchors = rand.integers(-90, 90, (40, 6)), rand.integers(-90, 90, (9, 6))
    least, greatest = hard_negatives.score_ranges(anchors, rows.min(axis=0)[None], rows.max(axis=0)[None])
    found = hard_negatives.scores(anchors, rows)
    assert (least <= found).all() and (found <= greatest).all()


def mined(rows, is_anchor):
    rows = sorted({(i, label, tuple(int(np.floor(256 * x)) for x in v)) for i, v, label in rows
                   if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)})
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in {r[0]: r for r in reversed(rows) if is_anchor(r[0])}.values():
        ranked = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            yield from ((anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1))


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 32)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rand = np.random.default_rng(2)
    centres = rand.normal(size=(12, 5))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + rand.normal(size=5) / 9], int(rand.integers(3))) for i in range(700)]
    rows += [rows[10], rows[11], (10, rows[99][1], 2), (None, rows[1][1], 1), (701, None, 1), (702, rows[1][1], None), (703, [1.0, None, 0.0, 0.0, 0.0], 1),
             (704, [float("nan")] * 5, 1), (705, [float("inf")] * 5, 1), (706, [2.0, 1.0], 1), (710, [0.0] * 5, 1), (720, rows[20][1], 9)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, id string, block int")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(mined(rows, lambda i: i % 10 == 0))
