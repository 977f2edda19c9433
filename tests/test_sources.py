"""Text-file sources: corpus files and word-list files, line by line."""

from __future__ import annotations

import os

from valence.sources.corpus import load_corpus, quarantined_lines, read_corpus_files
from valence.sources.lexicon import load_lexicon, read_wordlist_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))


def test_corpus_files_keep_every_line(spark, scratch):
    root = os.path.join(scratch, "corpus_files")
    _write(os.path.join(root, "films", "train-pos.txt"), "great film\n\nfun\rplot here\n")
    _write(os.path.join(root, "films", "train-neg.txt"), "dull film\n")
    _write(os.path.join(root, "films", "test-pos.txt"), "great\n")
    _write(os.path.join(root, "films", "unsup.txt"), "no label\n")
    lines = read_corpus_files(spark, root)
    docs = load_corpus(lines).collect()
    by_label = sorted((r["split"], r["label"], r["text"]) for r in docs)
    assert by_label == [("test", 1, "great"), ("train", 0, "dull film"),
                        ("train", 1, ""), ("train", 1, "fun\rplot here"), ("train", 1, "great film")]
    assert len({r["doc_id"] for r in docs}) == 5
    assert [r["path"] for r in quarantined_lines(lines).collect()] == ["films/unsup.txt"]


def test_wordlist_files(spark, scratch):
    root = os.path.join(scratch, "wordlists")
    _write(os.path.join(root, "positive.txt"), ";; comment\n\ngood\ngood\nGreat\nnice\r\n")
    _write(os.path.join(root, "negative.txt"), "bad\ngood\n")
    lex = load_lexicon(read_wordlist_files(spark, os.path.join(root, "positive.txt"),
                                           os.path.join(root, "negative.txt")))
    assert sorted(map(tuple, lex.collect())) == [
        ("negative", "bad"), ("negative", "good"), ("positive", "Great"),
        ("positive", "good"), ("positive", "nice\r")]


def test_path_and_blank_text_edges(spark):
    from valence.operators.quality import status_validation
    lines = spark.createDataFrame([(1, "c/train-pos.txt", "a"), (2, "c/train-pos.txt\n", "b"),
                                   (3, "C/Train-pos.txt", "c")], "doc_id bigint, path string, text string")
    assert [r["doc_id"] for r in load_corpus(lines).collect()] == [1]
    posts = spark.createDataFrame([(1, " \t\r\n"), (2, "\u2028"), (3, "")], "status_id bigint, text string") \
        .selectExpr("status_id", "text", "'en' AS lang", "CAST(NULL AS DOUBLE) AS lon", "CAST(NULL AS DOUBLE) AS lat")
    empty = {r["status_id"] for r in status_validation(posts).where("reason = 'empty_text'").collect()}
    assert empty == {1, 3}
