"""Problem reports and bucketed word counts on small tables worked out by hand."""

from __future__ import annotations

from valence.operators import features, quality, sketches


def test_post_problems(spark):
    # Made-up posts: 1 is clean, 2 is delivered three times and blank, the rest have one or more faults.
    posts = spark.createDataFrame(
        [(1, "fine", "en", 1.0, 2.0), *[(2, " \t\r\n", "en", None, None)] * 3, (3, None, "und", 5.0, None),
         (4, "x", None, 0.0, 0.0), (5, "x", "de", 181.0, 0.0), (6, "", "en", None, None)],
        "status_id long, text string, lang string, lon double, lat double")
    got = sorted(tuple(r) for r in quality.status_validation(posts).collect())
    assert got == [(2, "empty_text"), (2, "redelivered"), (3, "half_location"), (3, "no_language"), (3, "null_text"),
                   (4, "no_language"), (4, "null_island"), (5, "bad_location"), (6, "empty_text")]
    assert quality.status_validation(posts.limit(0)).collect() == []


def test_record_problems(spark):
    # Made-up records: offsets 1 and 4 repeat offset 0; another key, partition or topic is no retry.
    rows = [("t", 0, 0, None, b"a"), ("t", 0, 1, None, b"a"), ("t", 0, 2, b"", b"a"), ("t", 0, 3, b"k", b"a"),
            ("t", 0, 4, None, b"a"), ("t", 1, 9, None, b"a"), ("u", 0, 9, None, b"a"),
            ("t", 0, 5, None, None), ("t", 0, 6, None, None), ("t", 0, 7, None, b""), ("t", 0, 8, None, b"\xff")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in quality.message_validation(records).collect()}
    assert got == {("t", 0, "ok"): (3, 0, 3), ("t", 0, "retry"): (2, 1, 4), ("t", 1, "ok"): (1, 9, 9), ("u", 0, "ok"): (1, 9, 9),
                   ("t", 0, "null_value"): (2, 5, 6), ("t", 0, "empty_value"): (1, 7, 7), ("t", 0, "invalid_utf8"): (1, 8, 8)}


def test_corpus_problems(spark):
    # Made-up corpus lines: 3 repeats 1; the same text in another corpus or an unlabelled file is no repeat.
    lines = spark.createDataFrame(
        [(1, "a/train-pos.txt", "good film"), (2, "b/train-pos.txt", "good film"), (3, "a/test-neg.txt", "good film"),
         (4, "a/unsup.txt", "good film"), (5, "a/notes.txt", "x"), (6, "a/train-neg.txt", " a "), (7, "a/train-neg.txt", None),
         (8, None, "good film")], "doc_id long, path string, text string")
    got = {r["doc_id"]: r["reason"] for r in quality.corpus_issues(lines).collect()}
    assert got == {3: "repeat", 4: "unlabelled", 5: "bad_path", 6: "blank", 7: "blank", 8: "bad_path"}


def test_reports_shuffle_no_texts(spark):
    posts = spark.createDataFrame([(1, "fine", "en", 1.0, 2.0)], "status_id long, text string, lang string, lon double, lat double")
    plan = quality.status_validation(posts)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(text" not in plan and "first(found" in plan


def test_bucket_collisions_lose_and_add_no_words(spark):
    # Made-up words: 200 documents of each class; "often" and "twice" reach one percent of a class, "once..." do not.
    words = spark.createDataFrame(
        [("c", 1, "often")] * 150 + [("c", 0, "often")] * 3 + [("c", 0, "twice")] * 2 + [("c", 1, f"once{i}") for i in range(50)],
        "corpus string, label int, word string")
    sizes = spark.createDataFrame([("c", 200, 200, 2, 2)], "corpus string, n_pos long, n_neg long, min_pos long, min_neg long")
    exact = {tuple(r) for r in features.min_support_words(features.count_by_class(words, "corpus", "word"), sizes).collect()}
    assert exact == {("c", "often", 150, 3), ("c", "twice", 0, 2)}
    for buckets in (1, 7, 1 << 20):
        assert {tuple(r) for r in sketches.supported_document_frequency(words, sizes, buckets).collect()} == exact
