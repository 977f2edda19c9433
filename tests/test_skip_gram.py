"""Word vectors learned in groups: planted topics separate, and no group holds more than its share."""

import numpy as np

from valence.operators.skip_gram import fit_skip_gram


def topics(spark):
    """Made-up documents of two topics, whose words share no context."""
    random = np.random.default_rng(1)
    rows = [(i, "made-up", [f"topic{i % 2}word{w}" for w in random.integers(0, 200, 100)]) for i in range(1200)]
    return spark.createDataFrame(rows, "doc_id long, corpus string, tokens array<string>")


def test_words_of_one_topic_are_near_in_every_group(spark):
    documents = topics(spark)
    learned = fit_skip_gram(documents, documents, group_tokens=20_000)
    assert learned.groups.first()["groups"] == 6
    assert learned.versions.select("group").distinct().count() == 6
    words = documents.selectExpr("corpus", "explode(tokens) as word").distinct()
    found = {r.word: np.array(r.vector) for r in learned.words(words).collect()}
    assert len(found) == 400
    names = sorted(found)
    vectors = np.array([found[name] / np.linalg.norm(found[name]) for name in names])
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    topic = np.array([name[5] for name in names])
    assert np.mean(topic[near.argmax(axis=1)] == topic) >= 0.95

    for r in learned.means(documents).where("doc_id < 20").join(documents, ["doc_id", "corpus"]).collect():
        assert np.allclose(r.embedding, np.mean([found[w] for w in r.tokens], axis=0), atol=1e-6)


def test_rare_words_are_skipped_and_count_as_zeros(spark):
    rows = [(1, "a", ["often", "once"]), (2, "a", ["often", "often"]), (3, "a", []), (4, "b", ["once"])]
    documents = spark.createDataFrame(rows, "doc_id long, corpus string, tokens array<string>")
    learned = fit_skip_gram(documents, documents, min_count=2)
    words = documents.selectExpr("corpus", "explode(tokens) as word").distinct()
    vectors = {(r.corpus, r.word): np.array(r.vector) for r in learned.words(words).collect()}
    assert list(vectors) == [("a", "often")]
    means = {r.doc_id: r.embedding for r in learned.means(documents).collect()}
    assert np.allclose(means[1], vectors["a", "often"] / 2) and np.allclose(means[2], vectors["a", "often"])
    assert not any(means[3]) and not any(means[4])
