"""Documents of the same planted topic become neighbours; every document gets finite values."""

import os

import numpy as np
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from valence.operators.paragraph_vectors import fit_paragraph_vectors, group_count
from valence.plans import corpus_jobs, vector_jobs


def test_planted_topics_separate(spark):
    random = np.random.default_rng(1)
    rows = []
    for i in range(1000):
        shared, own = random.integers(0, 1000, 160), random.integers(0, 500, 40)
        words = [f"shared{w}" for w in shared] + [f"half{i % 2}word{w}" for w in own]
        rows.append((i, "made-up", [words[k] for k in random.permutation(200)]))
    documents = spark.createDataFrame([*rows, (5000, "one text", ["only"]), (5001, "one text", [])], "doc_id long, corpus string, tokens array<string>")
    got = {r.doc_id: r.vector for r in fit_paragraph_vectors(documents, group_tokens=60_000).collect()}
    assert len(got) == 1002 and all(len(v) == 100 and np.isfinite(v).all() for v in got.values())
    vectors = np.array([got[i] for i in range(1000)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    assert np.mean(near.argmax(axis=1) % 2 == np.arange(1000) % 2) >= 0.9


def test_every_labelled_document_has_a_vector(spark):
    folder = os.path.join(DATA_ROOT, "odd")
    got = vector_jobs.paragraph_vectors(spark, folder)
    assert got.columns == ["doc_id", "corpus", "split", "label", "vector"]
    assert got.count() == corpus_jobs.corpus_tokens_frame(spark, folder).count()
    assert got.where("size(vector) != 100 or exists(vector, x -> x is null or isnan(x))").count() == 0


def test_large_corpora_get_larger_groups(spark):
    # Each group sends back its version of the common words, so their number must not grow with the text.
    sizes = spark.createDataFrame([(0,), (400_000,), (1_200_000,), (30_000_000,), (120_000_000,), (1_000_000_000,)], "tokens long")
    found = sizes.select(group_count(F.col("tokens"), 500_000).alias("groups")).collect()
    assert [r.groups for r in found] == [1, 1, 3, 48, 48, 200]
