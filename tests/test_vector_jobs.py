"""Vector jobs: Gaussian NB and regression against SQL and NumPy; embedding laws on small built corpora."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from conftest import assert_same, data_dir, duck
from test_corpus_jobs import newton_penalised_logistic
from valence.plans import vector_jobs as V

TABLES = data_dir("sf0.01")
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]
CASES = [
    ("gaussian_nb_model", V.gaussian_nb_model, V.GAUSSIAN_NB_MODEL_SQL),
    ("gaussian_nb_predictions", V.gaussian_nb_predictions, V.GAUSSIAN_NB_PREDICTIONS_SQL),
    ("gaussian_nb_evaluation", V.gaussian_nb_evaluation, V.GAUSSIAN_NB_EVALUATION_SQL),
    ("embedding_vocabulary", V.embedding_vocabulary, V.EMBEDDING_VOCABULARY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = data_dir(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite") \
        .parquet(os.path.join(folder, f"{name}.parquet"))


def test_gaussian_example(spark, scratch):
    folder = os.path.join(scratch, "gaussian_example")
    # vec_id % 5 != 0 keeps every row in training; label < 5 is the positive class.
    rows = [(1, [1.0, 5.0], 1), (2, [3.0, 5.0], 2), (3, [2.0, 5.0], 3), (4, [-1.0, 0.0], 7), (6, [-3.0, 2.0], 8)]
    _write(spark, folder, "embeddings", rows, "vec_id bigint, embedding array<float>, label int")
    model = {(r["class"], r["dim"]): r for r in V.gaussian_nb_model(spark, folder).collect()}
    assert model[(1, 0)]["mean"] == pytest.approx(2.0) and model[(0, 1)]["mean"] == pytest.approx(1.0)
    assert model[(1, 0)]["variance"] == pytest.approx(2 / 3 + 4.64e-9, rel=1e-12)
    assert model[(1, 1)]["variance"] == pytest.approx(4.64e-9, rel=1e-9)
    assert model[(0, 0)]["variance"] == pytest.approx(1 + 4.64e-9, rel=1e-12)
    assert model[(1, 0)]["prior"] == pytest.approx(0.6) and model[(0, 0)]["prior"] == pytest.approx(0.4)


def test_logistic_embedding_matches_newton(spark):
    got = {r["dim"]: r for r in V.logistic_regression_embedding(spark, TABLES).collect()}
    view = V.vector_view(spark, TABLES).orderBy("vec_id").collect()
    train = [r for r in view if r["split"] == "train"]
    x = np.array([r["x"] for r in train])
    y = np.array([r["label"] for r in train], dtype=float)
    theta = newton_penalised_logistic(x, y)
    for j in range(x.shape[1]):
        assert got[j]["coefficient"] == pytest.approx(theta[j], rel=1e-4, abs=1e-6)
    assert got[-1]["coefficient"] == pytest.approx(theta[-1], rel=1e-4, abs=1e-6)
    test = [r for r in view if r["split"] == "test"]
    acc = np.mean([(np.dot(r["x"], theta[:-1]) + theta[-1] > 0) == (r["label"] == 1) for r in test])
    assert got[-1]["accuracy"] == pytest.approx(acc)


@pytest.fixture(scope="module")
def built_corpus(spark, scratch):
    """A corpus with one very frequent word, two interchangeable words and an unrelated topic."""
    folder = os.path.join(scratch, "built_corpus")
    rng = np.random.default_rng(7)
    meadow = ["sunlit", "meadow", "breeze", "warm", "grass", "clover"]
    music = ["violin", "concert", "orchestra", "cello", "symphony", "sonata"]
    rows, doc = [], 0
    for i in range(600):
        parts = []
        for _ in range(4):
            if i % 2:
                words = list(rng.permutation(meadow)) + ["alphaword" if rng.random() < 0.5 else "betaword"]
            else:
                words = list(rng.permutation(music))
            parts.append(" ".join(rng.permutation(words)))
        text = " ".join(parts) + " " + " ".join(["common"] * 60)
        doc += 1
        split = "test" if i % 5 == 0 else "train"
        rows.append((doc, f"built/{split}-{'pos' if i % 2 else 'neg'}.txt", text))
    rows.append((doc + 1, "built/train-pos.txt", "   "))
    rows.append((doc + 2, "built/train-neg.txt", "same tokens here"))
    rows.append((doc + 3, "built/test-neg.txt", "same tokens here"))
    _write(spark, folder, "reviews", rows, "doc_id bigint, path string, text string")
    _write(spark, folder, "stop_words", [("the",)], "word string")
    return folder


def test_subsample_laws(spark, built_corpus):
    from valence.plans import corpus_jobs
    a = {r["doc_id"]: r["tokens"] for r in V.token_subsample(spark, built_corpus, seed=3).collect()}
    b = {r["doc_id"]: r["tokens"] for r in V.token_subsample(spark, built_corpus, seed=3).collect()}
    assert a == b
    full = {r["doc_id"]: r["tokens"] for r in corpus_jobs.corpus_tokens_frame(spark, built_corpus).collect()}
    assert set(a) == set(full)
    vocab = {r["word"]: r["share"] for r in V.embedding_vocabulary(spark, built_corpus).collect()}
    kept_common = total_common = 0
    for doc_id, toks in full.items():
        it = iter(toks)
        assert all(t in it for t in a[doc_id])          # a subsequence, in order
        for w in set(toks):
            p = min(1.0, math.sqrt(1e-4 / vocab[w]) + 1e-4 / vocab[w])
            if p >= 1.0:
                assert a[doc_id].count(w) == toks.count(w)
        kept_common += a[doc_id].count("common")
        total_common += toks.count("common")
    p_common = math.sqrt(1e-4 / vocab["common"]) + 1e-4 / vocab["common"]
    assert total_common >= 10_000
    assert abs(kept_common / total_common - p_common) < 0.02


def test_embeddings_properties(spark, built_corpus):
    vecs = {r["word"]: np.array(r["vector"]) for r in V.word_vectors(spark, built_corpus).collect()}
    assert all(v.shape == (100,) and np.all(np.isfinite(v)) for v in vecs.values())

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
    assert cos(vecs["alphaword"], vecs["betaword"]) > cos(vecs["alphaword"], vecs["violin"])

    docs = V.document_embeddings(spark, built_corpus).collect()
    assert len(docs) == len({r["doc_id"] for r in docs}) == 603
    by_id = {r["doc_id"]: r for r in docs}
    assert all(len(r["embedding"]) == 100 and np.all(np.isfinite(r["embedding"])) for r in docs)
    assert all(x == 0.0 for x in by_id[601]["embedding"])
    assert by_id[602]["embedding"] == by_id[603]["embedding"]


def test_embedding_evaluation_laws(spark, built_corpus):
    rows = V.train_evaluate_embedding(spark, built_corpus).collect()
    assert {r["model"] for r in rows} == {"gaussian_nb", "logistic_regression"}
    for r in rows:
        total = r["tp"] + r["fn"] + r["fp"] + r["tn"]
        assert total == 121
        assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / total)


def test_compare_models_rejects_other_methods(spark):
    with pytest.raises(ValueError, match="method"):
        V.compare_models(spark, TABLES, method=2)


def test_compare_models_unions_the_methods(spark):
    from valence.plans import corpus_jobs
    binary = {(r["corpus"], r["model"]): tuple(r)[2:] for r in corpus_jobs.train_evaluate_binary(spark, TABLES).collect()}
    only_binary = V.compare_models(spark, TABLES, method=0).collect()
    assert {r["method"] for r in only_binary} == {0}
    assert {(r["corpus"], r["model"]): (r["tp"], r["fn"], r["fp"], r["tn"], r["accuracy"]) for r in only_binary} == binary
    both = V.compare_models(spark, TABLES).collect()
    assert {(r["method"], r["model"]) for r in both} == {
        (0, "bernoulli_nb"), (0, "logistic_regression"), (1, "gaussian_nb"), (1, "logistic_regression")}


def test_every_document_of_odd_corpora_is_embedded(spark, scratch):
    # Made-up corpora: one ordinary, one blank, one of single words, one without training and one without test lines.
    folder = os.path.join(scratch, "odd_corpora")
    files = {"full/train-pos": "fine good day", "full/train-neg": "poor bad night", "full/test-pos": "good day", "full/test-neg": "bad night",
             "blank/train-pos": " ", "blank/train-neg": "", "blank/test-pos": " ", "tiny/train-pos": "word", "tiny/test-neg": "word",
             "untrained/test-pos": "only test lines", "untested/train-pos": "only training lines", "untested/train-neg": "more training lines"}
    _write(spark, folder, "reviews", [(i, f"{name}.txt", text) for i, (name, text) in enumerate(files.items())],
           "doc_id bigint, path string, text string")
    for train_only in (False, True):
        found = V.document_embeddings(spark, folder, train_only=train_only).collect()
        assert sorted(r["doc_id"] for r in found) == list(range(len(files)))
        assert all(len(r["embedding"]) == 100 and np.all(np.isfinite(r["embedding"])) for r in found)
        assert all(not any(r["embedding"]) for r in found if r["corpus"] == "blank")
    evaluated = V.train_evaluate_embedding(spark, folder).collect()
    assert {r["corpus"] for r in evaluated} == {"full", "blank", "tiny"}
