"""Corpus, feature and binary-classifier jobs against SQL, a worked example and NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import assert_same, data_dir, duck
from valence.plans import corpus_jobs as C

CASES = [
    ("corpus_load", C.corpus_load, C.CORPUS_LOAD_SQL),
    ("corpus_tokens", C.corpus_tokens_job, C.CORPUS_TOKENS_SQL),
    ("stop_word_removal", C.stop_word_removal, C.STOP_WORD_REMOVAL_SQL),
    ("document_tags", C.document_tags, C.DOCUMENT_TAGS_SQL),
    ("corpus_issues", C.corpus_issues, C.CORPUS_ISSUES_SQL),
    ("class_sizes", C.class_sizes, C.CLASS_SIZES_SQL),
    ("document_frequency", C.document_frequency, C.DOCUMENT_FREQUENCY_SQL),
    ("min_support_words", C.min_support_words, C.MIN_SUPPORT_WORDS_SQL),
    ("class_ratio_words", C.class_ratio_words, C.CLASS_RATIO_WORDS_SQL),
    ("feature_vocabulary", C.feature_vocabulary, C.FEATURE_VOCABULARY_SQL),
    ("binary_features", C.binary_features, C.BINARY_FEATURES_SQL),
    ("bernoulli_nb_model", C.bernoulli_nb_model, C.BERNOULLI_NB_MODEL_SQL),
    ("bernoulli_nb_predictions", C.bernoulli_nb_predictions, C.BERNOULLI_NB_PREDICTIONS_SQL),
    ("bernoulli_nb_evaluation", C.bernoulli_nb_evaluation, C.BERNOULLI_NB_EVALUATION_SQL),
    ("status_classification", C.status_classification, C.STATUS_CLASSIFICATION_SQL),
    ("corpus_lexicon_agreement", C.corpus_lexicon_agreement, C.CORPUS_LEXICON_AGREEMENT_SQL),
]

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    tables = data_dir(folder)
    assert_same(job(spark, tables), duck(tables), sql)


# A small corpus whose selection, Bernoulli log-odds and regression
# coefficients were worked out by hand and with a Newton solver.
EXAMPLE = [
    ("fx/train-pos.txt", "great fun movie"),
    ("fx/train-pos.txt", "great fun plot"),
    ("fx/train-pos.txt", "great great dull movie superb"),
    ("fx/train-pos.txt", "the fun movie is ok"),
    ("fx/train-neg.txt", "dull bad movie"),
    ("fx/train-neg.txt", "dull bad plot fun"),
    ("fx/train-neg.txt", "dull great movie"),
    ("fx/test-pos.txt", "great fun"),
    ("fx/test-pos.txt", "fun movie"),
    ("fx/test-pos.txt", "dull superb"),
    ("fx/test-neg.txt", "dull bad"),
    ("fx/test-neg.txt", "bad bad"),
]


@pytest.fixture(scope="module")
def example_dir(spark, scratch):
    folder = os.path.join(scratch, "example_corpus")
    rows = [(i + 1, p, t) for i, (p, t) in enumerate(EXAMPLE)]
    spark.createDataFrame(rows, "doc_id bigint, path string, text string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "reviews.parquet"))
    spark.createDataFrame([("the",), ("is",), ("not",)], "word string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "stop_words.parquet"))
    return folder


def test_example_vocabulary(spark, example_dir):
    vocab = C.feature_vocabulary(spark, example_dir).orderBy("index").collect()
    assert [(r["word"], r["index"], r["df_pos"], r["df_neg"]) for r in vocab] == [
        ("dull", 0, 1, 3), ("fun", 1, 3, 1), ("great", 2, 3, 1)]


def test_example_bernoulli(spark, example_dir):
    model = {r["word"]: r for r in C.bernoulli_nb_model(spark, example_dir).collect()}
    assert model["dull"]["theta_pos"] == pytest.approx(1 / 3)
    assert model["fun"]["theta_neg"] == pytest.approx(0.4)
    assert model["great"]["prior_pos"] == pytest.approx(4 / 7)
    preds = C.bernoulli_nb_predictions(spark, example_dir).orderBy("doc_id").collect()
    assert [round(r["log_odds"], 6) for r in preds] == [2.513306, 1.414694, -1.76336, -1.76336, 0.316082]
    ev = C.bernoulli_nb_evaluation(spark, example_dir).first()
    assert (ev["tp"], ev["fn"], ev["fp"], ev["tn"]) == (2, 1, 1, 1)
    assert ev["accuracy"] == pytest.approx(0.6)


def newton_penalised_logistic(x: np.ndarray, y01: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Exact minimiser of 0.5|theta|^2 + C sum log(1+exp(-y theta.z)), z = [x, 1]."""
    z = np.hstack([x, np.ones((x.shape[0], 1))])
    y = 2.0 * y01 - 1.0
    theta = np.zeros(z.shape[1])
    for _ in range(100):
        m = y * (z @ theta)
        s = 1.0 / (1.0 + np.exp(m))
        grad = theta - c * (z.T @ (y * s))
        hess = np.eye(z.shape[1]) + c * (z.T * (s * (1 - s))) @ z
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-14:
            break
    return theta


def test_example_logistic(spark, example_dir):
    coef = {r["index"]: r["coefficient"] for r in C.logistic_regression_binary(spark, example_dir).collect()}
    want = {0: -0.751842, 1: 0.423276, 2: 0.546537, -1: 0.119310}
    for k, v in want.items():
        assert coef[k] == pytest.approx(v, abs=1e-5)


def test_logistic_matches_newton_on_tables(spark):
    """Spark's fit of the penalised objective equals a dense Newton solution per corpus."""
    tables = data_dir("sf0.01")
    fs = C.binary_feature_set(spark, tables)
    coef = C.logistic_regression_binary(spark, tables).collect()
    vocab = fs.vocab.collect()
    present = fs.present().collect()
    train = fs.tokens.where("split = 'train'").select("doc_id", "corpus", "label").collect()
    for corpus in {r["corpus"] for r in coef}:
        words = {r["word"]: r["index"] for r in vocab if r["corpus"] == corpus}
        docs = [r for r in train if r["corpus"] == corpus]
        row_of = {r["doc_id"]: i for i, r in enumerate(docs)}
        x = np.zeros((len(docs), len(words)))
        for p in present:
            if p["corpus"] == corpus and p["doc_id"] in row_of:
                x[row_of[p["doc_id"]], p["index"]] = 1.0
        y = np.array([r["label"] for r in docs], dtype=float)
        theta = newton_penalised_logistic(x, y)
        got = {r["index"]: r["coefficient"] for r in coef if r["corpus"] == corpus}
        for idx in range(len(words)):
            assert got[idx] == pytest.approx(theta[idx], rel=1e-4, abs=1e-6)
        assert got[-1] == pytest.approx(theta[-1], rel=1e-4, abs=1e-6)


def test_empty_vocabulary_names_corpus(spark, scratch):
    from valence.operators.features import EmptyVocabularyError
    folder = os.path.join(scratch, "no_words")
    spark.createDataFrame([(1, "c1/train-pos.txt", "alpha beta"), (2, "c1/train-neg.txt", "gamma delta")],
                          "doc_id bigint, path string, text string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "reviews.parquet"))
    spark.createDataFrame([("the",)], "word string").write.mode("overwrite") \
        .parquet(os.path.join(folder, "stop_words.parquet"))
    with pytest.raises(EmptyVocabularyError, match="c1"):
        C.feature_vocabulary(spark, folder)


def test_shuffle_is_a_seeded_permutation(spark):
    tables = data_dir("sf0.01")
    a = C.corpus_shuffle(spark, tables, seed=0).collect()
    b = C.corpus_shuffle(spark, tables, seed=0).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_corpus = {}
    for r in a:
        by_corpus.setdefault(r["corpus"], []).append(r["rank"])
    for ranks in by_corpus.values():
        assert sorted(ranks) == list(range(len(ranks)))


def test_shuffle_order_looks_random(spark):
    rows = C.corpus_shuffle(spark, data_dir("sf0.1"), seed=0).collect()
    by_corpus = {}
    for r in rows:
        by_corpus.setdefault(r["corpus"], []).append((r["doc_id"], r["rank"]))
    checked = 0
    for pairs in by_corpus.values():
        if len(pairs) < 1000:
            continue
        id_rank = {d: i for i, (d, _) in enumerate(sorted(pairs))}
        a = np.array([id_rank[d] for d, _ in pairs], dtype=float)
        b = np.array([r for _, r in pairs], dtype=float)
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.1
        checked += 1
    assert checked >= 1


def test_support_thresholds_and_ratio_edges(spark, scratch):
    """Truncated one-percent thresholds at 99/100/199/200 documents; a ratio of exactly 2 passes."""
    folder = os.path.join(scratch, "threshold_edges")
    rows, doc = [], 0
    sizes = {"c99": (99, 100), "c199": (199, 200)}
    for corpus, (n_pos, n_neg) in sizes.items():
        for i in range(n_pos):
            doc += 1
            text = "filler " + ("twice " if i < 4 else "") + ("evenly " if i < 3 else "")
            rows.append((doc, f"{corpus}/train-pos.txt", text))
        for i in range(n_neg):
            doc += 1
            text = "filler " + ("twice " if i < 2 else "") + ("evenly " if i < 2 else "")
            rows.append((doc, f"{corpus}/train-neg.txt", text))
    spark.createDataFrame(rows, "doc_id bigint, path string, text string") \
        .write.mode("overwrite").parquet(os.path.join(folder, "reviews.parquet"))
    spark.createDataFrame([("the",)], "word string").write.mode("overwrite") \
        .parquet(os.path.join(folder, "stop_words.parquet"))
    got = {r["corpus"]: (r["n_pos"], r["n_neg"], r["min_pos"], r["min_neg"])
           for r in C.class_sizes(spark, folder).collect()}
    assert got == {"c99": (99, 100, 0, 1), "c199": (199, 200, 1, 2)}
    ratio = {(r["corpus"], r["word"]) for r in C.class_ratio_words(spark, folder).collect()}
    assert ("c99", "twice") in ratio          # 4 against 2: exactly twice
    assert ("c99", "evenly") not in ratio     # 3 against 2
    assert ("c99", "filler") not in ratio     # 99 against 100


def test_classification_needs_a_trained_corpus(spark):
    with pytest.raises(ValueError, match="no_such_corpus"):
        C.status_classification(spark, data_dir("sf0.01"), corpus="no_such_corpus")
