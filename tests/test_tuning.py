"""Cross-validated logistic regression against separate fits in plain NumPy."""

import os

import numpy as np
import pytest

from conftest import DATA_ROOT
from valence.plans import corpus_jobs, tuning_jobs
from valence.sources import tables as T

TABLES = os.path.join(DATA_ROOT, "sf0.01")


def newton(x, y, c):
    """Weights and penalised intercept of one regression, labels 0 and 1."""
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve(np.eye(len(w)) + c * (x.T * (p * (1 - p))) @ x, w + c * x.T @ (p - y))
        w = w - step
        if np.abs(step).max() < 1e-13:
            return w
    raise AssertionError("Newton did not converge")


def select(docs, stops):
    """Feature words of (label, words) pairs, by the rules of the binary features."""
    n = [sum(label == k for label, _ in docs) for k in (0, 1)]
    df = {}
    for label, words in docs:
        for w in words - stops:
            df.setdefault(w, [0, 0])[label] += 1
    return sorted(w for w, (q, p) in df.items() if (p >= n[1] // 100 or q >= n[0] // 100) and p and q and (p >= 2 * q or q >= 2 * p))


def fitted_scores(train, other, stops, c):
    vocabulary = select(train, stops)
    matrix = lambda docs: np.array([[w in words for w in vocabulary] for _, words in docs], float).reshape(len(docs), -1)
    w = newton(matrix(train), np.array([label for label, _ in train]), c)
    return np.hstack([matrix(other), np.ones((len(other), 1))]) @ w


def test_tuning_matches_separate_fits(spark):
    stops = {r["word"] for r in T.stop_words(spark, TABLES).collect()}
    docs = {}
    for r in corpus_jobs.corpus_tokens_frame(spark, TABLES).orderBy("doc_id").collect():
        docs.setdefault((r["corpus"], r["split"]), []).append((r["label"], set(r["tokens"])))
    got = {(r["corpus"], r["c"]): r for r in tuning_jobs.tune_logistic_regression(spark, TABLES).collect()}
    for corpus in {corpus for corpus, split in docs if split == "train"}:
        train, test, shares = docs[corpus, "train"], docs.get((corpus, "test"), []), {}
        for c in tuning_jobs.STRENGTHS:
            right = 0
            for k in range(5):
                rest, fold = [d for i, d in enumerate(train) if i % 5 != k], train[k::5]
                scores = fitted_scores(rest, fold, stops, c)
                assert np.abs(scores).min() > 1e-6
                right += sum((s > 0) == label for s, (label, _) in zip(scores, fold))
            shares[c] = right / len(train)
            assert got[corpus, c]["cv_accuracy"] == pytest.approx(shares[c]) and got[corpus, c]["documents"] == len(train)
        best = min(shares, key=lambda c: (-shares[c], c))
        assert [c for c in shares if got[corpus, c]["chosen"]] == [best]
        scores = fitted_scores(train, test, stops, best)
        assert got[corpus, best]["test_accuracy"] == pytest.approx(np.mean([(s > 0) == label for s, (label, _) in zip(scores, test)]))
