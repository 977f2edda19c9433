"""Choosing the strength of each corpus's logistic regression by cross-validation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.operators import features
from valence.operators.logistic_grid import Fit, count_right, fit_together, warn_of
from valence.operators.ordering import bucketed_row_number, with_quantile_bucket
from valence.plans.corpus_jobs import corpus_tokens_frame
from valence.session import cut_lineage
from valence.sources import tables as T
from valence.sources.lexicon import bounded_broadcast

STRENGTHS = (0.01, 0.1, 1.0, 10.0)
FOLDS = 5
TEST = -1


def with_folds(tokens: DataFrame, folds: int) -> DataFrame:
    """``tokens`` with the fold of every training document, dealt in turn by doc_id; test documents have fold -1."""
    train = with_quantile_bucket(tokens.where("split = 'train'").select("doc_id", "corpus"), "doc_id", "_bucket")
    numbered = bucketed_row_number(train, ["corpus"], ["doc_id"], F.col("_bucket"), "number")
    dealt = numbered.select("doc_id", (F.col("number") % folds).cast("long").alias("fold"))
    return tokens.join(dealt, "doc_id", "left").withColumn("fold", F.coalesce("fold", F.lit(TEST).cast("long")))


def fold_vocabularies(tokens: DataFrame, stop_words: DataFrame, folds: int) -> DataFrame:
    """corpus, word, chosen: whether the word is selected on the documents outside each fold, and on all.

    All selections come from one count per word, fold and class.
    """
    def outside(column: str, fold: int) -> F.Column:
        rest = F.col("fold") >= 0 if fold == folds else (F.col("fold") >= 0) & (F.col("fold") != fold)
        return F.count_if(rest & (F.col("label") == (1 if column == "pos" else 0)))

    counted = [outside(c, k).alias(f"{c}_{k}") for k in range(folds + 1) for c in ("pos", "neg")]
    sizes = tokens.groupBy("corpus").agg(*(c.alias(f"n_{name}") for c, name in zip(counted, (f"{c}_{k}" for k in range(folds + 1) for c in ("pos", "neg")))))
    words = (tokens.where("fold >= 0").select("corpus", "label", "fold", F.explode(F.array_distinct("tokens")).alias("word"))
             .join(bounded_broadcast(stop_words.select("word").where("word is not null").distinct()), "word", "left_anti")
             .groupBy("corpus", "word").agg(*counted))
    chosen = [F.expr(f"(pos_{k} >= n_pos_{k} div 100 or neg_{k} >= n_neg_{k} div 100) and pos_{k} > 0 and neg_{k} > 0 "
                     f"and (pos_{k} >= 2 * neg_{k} or neg_{k} >= 2 * pos_{k})") for k in range(folds + 1)]
    return words.join(F.broadcast(sizes), "corpus").select("corpus", "word", F.array(*chosen).alias("chosen")).where(F.array_contains("chosen", True))


def tune_logistic_regression(spark: SparkSession, tables_dir: str, strengths: tuple[float, ...] = STRENGTHS, folds: int = FOLDS) -> DataFrame:
    """Cross-validated accuracy of every strength C per corpus, and test accuracy with the best one.

    Words are selected anew outside each fold. All corpora, folds and strengths
    are fitted in shared passes over one table of sparse vectors; only the
    vocabularies and weights reach the driver. The best strength has the
    highest accuracy, the smaller one on a tie. Fits that do not converge are
    logged as warnings.
    """
    tokens = cut_lineage(with_folds(corpus_tokens_frame(spark, tables_dir), folds))
    sizes = {r["corpus"]: r["n"] for r in tokens.where("fold >= 0").groupBy("corpus").agg(F.count("*").alias("n")).collect()}
    words: dict[str, list] = {corpus: [] for corpus in sizes}
    for r in fold_vocabularies(tokens, T.stop_words(spark, tables_dir), folds).orderBy("corpus", "word").collect():
        words[r["corpus"]].append(r)
    numbers = spark.createDataFrame([(corpus, r["word"], i) for corpus, rows in words.items() for i, r in enumerate(rows)], "corpus string, word string, number int")
    rows = features.word_numbers(tokens, numbers, ["fold", "label"]).drop("doc_id").persist()
    try:
        masks = {corpus: np.array([r["chosen"] for r in found], bool).reshape(-1, folds + 1) for corpus, found in words.items()}
        grid = [Fit(corpus, c, masks[corpus][:, k], k) for corpus in sizes for c in strengths for k in range(folds)]
        unfinished = fit_together(rows.where("fold >= 0"), grid)
        right = {}
        for fit, (n, _) in zip(grid, count_right(rows, grid)):
            right[fit.corpus, fit.c] = right.get((fit.corpus, fit.c), 0) + n
        best = {corpus: min(strengths, key=lambda c: (-right[corpus, c], c)) for corpus in sizes}
        final = [Fit(corpus, best[corpus], masks[corpus][:, folds]) for corpus in sizes]
        unfinished += fit_together(rows.where("fold >= 0"), final)
        tested = dict(zip(sizes, count_right(rows, final, TEST)))
    finally:
        rows.unpersist()
    warn_of(unfinished)
    result = [(corpus, c, n, right[corpus, c] / n, c == best[corpus], tested[corpus][0] / tested[corpus][1] if c == best[corpus] and tested[corpus][1] else None)
              for corpus, n in sizes.items() for c in strengths]
    return spark.createDataFrame(result, "corpus string, c double, documents long, cv_accuracy double, chosen boolean, test_accuracy double")
