"""Naive Bayes classifiers.

Bernoulli Naive Bayes over binary word features is written in closed form as
joins and aggregates: the model is a table (one row per corpus and feature
word) and scoring joins each document's present words to it, so neither the
vocabulary nor the documents pass through the driver.

    theta_c(w) = (df_c(w) + 1) / (n_c + 2)          add-one smoothing
    prior      = n_pos / (n_pos + n_neg)             not smoothed
    log_odds   = ln(prior / (1 - prior))
                 + sum over all features ln((1 - theta_pos) / (1 - theta_neg))
                 + sum over present features [ln(theta_pos / theta_neg)
                                              - ln((1 - theta_pos) / (1 - theta_neg))]

A tie (log_odds = 0) goes to the negative class.

Gaussian Naive Bayes over dense vectors is also a grouped aggregate: per group
and class, means and population variances (plus 1e-9 times the group's largest
feature variance) and the plain class prior, one small row per group that is
replicated to score each vector with array arithmetic.
"""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valence.sources.lexicon import bounded_broadcast

_INF = float("inf")


def _log_ratio(p, q):
    return F.log(p) - F.log(q)


def bernoulli_model(vocab: DataFrame, sizes: DataFrame) -> DataFrame:
    """corpus, word, index, theta_pos, theta_neg, prior_pos."""
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    return (vocab.join(F.broadcast(sizes.select("corpus", "n_pos", "n_neg")), "corpus")
            .select("corpus", "word", "index",
                    ((F.col("df_pos") + 1) / (n_pos + 2)).alias("theta_pos"),
                    ((F.col("df_neg") + 1) / (n_neg + 2)).alias("theta_neg"),
                    (n_pos / (n_pos + n_neg)).alias("prior_pos")))


def bernoulli_terms(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corpus, base) and (corpus, word, delta): log odds are the base plus the deltas of the words present."""
    tp, tn = F.col("theta_pos"), F.col("theta_neg")
    absent_term = _log_ratio(1 - tp, 1 - tn)
    prior = F.col("prior_pos")
    prior_term = (F.when(prior <= 0, F.lit(-_INF)).when(prior >= 1, F.lit(_INF))
                  .otherwise(_log_ratio(prior, 1 - prior)))
    base = model.groupBy("corpus").agg((F.first(prior_term) + F.sum(absent_term)).alias("base"))
    weights = model.select("corpus", "word", (_log_ratio(tp, tn) - absent_term).alias("delta"))
    return base, weights


def _present_sums(present: DataFrame, weights: DataFrame) -> DataFrame:
    return (present.join(bounded_broadcast(weights, 5_000_000), ["corpus", "word"])
            .groupBy("doc_id").agg(F.sum("delta").alias("delta")))


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", F.when(F.col("log_odds") > 0, 1).otherwise(0).cast("int"))


def bernoulli_log_odds(model: DataFrame, docs: DataFrame, present: DataFrame,
                       keep: list[str] = ("label",)) -> DataFrame:
    """doc_id, corpus, keep..., log_odds, prediction for each row of ``docs``.

    ``present`` holds (doc_id, corpus, word) for every feature word a document
    contains (the sparse binary vector).
    """
    base, weights = bernoulli_terms(model)
    scored = (docs.select("doc_id", "corpus", *keep)
              .join(F.broadcast(base), "corpus")          # one row per corpus
              .join(_present_sums(present, weights), "doc_id", "left")
              .select("doc_id", "corpus", *keep,
                      (F.col("base") + F.coalesce(F.col("delta"), F.lit(0.0))).alias("log_odds")))
    return _with_prediction(scored)


def bernoulli_log_odds_one_model(model: DataFrame, docs: DataFrame, present: DataFrame,
                                 keep: list[str] = ()) -> DataFrame:
    """As :func:`bernoulli_log_odds` for documents all scored by one corpus's model.

    The model's constant term is a single number, so it is added as a literal
    instead of being joined to every document.
    """
    base, weights = bernoulli_terms(model)
    rows = base.collect()
    if len(rows) != 1:
        raise ValueError(f"expected the model of one corpus, got {len(rows)}")
    scored = (docs.select("doc_id", *keep)
              .join(_present_sums(present, weights), "doc_id", "left")
              .select("doc_id", *keep,
                      (F.lit(float(rows[0]["base"])) + F.coalesce(F.col("delta"), F.lit(0.0))).alias("log_odds")))
    return _with_prediction(scored)


def finite_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is present and holds only finite numbers."""
    v = F.col(vector_col)
    ok = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF)))
    return rows.where(v.isNotNull() & F.coalesce(ok, F.lit(False)))


def gaussian_model(train: DataFrame, group_cols: list[str] = (), vector_col: str = "x",
                   label_col: str = "label") -> DataFrame:
    """Gaussian Naive Bayes per group: group..., class, mean, variance (arrays), prior.

    One aggregation per (group, class) with Spark ML's ``Summarizer`` gives
    the means and variances; variances are population variances plus
    epsilon = 1e-9 times the group's largest per-dimension population variance
    over all its training rows; prior = class rows / group rows.
    """
    group_cols = list(group_cols)
    vec = array_to_vector(vector_col)
    summary = Summarizer.metrics("mean", "variance", "count")

    def population(stats):
        n = F.col(f"{stats}.count")
        var = vector_to_array(F.col(f"{stats}.variance"))
        return F.transform(var, lambda v: v * (n - 1) / n)

    per_class = (train.groupBy(*group_cols, F.col(label_col).cast("int").alias("class"))
                 .agg(summary.summary(vec).alias("s"))
                 .select(*group_cols, "class", vector_to_array(F.col("s.mean")).alias("mean"),
                         population("s").alias("pvar"), F.col("s.count").alias("n_c")))
    pooled = (train.groupBy(*group_cols).agg(summary.summary(vec).alias("t"))
              .select(*group_cols, (F.lit(1e-9) * F.array_max(population("t"))).alias("eps"),
                      F.col("t.count").alias("n")))
    if group_cols:
        joined = per_class.join(F.broadcast(pooled), group_cols)      # one row per group
    else:
        totals = pooled.first()                                       # one global row
        joined = per_class.select("*", F.lit(totals["eps"]).alias("eps"), F.lit(totals["n"]).alias("n"))
    return joined.select(*group_cols, "class", "mean",
                         F.transform("pvar", lambda v: v + F.col("eps")).alias("variance"),
                         (F.col("n_c") / F.col("n")).alias("prior"))


def gaussian_model_rows_frame(model: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """One row per group, class and dimension: group..., class, dim, mean, variance, prior."""
    zipped = F.arrays_zip(F.col("mean").alias("m"), F.col("variance").alias("v"))
    return (model.select(*group_cols, "class", "prior", F.posexplode(zipped).alias("dim", "mv"))
            .select(*group_cols, "class", F.col("dim").cast("int").alias("dim"),
                    F.col("mv.m").alias("mean"), F.col("mv.v").alias("variance"), "prior"))


def _log_likelihood(x, mean, variance):
    parts = F.arrays_zip(x.alias("x"), mean.alias("m"), variance.alias("v"))
    return F.aggregate(parts, F.lit(0.0),
                       lambda acc, p: acc - F.lit(0.5) * F.log(F.lit(2 * 3.141592653589793) * p["v"])
                       - (p["x"] - p["m"]) * (p["x"] - p["m"]) / (F.lit(2.0) * p["v"]))


def gaussian_log_odds(model: DataFrame, rows: DataFrame, group_cols: list[str] = (),
                      vector_col: str = "x") -> DataFrame:
    """rows + log_odds (class 1 against class 0) and prediction (ties to 0).

    The model is pivoted to one row per group (two classes times the vector
    size) and replicated; each row then needs only array arithmetic.
    """
    group_cols = list(group_cols)
    names = [f"{name}{c}" for c in (0, 1) for name in ("mean", "variance", "prior")]
    pivot = (model.groupBy(*group_cols) if group_cols else model.groupBy()).agg(
        *[F.first(F.when(F.col("class") == c, F.col(name)), ignorenulls=True).alias(f"{name}{c}")
          for c in (0, 1) for name in ("mean", "variance", "prior")])
    if group_cols:
        rows = rows.join(F.broadcast(pivot), group_cols)              # one row per group
    else:
        params = pivot.first()                                        # the one model: 2 x d numbers
        rows = rows.select("*", *[_literal(params[n]).alias(n) for n in names])
    x = F.col(vector_col)
    ll1 = _log_likelihood(x, F.col("mean1"), F.col("variance1"))
    ll0 = _log_likelihood(x, F.col("mean0"), F.col("variance0"))
    prior_term = (F.when(F.col("prior0").isNull(), F.lit(_INF)).when(F.col("prior1").isNull(), F.lit(-_INF))
                  .otherwise(F.log(F.col("prior1")) - F.log(F.col("prior0"))))
    odds = F.when(F.col("prior0").isNull() | F.col("prior1").isNull(), prior_term) \
        .otherwise(prior_term + ll1 - ll0)
    out = rows.withColumn("log_odds", odds)
    return (out.withColumn("prediction", F.when(F.col("log_odds") > 0, 1).otherwise(0).cast("int"))
            .drop(*names))


def _literal(value):
    if value is None:
        return F.lit(None).cast("double")
    if isinstance(value, (list, tuple)):
        return F.array(*[F.lit(float(v)) for v in value])
    return F.lit(float(value))
