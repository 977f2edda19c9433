"""Jobs over the labelled corpora: loading, tokens, feature selection and
binary-feature classifiers.

Every corpus is handled independently: statistics are grouped by corpus, and
a model is fitted per corpus. The ``*_SQL`` constants state the deterministic
results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.functions.text import LOWER_ASCII, UPPER_ASCII, corpus_tokens
from valence.operators import evaluation, features, naive_bayes, quality
from valence.operators.logistic_grid import Fit, fit_together, warn_of
from valence.operators.ordering import bucketed_row_number, hash_bucket, uniform_hash, with_quantile_bucket
from valence.session import cut_lineage, work_dir
from valence.sources import tables as T
from valence.sources.corpus import load_corpus, read_written_corpus, write_corpus


def corpus_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_corpus(T.reviews(spark, tables_dir))


def corpus_tokens_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.tokenize_corpus(corpus_docs(spark, tables_dir))


# --- SQL pieces --------------------------------------------------------------

_PATH_RE = r"^([^/]+)/(train|test)-(pos|neg)\.txt$"

_DOCS_CTE = f"""
docs AS (SELECT doc_id, regexp_extract(path, '{_PATH_RE}', 1) AS corpus,
                regexp_extract(path, '{_PATH_RE}', 2) AS split,
                CAST(CASE regexp_extract(path, '{_PATH_RE}', 3) WHEN 'pos' THEN 1 ELSE 0 END AS INTEGER) AS label,
                text
         FROM reviews WHERE regexp_matches(path, '{_PATH_RE}')),
tok AS (SELECT doc_id, corpus, split, label,
               [t FOR t IN regexp_split_to_array(translate(text, '{UPPER_ASCII}', '{LOWER_ASCII}'),
                                                 '[\\t\\n\\x0B\\f\\r ]+') IF strlen(t) >= 3] AS tokens
        FROM docs)
"""

_FEATURES_CTE = f"""
{_DOCS_CTE},
sizes AS (SELECT corpus, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_pos,
                 CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_neg
          FROM docs WHERE split = 'train' GROUP BY corpus),
dfw AS (SELECT corpus, w AS word,
               CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS df_pos,
               CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS df_neg
        FROM (SELECT DISTINCT doc_id, corpus, label, w
              FROM (SELECT doc_id, corpus, label, unnest(tokens) AS w FROM tok WHERE split = 'train'))
        WHERE w NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
        GROUP BY corpus, w),
vocab AS (SELECT corpus, word,
                 CAST(row_number() OVER (PARTITION BY corpus ORDER BY word) - 1 AS INTEGER) AS index,
                 df_pos, df_neg
          FROM dfw JOIN sizes USING (corpus)
          WHERE (df_pos >= n_pos // 100 OR df_neg >= n_neg // 100)
            AND df_pos > 0 AND df_neg > 0 AND (df_pos >= 2 * df_neg OR df_neg >= 2 * df_pos)),
model AS (SELECT corpus, word, index, (df_pos + 1) / (n_pos + 2) AS theta_pos,
                 (df_neg + 1) / (n_neg + 2) AS theta_neg, n_pos / (n_pos + n_neg) AS prior_pos
          FROM vocab JOIN sizes USING (corpus)),
pres AS (SELECT DISTINCT doc_id, corpus, w AS word FROM (SELECT doc_id, corpus, unnest(tokens) AS w FROM tok)),
nb_base AS (SELECT corpus, ln(any_value(prior_pos) / (1 - any_value(prior_pos)))
                   + sum(ln((1 - theta_pos) / (1 - theta_neg))) AS base
            FROM model GROUP BY corpus),
nb_delta AS (SELECT p.doc_id, sum(ln(theta_pos / theta_neg) - ln((1 - theta_pos) / (1 - theta_neg))) AS d
             FROM pres p JOIN model m ON m.corpus = p.corpus AND m.word = p.word GROUP BY p.doc_id),
nb_pred AS (SELECT doc_id, corpus, label, base + coalesce(d, 0) AS log_odds,
                   CAST(CASE WHEN base + coalesce(d, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
            FROM tok JOIN nb_base USING (corpus) LEFT JOIN nb_delta USING (doc_id)
            WHERE split = 'test')
"""


# --- loading and tokens ---------------------------------------------------------

def corpus_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labelled lines partitioned by corpus, split and label (other lines to
    a quarantine table) and return the written corpus."""
    root = out_dir or work_dir(spark, "corpus_load")
    write_corpus(T.reviews(spark, tables_dir), f"{root}/corpus", f"{root}/quarantine")
    return read_written_corpus(spark, f"{root}/corpus")


CORPUS_LOAD_SQL = f"WITH {_DOCS_CTE} SELECT doc_id, corpus, split, label, text FROM docs"


def corpus_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered lower-case word tokens of three or more bytes for every labelled line."""
    return corpus_tokens_frame(spark, tables_dir)


CORPUS_TOKENS_SQL = f"WITH {_DOCS_CTE} SELECT doc_id, corpus, split, label, tokens FROM tok"


def stop_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens without stop words, order and repeats kept."""
    stops = features.stop_word_list(T.stop_words(spark, tables_dir))
    return features.remove_stop_words(corpus_tokens_frame(spark, tables_dir), stops).select("doc_id", "tokens")


STOP_WORD_REMOVAL_SQL = f"""
WITH {_DOCS_CTE}, sw AS (SELECT list(word) AS words FROM stop_words WHERE word IS NOT NULL)
SELECT doc_id, list_filter(tokens, lambda t: NOT list_contains(words, t)) AS tokens
FROM tok LEFT JOIN sw ON true
"""


def document_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags such as TRAIN_POS_0, numbered per corpus, split and class in doc_id order.

    Positions are computed per doc_id bucket in parallel (bucket boundaries are
    approximate quantiles of doc_id, so buckets stay balanced however the ids
    cluster) and shifted by the sizes of earlier buckets, so no class passes
    through a single task.
    """
    docs = corpus_docs(spark, tables_dir).select("doc_id", "corpus", "split", "label")
    keyed = with_quantile_bucket(docs, "doc_id", "_id_bucket")
    numbered = bucketed_row_number(keyed, ["corpus", "split", "label"], ["doc_id"],
                                   F.col("_id_bucket"), "position")
    tag = F.concat_ws("_", F.upper("split"), F.when(F.col("label") == 1, "POS").otherwise("NEG"),
                      F.col("position").cast("string"))
    return numbered.select("doc_id", "corpus", tag.alias("tag"))


DOCUMENT_TAGS_SQL = f"""
WITH {_DOCS_CTE}
SELECT doc_id, corpus,
       upper(split) || '_' || CASE label WHEN 1 THEN 'POS' ELSE 'NEG' END || '_' ||
       CAST(row_number() OVER (PARTITION BY corpus, split, label ORDER BY doc_id) - 1 AS VARCHAR) AS tag
FROM docs
"""


def corpus_shuffle(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A seeded pseudo-random training order: rank is a permutation of 0..N-1 per corpus.

    The order key is a 63-bit hash of (seed, doc_id); rows are numbered within
    hash-range buckets in parallel and shifted by the earlier buckets' sizes.
    """
    docs = corpus_docs(spark, tables_dir).select("doc_id", "corpus")
    keyed = docs.withColumn("_h", uniform_hash(F.col("doc_id"), seed=seed))
    ranked = bucketed_row_number(keyed, ["corpus"], ["_h", "doc_id"], hash_bucket(F.col("_h")), "rank")
    return ranked.select("doc_id", "corpus", "rank")


def corpus_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines that are unusable or suspect for training, with the first reason."""
    return quality.corpus_issues(T.reviews(spark, tables_dir))


CORPUS_ISSUES_SQL = f"""
WITH {_DOCS_CTE},
firsts AS (SELECT corpus, text, min(doc_id) AS first_doc FROM docs GROUP BY corpus, text),
lines AS (SELECT r.doc_id, r.path, r.text, regexp_matches(r.path, '{_PATH_RE}') AS labelled,
                 regexp_extract(r.path, '^([^/]+)/', 1) AS corpus, t.tokens
          FROM reviews r LEFT JOIN tok t ON t.doc_id = r.doc_id)
SELECT doc_id, path, reason FROM (
  SELECT l.doc_id, l.path,
         CASE WHEN ends_with(l.path, '/unsup.txt') THEN 'unlabelled'
              WHEN NOT l.labelled THEN 'bad_path'
              WHEN len(l.tokens) = 0 THEN 'blank'
              WHEN l.doc_id > f.first_doc THEN 'repeat' END AS reason
  FROM lines l LEFT JOIN firsts f ON f.corpus = l.corpus AND f.text = l.text AND l.labelled)
WHERE reason IS NOT NULL
"""


# --- feature selection ------------------------------------------------------------

@dataclass
class BinaryFeatureSet:
    """The pieces of method 0 for all corpora, as lazy DataFrames."""
    docs: DataFrame
    tokens: DataFrame
    sizes: DataFrame
    doc_freq: DataFrame
    _vocab: DataFrame | None = None

    @property
    def vocab(self) -> DataFrame:
        """The selected words, materialised once: model fitting and scoring read them many times.

        The vocabulary is model-sized, so writing it to the shared checkpoint
        folder is cheap and spares every later action the aggregation over
        all training tokens.
        """
        if self._vocab is None:
            self._vocab = cut_lineage(features.feature_vocabulary(self.doc_freq, self.sizes))
        return self._vocab

    def present(self) -> DataFrame:
        return features.binary_features(self.tokens, self.vocab)


def binary_feature_set(spark: SparkSession, tables_dir: str, corpus: str | None = None) -> BinaryFeatureSet:
    """Method-0 pieces for every corpus, or only for ``corpus`` when given."""
    docs = corpus_docs(spark, tables_dir)
    if corpus is not None:
        docs = docs.where(F.col("corpus") == corpus)
    return feature_set(docs, T.stop_words(spark, tables_dir))


def feature_set(docs: DataFrame, stop_words: DataFrame) -> BinaryFeatureSet:
    """Method-0 pieces of ``docs`` (doc_id, corpus, split, label, text)."""
    tokens = features.tokenize_corpus(docs)
    return BinaryFeatureSet(docs, tokens, features.class_sizes(docs), features.document_frequency(tokens, stop_words))


def class_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training documents per corpus and class, with the one-percent thresholds."""
    return features.class_sizes(corpus_docs(spark, tables_dir))


CLASS_SIZES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT corpus, n_pos, n_neg, CAST(n_pos // 100 AS BIGINT) AS min_pos, CAST(n_neg // 100 AS BIGINT) AS min_neg
FROM sizes
"""


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative training documents containing each word, stop words removed."""
    return binary_feature_set(spark, tables_dir).doc_freq


DOCUMENT_FREQUENCY_SQL = f"WITH {_FEATURES_CTE} SELECT corpus, word, df_pos, df_neg FROM dfw"


def min_support_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in at least one percent (truncated) of either class's training documents."""
    fs = binary_feature_set(spark, tables_dir)
    return features.min_support_words(fs.doc_freq, fs.sizes)


MIN_SUPPORT_WORDS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT corpus, word, df_pos, df_neg FROM dfw JOIN sizes USING (corpus)
WHERE df_pos >= n_pos // 100 OR df_neg >= n_neg // 100
"""


def class_ratio_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in both classes and in at least twice as many documents of one class."""
    return features.class_ratio_words(binary_feature_set(spark, tables_dir).doc_freq)


CLASS_RATIO_WORDS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT corpus, word, df_pos, df_neg FROM dfw
WHERE df_pos > 0 AND df_neg > 0 AND (df_pos >= 2 * df_neg OR df_neg >= 2 * df_pos)
"""


def feature_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected feature words of each corpus, indexed in byte order."""
    fs = binary_feature_set(spark, tables_dir)
    features.check_vocabulary(fs.vocab, fs.sizes)
    return fs.vocab


FEATURE_VOCABULARY_SQL = f"WITH {_FEATURES_CTE} SELECT corpus, word, index, df_pos, df_neg FROM vocab"


def binary_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse binary bag of words: one row per document and feature word present."""
    return binary_feature_set(spark, tables_dir).present()


BINARY_FEATURES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT p.doc_id, p.corpus, v.index, v.word FROM pres p JOIN vocab v ON v.corpus = p.corpus AND v.word = p.word
"""


# --- Bernoulli Naive Bayes ------------------------------------------------------------

def bernoulli_nb_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-one smoothed word probabilities per class and the class prior, per corpus."""
    fs = binary_feature_set(spark, tables_dir)
    features.check_vocabulary(fs.vocab, fs.sizes)
    return naive_bayes.bernoulli_model(fs.vocab, fs.sizes)


BERNOULLI_NB_MODEL_SQL = f"WITH {_FEATURES_CTE} SELECT corpus, word, index, theta_pos, theta_neg, prior_pos FROM model"


def _bernoulli_predictions(fs: BinaryFeatureSet) -> DataFrame:
    model = naive_bayes.bernoulli_model(fs.vocab, fs.sizes)
    test = fs.tokens.where(F.col("split") == "test")
    present = features.binary_features(test, fs.vocab)
    return naive_bayes.bernoulli_log_odds(model, test, present)


def bernoulli_nb_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test document labelled pos or neg by its corpus's Bernoulli model."""
    fs = binary_feature_set(spark, tables_dir)
    features.check_vocabulary(fs.vocab, fs.sizes)
    return _bernoulli_predictions(fs).select("doc_id", "corpus", "label", "log_odds", "prediction")


BERNOULLI_NB_PREDICTIONS_SQL = f"WITH {_FEATURES_CTE} SELECT doc_id, corpus, label, log_odds, prediction FROM nb_pred"


def _per_corpus_evaluation(fs: BinaryFeatureSet, predictions: DataFrame) -> DataFrame:
    counts = evaluation.confusion(predictions, ["corpus"])
    return evaluation.with_accuracy(
        fs.sizes.select("corpus").join(counts.drop("accuracy"), "corpus", "left"))


def bernoulli_nb_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the Bernoulli model per corpus."""
    fs = binary_feature_set(spark, tables_dir)
    features.check_vocabulary(fs.vocab, fs.sizes)
    return _per_corpus_evaluation(fs, _bernoulli_predictions(fs))


BERNOULLI_NB_EVALUATION_SQL = f"""
WITH {_FEATURES_CTE},
c AS (SELECT corpus,
             CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
      FROM nb_pred GROUP BY corpus)
SELECT s.corpus, coalesce(tp, 0) AS tp, coalesce(fn, 0) AS fn, coalesce(fp, 0) AS fp, coalesce(tn, 0) AS tn,
       CASE WHEN coalesce(tp + fn + fp + tn, 0) > 0 THEN (tp + tn) / (tp + fn + fp + tn) END AS accuracy
FROM sizes s LEFT JOIN c USING (corpus)
"""


# --- logistic regression on binary vectors ------------------------------------------

def logistic_coefficients(spark: SparkSession, fs: BinaryFeatureSet, c: float = 1.0) -> DataFrame:
    """corpus, word, index, coefficient per feature word, plus the intercept (word null, index -1).

    All corpora are fitted in shared passes over the sparse training vectors; a
    fit that does not converge is logged. The driver holds the vocabulary and
    the weights, which the support rule bounds.
    """
    features.check_vocabulary(fs.vocab, fs.sizes)
    words: dict[str, list[str]] = {r["corpus"]: [] for r in fs.sizes.select("corpus").collect()}
    for r in fs.vocab.orderBy("corpus", "index").select("corpus", "word").collect():
        words[r["corpus"]].append(r["word"])
    train = fs.tokens.where(F.col("split") == "train").withColumn("fold", F.lit(0).cast("long"))
    rows = features.word_numbers(train, fs.vocab.select("corpus", "word", F.col("index").alias("number")), ["fold", "label"]).persist()
    fits = [Fit(corpus, c, np.ones(len(found), bool)) for corpus, found in sorted(words.items())]
    warn_of(fit_together(rows, fits))
    rows.unpersist()
    weights = [(fit.corpus, word, i, float(w)) for fit in fits for i, (word, w) in enumerate(zip(words[fit.corpus], fit.weights))]
    return spark.createDataFrame([*weights, *((fit.corpus, None, -1, float(fit.weights[-1])) for fit in fits)],
                                 "corpus string, word string, index int, coefficient double")


def logistic_regression_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalised-intercept logistic regression coefficients per corpus, C = 1."""
    return logistic_coefficients(spark, binary_feature_set(spark, tables_dir))


def _logistic_predictions(fs: BinaryFeatureSet, coef: DataFrame) -> DataFrame:
    test = fs.tokens.where(F.col("split") == "test")
    present = features.binary_features(test, fs.vocab)
    weights = coef.where(F.col("index") >= 0).select("corpus", "word", "coefficient")
    intercepts = coef.where(F.col("index") < 0).select("corpus", F.col("coefficient").alias("b"))
    sums = (present.join(weights, ["corpus", "word"])
            .groupBy("doc_id").agg(F.sum("coefficient").alias("wx")))
    score = F.col("b") + F.coalesce(F.col("wx"), F.lit(0.0))
    return (test.select("doc_id", "corpus", "label")
            .join(F.broadcast(intercepts), "corpus")
            .join(sums, "doc_id", "left")
            .select("doc_id", "corpus", "label", score.alias("score"))
            .withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("score"))))
            .withColumn("prediction", F.when(F.col("score") > 0, 1).otherwise(0).cast("int")))


def logistic_regression_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test document labelled by its corpus's logistic regression model."""
    fs = binary_feature_set(spark, tables_dir)
    return _logistic_predictions(fs, logistic_coefficients(spark, fs))


def train_evaluate_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select features, fit Bernoulli NB and logistic regression, evaluate on test lines."""
    fs = binary_feature_set(spark, tables_dir)
    features.check_vocabulary(fs.vocab, fs.sizes)
    nb = _per_corpus_evaluation(fs, _bernoulli_predictions(fs)).withColumn("model", F.lit("bernoulli_nb"))
    lr = _per_corpus_evaluation(fs, _logistic_predictions(fs, logistic_coefficients(spark, fs))) \
        .withColumn("model", F.lit("logistic_regression"))
    cols = ["corpus", "model", "tp", "fn", "fp", "tn", "accuracy"]
    return nb.select(cols).unionByName(lr.select(cols))


# --- scoring posts with a corpus model ---------------------------------------------------

def status_classification(spark: SparkSession, tables_dir: str, corpus: str = "short_posts") -> DataFrame:
    """English posts labelled pos or neg by the Bernoulli model of one corpus.

    Post texts are tokenised like corpus lines (null text as empty).
    """
    fs = binary_feature_set(spark, tables_dir, corpus)
    vocab, sizes = fs.vocab, fs.sizes
    if not sizes.take(1):
        raise ValueError(f"corpus {corpus!r} has no training documents to fit a model on")
    features.check_vocabulary(vocab, sizes)
    model = naive_bayes.bernoulli_model(vocab, sizes)
    posts = (T.statuses(spark, tables_dir).where(F.col("lang") == "en")
             .select("status_id", "created_at", "text"))
    docs = posts.select(F.col("status_id").alias("doc_id"), F.lit(corpus).alias("corpus"), "created_at",
                        corpus_tokens("text").alias("tokens"))
    # Copies of a post are identical rows: collapse the narrow present-word and
    # (post, time) rows rather than shuffling the texts.
    present = features.binary_features(docs, vocab).dropDuplicates(["doc_id", "word"])
    once = docs.select("doc_id", "created_at").dropDuplicates(["doc_id"])
    scored = naive_bayes.bernoulli_log_odds_one_model(model, once, present, keep=["created_at"])
    return scored.select(F.col("doc_id").alias("status_id"), "created_at", "log_odds", "prediction")


STATUS_CLASSIFICATION_SQL = f"""
WITH {_FEATURES_CTE},
st AS (SELECT status_id, any_value(created_at) AS created_at, any_value(text) AS text
       FROM statuses WHERE lang = 'en' GROUP BY status_id),
stok AS (SELECT status_id, created_at,
                [t FOR t IN regexp_split_to_array(translate(coalesce(text, ''), '{UPPER_ASCII}', '{LOWER_ASCII}'),
                                                  '[\\t\\n\\x0B\\f\\r ]+') IF strlen(t) >= 3] AS tokens
         FROM st),
spres AS (SELECT DISTINCT status_id, w AS word FROM (SELECT status_id, unnest(tokens) AS w FROM stok)),
sm AS (SELECT * FROM model WHERE corpus = 'short_posts'),
sb AS (SELECT base FROM nb_base WHERE corpus = 'short_posts'),
sd AS (SELECT p.status_id, sum(ln(theta_pos / theta_neg) - ln((1 - theta_pos) / (1 - theta_neg))) AS d
       FROM spres p JOIN sm ON sm.word = p.word GROUP BY p.status_id)
SELECT status_id, created_at, (SELECT base FROM sb) + coalesce(d, 0) AS log_odds,
       CAST(CASE WHEN (SELECT base FROM sb) + coalesce(d, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM stok LEFT JOIN sd USING (status_id)
"""


def corpus_lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the sign of a document's lexicon score agrees with its label, per corpus and split."""
    from valence.operators.scoring import label_agreement
    from valence.sources.lexicon import load_lexicon
    return label_agreement(corpus_docs(spark, tables_dir), load_lexicon(T.lexicon_entries(spark, tables_dir)))


CORPUS_LEXICON_AGREEMENT_SQL = f"""
WITH {_DOCS_CTE},
lex AS (SELECT DISTINCT polarity, word FROM lexicon_entries
        WHERE word <> '' AND NOT starts_with(word, ';') AND polarity IN ('positive', 'negative')),
dt AS (SELECT doc_id, corpus, split, label,
              list_distinct(string_split(lower(regexp_replace(coalesce(text, ''), '[^\\x00-\\x7F]', '', 'g')), ' '))
                AS tokens
       FROM docs),
hits AS (SELECT x.doc_id, l.polarity FROM (SELECT doc_id, unnest(tokens) AS w FROM dt) x JOIN lex l ON l.word = x.w),
sc AS (SELECT dt.corpus, dt.split, dt.label,
              count(hits.polarity) FILTER (WHERE hits.polarity = 'positive')
              - count(hits.polarity) FILTER (WHERE hits.polarity = 'negative') AS score
       FROM dt LEFT JOIN hits ON hits.doc_id = dt.doc_id GROUP BY dt.doc_id, dt.corpus, dt.split, dt.label),
agg AS (SELECT corpus, split, count(*) AS documents, count(*) FILTER (WHERE score <> 0) AS scored,
               count(*) FILTER (WHERE (score > 0 AND label = 1) OR (score < 0 AND label = 0)) AS agree
        FROM sc GROUP BY corpus, split)
SELECT corpus, split, CAST(documents AS BIGINT) AS documents, CAST(scored AS BIGINT) AS scored,
       CAST(agree AS BIGINT) AS agree, CASE WHEN scored > 0 THEN agree / scored END AS agreement
FROM agg
"""
