"""Jobs over document vectors: Gaussian Naive Bayes and logistic regression on
the ``embeddings`` table, and the embedding method on the labelled corpora
(vocabulary, subsampling, word vectors, document embeddings, evaluation).

Vector view of ``embeddings``: rows with a null label or vector, or a null or
non-finite element, are ignored; class 1 (pos) is label < 5; test rows have
vec_id % 5 = 0 and the rest are training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valence.operators import embedding, evaluation, naive_bayes
from valence.operators.logistic import fit_penalised_logistic
from valence.operators.paragraph_vectors import fit_paragraph_vectors
from valence.operators.skip_gram import fit_skip_gram
from valence.plans import corpus_jobs
from valence.session import cut_lineage, map_concurrently
from valence.sources import tables as T


def vector_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vec_id, label (class), split, x (array<double>) from the embeddings table."""
    rows = naive_bayes.finite_vectors(T.embeddings(spark, tables_dir).where(F.col("label").isNotNull()))
    return rows.select(
        "vec_id",
        F.when(F.col("label") < 5, 1).otherwise(0).cast("int").alias("label"),
        F.when(F.pmod(F.col("vec_id"), F.lit(5)) == 0, "test").otherwise("train").alias("split"),
        F.col("embedding").cast("array<double>").alias("x"))


# --- Gaussian Naive Bayes ---------------------------------------------------------------

def gaussian_nb_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class mean and variance of each dimension over training vectors, and class priors."""
    train = vector_view(spark, tables_dir).where(F.col("split") == "train")
    return naive_bayes.gaussian_model_rows_frame(naive_bayes.gaussian_model(train))


def _vector_sql_cte() -> str:
    return """
v AS (SELECT vec_id, CAST(CASE WHEN label < 5 THEN 1 ELSE 0 END AS INTEGER) AS cls,
             CASE WHEN vec_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
             CAST(embedding AS DOUBLE[]) AS x
      FROM embeddings
      WHERE label IS NOT NULL AND embedding IS NOT NULL
        AND len(list_filter(embedding, lambda e: e IS NULL OR isnan(e) OR isinf(e))) = 0),
el AS (SELECT vec_id, cls, split, generate_subscripts(x, 1) - 1 AS dim, unnest(x) AS val FROM v),
eps AS (SELECT 1e-9 * max(vp) AS eps FROM (SELECT dim, var_pop(val) AS vp FROM el WHERE split = 'train' GROUP BY dim)),
n AS (SELECT count(*) AS n FROM v WHERE split = 'train'),
gm AS (SELECT cls AS class, dim, avg(val) AS mean, var_pop(val) + (SELECT eps FROM eps) AS variance,
              count(*) / (SELECT n FROM n) AS prior
       FROM el WHERE split = 'train' GROUP BY cls, dim),
ll AS (SELECT e.vec_id, e.cls,
              sum(CASE WHEN g.class = 1 THEN 1 ELSE -1 END *
                  (-0.5 * ln(2 * pi() * g.variance) - (e.val - g.mean) * (e.val - g.mean) / (2 * g.variance))) AS s
       FROM el e JOIN gm g ON g.dim = e.dim WHERE e.split = 'test' GROUP BY e.vec_id, e.cls),
pri AS (SELECT ln(max(prior) FILTER (WHERE class = 1)) - ln(max(prior) FILTER (WHERE class = 0)) AS lp FROM gm),
gp AS (SELECT vec_id, cls AS label, (SELECT lp FROM pri) + s AS log_odds,
              CAST(CASE WHEN (SELECT lp FROM pri) + s > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM ll)
"""


GAUSSIAN_NB_MODEL_SQL = f"WITH {_vector_sql_cte()} SELECT class, dim, mean, variance, prior FROM gm"


def gaussian_nb_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test vector labelled by the Gaussian Naive Bayes model."""
    view = vector_view(spark, tables_dir)
    model = naive_bayes.gaussian_model(view.where(F.col("split") == "train"))
    test = view.where(F.col("split") == "test")
    return naive_bayes.gaussian_log_odds(model, test).select("vec_id", "label", "log_odds", "prediction")


GAUSSIAN_NB_PREDICTIONS_SQL = f"WITH {_vector_sql_cte()} SELECT vec_id, label, log_odds, prediction FROM gp"


def gaussian_nb_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the Gaussian model on the test vectors (one row)."""
    preds = gaussian_nb_predictions(spark, tables_dir).withColumn("_all", F.lit(1))
    one = spark.range(1).select(F.lit(1).alias("_all"))
    counts = evaluation.confusion(preds, ["_all"]).drop("accuracy")
    return evaluation.with_accuracy(one.join(counts, "_all", "left")).drop("_all")


GAUSSIAN_NB_EVALUATION_SQL = f"""
WITH {_vector_sql_cte()}
SELECT CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM gp
"""


# --- logistic regression on vectors -----------------------------------------------------

def _fit_vectors(train: DataFrame, key: str, dim: int, c: float = 1.0):
    from pyspark.ml.functions import array_to_vector
    data = train.select(key, array_to_vector("x").alias("v"), "label")
    return fit_penalised_logistic(data, "v", "label", key, dim, c=c)


def _dimension(view: DataFrame) -> int:
    row = view.agg(F.min(F.size("x")).alias("lo"), F.max(F.size("x")).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("no usable vectors")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors differ in length: {row['lo']} to {row['hi']}")
    return int(row["hi"])


def _scores(test: DataFrame, weights, intercept: float) -> DataFrame:
    w = F.array(*[F.lit(float(x)) for x in weights])
    dot = F.aggregate(F.zip_with("x", w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return test.withColumn("score", dot + F.lit(float(intercept)))


def logistic_regression_embedding(spark: SparkSession, tables_dir: str, c: float = 1.0) -> DataFrame:
    """Penalised-intercept logistic regression on the vectors: coefficients and test accuracy."""
    view = vector_view(spark, tables_dir)
    dim = _dimension(view)
    weights, intercept = _fit_vectors(view.where(F.col("split") == "train"), "vec_id", dim, c)
    scored = _scores(view.where(F.col("split") == "test"), weights, intercept)
    acc = scored.agg(F.avg(((F.col("score") > 0).cast("int") == F.col("label")).cast("double"))
                     .alias("a")).first()["a"]
    rows = [(j, float(weights[j]), acc) for j in range(dim)] + [(-1, float(intercept), acc)]
    return spark.createDataFrame(rows, "dim int, coefficient double, accuracy double")


# --- the embedding method on the labelled corpora ------------------------------------------

def embedding_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 1) -> DataFrame:
    """Every token of each corpus's train and test lines, with its count and share."""
    return embedding.embedding_vocabulary(corpus_jobs.corpus_tokens_frame(spark, tables_dir), min_count)


EMBEDDING_VOCABULARY_SQL = f"""
WITH {corpus_jobs._DOCS_CTE},
c AS (SELECT corpus, w AS word, count(*) AS cnt FROM (SELECT corpus, unnest(tokens) AS w FROM tok) GROUP BY corpus, w)
SELECT corpus, word, CAST(cnt AS BIGINT) AS count, cnt / sum(cnt) OVER (PARTITION BY corpus) AS share FROM c
"""


def token_subsample(spark: SparkSession, tables_dir: str, seed: int = 0, t: float = embedding.SUBSAMPLE_T,
                    train_only: bool = False) -> DataFrame:
    """Each document's tokens after the seeded thinning of very frequent words."""
    tokens = corpus_jobs.corpus_tokens_frame(spark, tables_dir)
    if train_only:
        tokens = tokens.where(F.col("split") == "train")
    vocab = embedding.embedding_vocabulary(tokens)
    return embedding.subsample_tokens(tokens, vocab, seed, t).select("doc_id", "tokens")


def _corpora(tokens: DataFrame) -> list[str]:
    return sorted(r["corpus"] for r in tokens.select("corpus").distinct().collect())


def word_vectors(spark: SparkSession, tables_dir: str, seed: int = 0, min_count: int = 1) -> DataFrame:
    """100-dimensional skip-gram word vectors per corpus."""
    tokens = corpus_jobs.corpus_tokens_frame(spark, tables_dir)
    vocabulary = cut_lineage(embedding.embedding_vocabulary(tokens))
    sequences = embedding.subsample_tokens(tokens, vocabulary, seed)
    return fit_skip_gram(sequences, seed=seed, size=embedding.VECTOR_SIZE, min_count=min_count).words(vocabulary)


def document_embeddings(spark: SparkSession, tables_dir: str, seed: int = 0,
                        train_only: bool = False, min_count: int = 1) -> DataFrame:
    """The mean word vector of every labelled document, learned without labels.

    Documents without known words have a vector of zeros.
    """
    tokens = corpus_jobs.corpus_tokens_frame(spark, tables_dir)
    learned = tokens.where(F.col("split") == "train") if train_only else tokens
    sequences = embedding.subsample_tokens(learned, embedding.embedding_vocabulary(learned), seed)
    vectors = fit_skip_gram(sequences, tokens, seed=seed, size=embedding.VECTOR_SIZE, min_count=min_count)
    return vectors.means(tokens.select("doc_id", "corpus", "split", "label", "tokens"))


def train_evaluate_embedding(spark: SparkSession, tables_dir: str, seed: int = 0, min_count: int = 1) -> DataFrame:
    """Per corpus: Gaussian NB and logistic regression on document embeddings, evaluated on test lines.

    Gaussian NB for all corpora is one grouped aggregate and one scoring pass;
    logistic regression is one distributed fit per corpus, the corpora fitted
    side by side. A corpus without training or without test lines is left out.
    """
    docs = document_embeddings(spark, tables_dir, seed, min_count=min_count)
    # Several fits and scoring passes read the embeddings: materialise them once
    # in the shared checkpoint folder.
    return evaluate_vectors(cut_lineage(docs.select("doc_id", "corpus", "split", "label", F.col("embedding").alias("x"))))


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for frame in frames:
        out = out.unionByName(frame)
    return out


def evaluate_vectors(docs: DataFrame) -> DataFrame:
    """corpus, model, tp, fn, fp, tn, accuracy of both classifiers, trained and tested on the vectors ``x`` of ``docs``."""
    spark = docs.sparkSession
    complete = docs.groupBy("corpus").agg(F.count_distinct("split").alias("splits")).where("splits = 2").select("corpus")
    docs = docs.where(F.col("corpus").isin(*_corpora(complete)))
    train, test = docs.where(F.col("split") == "train"), docs.where(F.col("split") == "test")
    nb_pred = (naive_bayes.gaussian_log_odds(naive_bayes.gaussian_model(train, ["corpus"]), test, ["corpus"])
               .select("corpus", "label", "prediction"))
    def fit(corpus):
        view = docs.where(F.col("corpus") == corpus)
        weights, intercept = _fit_vectors(view.where(F.col("split") == "train"), "doc_id", _dimension(view))
        return (_scores(view.where(F.col("split") == "test"), weights, intercept)
                .select("corpus", "label", (F.col("score") > 0).cast("int").alias("prediction")))

    lr_pred = _union(map_concurrently(fit, _corpora(docs)), spark.createDataFrame([], "corpus string, label int, prediction int"))
    corpora = docs.select("corpus").distinct()
    cols = ["corpus", "model", "tp", "fn", "fp", "tn", "accuracy"]
    frames = []
    for name, pred in (("gaussian_nb", nb_pred), ("logistic_regression", lr_pred)):
        counts = evaluation.confusion(pred, ["corpus"]).drop("accuracy")
        frames.append(evaluation.with_accuracy(corpora.join(counts, "corpus", "left"))
                      .withColumn("model", F.lit(name)).select(cols))
    return frames[0].unionByName(frames[1])


def paragraph_vectors(spark: SparkSession, tables_dir: str, seed: int = 0, evaluate: bool = True) -> DataFrame:
    """A learned vector of its own for every labelled document; prints how well both classifiers do on them.

    Documents without words have a vector of zeros.
    """
    tokens = corpus_jobs.corpus_tokens_frame(spark, tables_dir)
    learned = fit_paragraph_vectors(tokens.where(F.size("tokens") > 0).select("doc_id", "corpus", "tokens"), seed)
    zeros = F.array_repeat(F.lit(0.0), embedding.VECTOR_SIZE)
    docs = cut_lineage(tokens.select("doc_id", "corpus", "split", "label").join(learned.drop("corpus"), "doc_id", "left")
                       .withColumn("vector", F.coalesce("vector", zeros)))
    if evaluate:
        for r in evaluate_vectors(docs.withColumnRenamed("vector", "x")).orderBy("corpus", "model").collect():
            print(f"{r['corpus']} {r['model']}: tp={r['tp']} fn={r['fn']} fp={r['fp']} tn={r['tn']} accuracy={r['accuracy']}", flush=True)
    return docs


def compare_models(spark: SparkSession, tables_dir: str, method: int | str | None = None) -> DataFrame:
    """Evaluations of method 0 (binary words), method 1 (embeddings), or both side by side."""
    if method in (None, "both"):
        methods = [0, 1]
    elif method in (0, 1):
        methods = [int(method)]
    else:
        raise ValueError(f"method must be 0, 1 or both, not {method!r}")
    cols = ["corpus", "method", "model", "tp", "fn", "fp", "tn", "accuracy"]
    frames = []
    if 0 in methods:
        frames.append(corpus_jobs.train_evaluate_binary(spark, tables_dir).withColumn("method", F.lit(0)))
    if 1 in methods:
        frames.append(train_evaluate_embedding(spark, tables_dir).withColumn("method", F.lit(1)))
    out = frames[0].select(cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(cols))
    return out

