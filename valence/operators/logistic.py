"""L2-regularised logistic regression with a penalised intercept.

The objective is

    0.5 * (|w|^2 + b^2) + C * sum_i ln(1 + exp(-y_i (w . x_i + b)))

with unscaled features: the intercept is penalised like any weight. Spark ML's
estimator leaves its own intercept unpenalised, and gives a constant feature
weight 0, so the intercept is fitted as an extra feature: each vector gets a
trailing 1, and about half of the rows (chosen by a hash of the row key) have
both the vector and the label negated. That leaves every loss term unchanged
(ln(1 + exp(-y m)) is symmetric under y -> -y, m -> -m) while the extra column
is no longer constant. The fit itself is Spark's distributed L-BFGS with
``regParam = 1 / (C * n)``, which matches the scale of the objective above.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FLIP_SEEDS = (17, 29, 43, 61, 83)
ROWS_PER_PARTITION = 100_000


def _flip(key_col: str, seed: int):
    return (F.pmod(F.xxhash64(F.lit(seed), F.col(key_col)), F.lit(2)) == 1)


def fit_penalised_logistic(train: DataFrame, features_col: str, label_col: str, key_col: str,
                           dim: int, c: float = 1.0, max_iter: int = 1000,
                           tol: float = 1e-12) -> tuple[np.ndarray, float]:
    """Fit on ``train`` (label 1 = positive) and return (weights, intercept).

    ``dim`` is the length of the feature vectors; ``key_col`` is a unique row
    key that decides which rows are mirrored.
    """
    base = train.select(key_col, features_col, F.col(label_col).cast("double").alias("_y"))
    stats = base.agg(F.count(F.lit(1)).alias("n"),
                     *[F.count_if(_flip(key_col, s)).alias(f"f{s}") for s in _FLIP_SEEDS]).first()
    n = stats["n"]
    if n == 0:
        raise ValueError("logistic regression needs at least one training row")
    seed = next((s for s in _FLIP_SEEDS if 0 < stats[f"f{s}"] < n), _FLIP_SEEDS[0])
    flip = _flip(key_col, seed)

    with_one = VectorAssembler(inputCols=[features_col, "_one"], outputCol="_z", handleInvalid="error") \
        .transform(base.withColumn("_one", F.lit(1.0)))
    mirrored = ElementwiseProduct(scalingVec=Vectors.dense([-1.0] * (dim + 1)), inputCol="_z",
                                  outputCol="_zneg").transform(with_one)
    data = mirrored.select(F.when(flip, F.col("_zneg")).otherwise(F.col("_z")).alias("features"),
                           F.when(flip, 1.0 - F.col("_y")).otherwise(F.col("_y")).alias("label"))
    # Every L-BFGS iteration is one distributed pass; size the partitions to the
    # rows so a small fit does not pay for many near-empty tasks per pass.
    wanted = max(1, -(-n // ROWS_PER_PARTITION))
    if wanted < data.rdd.getNumPartitions():
        data = data.coalesce(wanted)

    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial",
                            fitIntercept=False, standardization=False, elasticNetParam=0.0,
                            regParam=1.0 / (float(c) * n), maxIter=max_iter, tol=tol)
    model = lr.fit(data)
    coef = model.coefficients.toArray()
    return coef[:dim], float(coef[dim])
