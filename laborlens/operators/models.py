"""Repeatable train/test split and the L1-penalized language model.

The split hashes the row key with a seed (``xxhash64`` is the same on every
cluster and partitioning), so equal keys always land on the same side.

The model is Spark ML's ``LinearRegression`` with ``elasticNetParam=1``
(lasso) and standardization.  The objective minimized is, in original units,

    (1 / 2n) Σ (y - b - w·x)²  +  λ · s_y · Σ_j s_j |w_j|,

with s_y and s_j the sample standard deviations of the label and of each
feature, the intercept unpenalized and a constant feature given weight 0.
With standardization Spark's penalty in original units is
``regParam · Σ_j s_j |w_j|``, so ``regParam`` is set to ``λ · s_y``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.functions.tags import LANGUAGES, feature_labels

SPLIT_BUCKETS = 10_000


def train_test_split(
    df: DataFrame, key: Sequence[str], test_share: float = 0.2, seed: int = 11
) -> DataFrame:
    """Add ``side`` = train or test from a seeded hash of ``key``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(SPLIT_BUCKETS))
    side = F.when(bucket < F.lit(int(round(test_share * SPLIT_BUCKETS))), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("side", side)


def fit_lasso(
    train: DataFrame, features: str = "features", label: str = "salary", reg: float = 0.1,
    max_iter: int = 1000, tol: float = 1e-10, weight: str | None = None,
) -> LinearRegressionModel:
    """Fit the lasso on an ``ARRAY<DOUBLE>`` feature column (one pass for
    the label's standard deviation, then Spark ML's OWL-QN solver).

    With ``weight``, a row stands for that many equal rows.  Spark divides the
    squares of weighted rows by W - (sum of squared weights) / W instead of
    W - 1 for its deviations; the penalty is scaled back accordingly.
    """
    n = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    data = train.select(
        array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"), n.alias("weight")
    )
    y, w = F.col("label"), F.col("weight")
    mean = F.sum(y * w) / F.sum(w)
    total, squares, center = data.agg(F.sum("weight"), F.sum(w * w), mean).first()
    spread = data.agg(F.sum(w * (y - F.lit(center)) * (y - F.lit(center)))).first()[0] or 0.0
    total = total or 0.0
    label_std = (spread / (total - 1)) ** 0.5 if total > 1 else 0.0
    scale = ((total - squares / total) / (total - 1)) ** 0.5 if total > 1 else 1.0
    lr = LinearRegression(
        featuresCol="features", labelCol="label", weightCol="weight", elasticNetParam=1.0, regParam=reg * label_std * scale,
        maxIter=max_iter, tol=tol, standardization=True, fitIntercept=True,
        # The iterative solver over the distributed rows reaches the lasso
        # minimum; the normal-equation path stops measurably short of it.
        solver="l-bfgs",
    )
    return lr.fit(data)


def salary_counts(split: DataFrame) -> DataFrame:
    """Rows per side, features and salary: all that the model and its scores depend on."""
    return split.groupBy("side", "features", "salary").agg(F.count(F.lit(1)).alias("n"))


def model_terms(spark: SparkSession, model: LinearRegressionModel, labels: Sequence[str] | None = None) -> DataFrame:
    """One (term, weight) row per feature plus the intercept."""
    labels = list(labels or feature_labels(LANGUAGES))
    rows = [(lab, float(w)) for lab, w in zip(labels, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term STRING, weight DOUBLE")


def model_weights(model: LinearRegressionModel) -> tuple[list[float], float]:
    return [float(w) for w in model.coefficients.toArray()], float(model.intercept)


def holdout_metrics(counts: DataFrame, weights: Sequence[float], intercept: float) -> DataFrame:
    """Train and test sizes, test MSE and exact-match accuracy of a linear
    model on the test side, in one aggregation over ``salary_counts``.

    The model is a handful of numbers, so scoring is a dot product of
    literal weights with the feature array, kept inside whole-stage codegen.
    """
    pred = F.lit(float(intercept))
    for i, w in enumerate(weights):
        pred = pred + F.lit(float(w)) * F.get(F.col("features"), i)
    n, is_test = F.col("n"), F.col("side") == "test"
    err = F.col("salary").cast("double") - pred
    tested = F.sum(F.when(is_test, n))
    return counts.agg(
        F.coalesce(F.sum(F.when(~is_test, n)), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(tested, F.lit(0)).cast("bigint").alias("test_rows"),
        (F.sum(F.when(is_test, err * err * n)) / tested).alias("test_mse"),
        (F.sum(F.when(is_test, F.when(err == 0, n).otherwise(0))) / tested).alias("accuracy"),
    )
