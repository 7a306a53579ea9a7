"""Logistic classification with MLlib: fit, predict, coefficients and accuracy.

MLlib fits with L-BFGS on a tree aggregate of per-partition gradients, so the
rows never leave the executors; only coefficients come back to the driver.
Settings not given are MLlib defaults: no regularisation, an
intercept, standardisation and tolerance 1e-6.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VEC = "_tw_features"


def _with_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(_VEC, array_to_vector(F.array(*[F.col(f"`{c}`").cast("double") for c in features])))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 100,
                 tol: float = 1e-6, strength: float = 0.0) -> LogisticRegressionModel:
    """Fit a binomial logistic regression of ``label`` on ``features``.

    ``strength`` weighs half the sum of squared coefficients of the standardised features.
    """
    lr = LogisticRegression(maxIter=max_iter, regParam=strength, elasticNetParam=0.0, fitIntercept=True,
                            standardization=True, tol=tol, family="binomial",
                            featuresCol=_VEC, labelCol=label)
    data = _with_vector(df, features).withColumn(label, F.col(label).cast("double"))
    return lr.fit(data)


def predict_logistic(df: DataFrame, model: LogisticRegressionModel, features: Sequence[str],
                     probability: str = "probability", prediction: str = "prediction") -> DataFrame:
    """Append the probability of class 1 and the predicted class (1 above 0.5)."""
    scored = model.setPredictionCol("_tw_pred").setProbabilityCol("_tw_prob").setRawPredictionCol("_tw_raw") \
        .transform(_with_vector(df, features))
    p1 = vector_to_array(F.col("_tw_prob")).getItem(1)
    return (scored.withColumn(probability, p1)
            .withColumn(prediction, F.col("_tw_pred"))
            .drop(_VEC, "_tw_pred", "_tw_prob", "_tw_raw"))


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel, features: Sequence[str]) -> DataFrame:
    """One row per term: intercept first, then each feature in order."""
    rows = [("intercept", 0, float(model.intercept))]
    rows += [(f, i + 1, float(c)) for i, (f, c) in enumerate(zip(features, model.coefficients.toArray()))]
    schema = T.StructType([T.StructField("term", T.StringType(), False),
                           T.StructField("position", T.IntegerType(), False),
                           T.StructField("coefficient", T.DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One pass: n_rows, n_correct and accuracy (null for an empty table)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label).cast("double") == F.col(prediction).cast("double")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows").cast("double")))


def filter_correct(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows whose prediction equals their label."""
    return df.filter(F.col(label).cast("double") == F.col(prediction).cast("double"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: n_rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
