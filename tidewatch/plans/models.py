"""Jobs over the saved-model tables: save and load, merge client updates, register versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import weights as wt
from tidewatch.sources.models import read_tables, save_tables
from tidewatch.sources.tables import read_table
from tidewatch.workspace import new_work_dir

ROUND_MODEL = "flows-tiny-round1"
FLOW_MODEL = "flows-tiny-v1"


def _specs(spark, data_dir):
    return read_table(spark, data_dir, "model_specs")


def _tensors(spark, data_dir):
    return read_table(spark, data_dir, "model_tensors")


def save_model_tables(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the flow model twice to one folder and read it back: readers see only the newest save."""
    path = path or new_work_dir(spark, "saved_model")
    spec = _specs(spark, data_dir).filter(F.col("model_id") == FLOW_MODEL)
    tensors = _tensors(spark, data_dir).filter((F.col("model_id") == FLOW_MODEL) & F.col("client_id").isNull())
    save_tables(spec, tensors, path)
    save_tables(spec, tensors, path)
    _, back = read_tables(spark, path)
    return back.select("model_id", "tensor", "shape", "values")


def load_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model and client update: tensor and parameter counts, and whether they fit the spec."""
    return wt.tensor_validity(_tensors(spark, data_dir), _specs(spark, data_dir))


def _round_updates(spark, data_dir) -> DataFrame:
    return _tensors(spark, data_dir).filter((F.col("model_id") == ROUND_MODEL) & F.col("client_id").isNotNull())


def average_client_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain element-wise mean of the round's client updates, per tensor."""
    return wt.average_weights(_round_updates(spark, data_dir)).select("tensor", "shape", "n_clients", "values")


def weighted_average_client_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted element-wise mean of the round's client updates, per tensor."""
    return wt.average_weights(_round_updates(spark, data_dir), weighted=True).select("tensor", "shape", "n_rows",
                                                                                     "values")


def client_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: rows, loss, parameter count and distance from the merged mean."""
    upd = _round_updates(spark, data_dir)
    meta = upd.groupBy("client_id").agg(F.max("n_rows").alias("n_rows"), F.max("loss").alias("loss"))
    dist = wt.distance_to_mean(upd)
    return meta.join(dist, "client_id").select("client_id", "n_rows", "loss", "n_parameters", "distance")


def register_model_version(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the averaged round into the registry as the new flow model, written as a new registry folder."""
    specs, tensors = _specs(spark, data_dir), _tensors(spark, data_dir)
    merged = wt.average_weights(_round_updates(spark, data_dir))
    new_tensors = merged.select(
        F.lit(FLOW_MODEL).alias("model_id"), F.lit(None).cast("long").alias("client_id"), "tensor", "shape", "values",
        F.lit(None).cast("long").alias("n_rows"), F.lit(None).cast("double").alias("loss"))
    # Numbered after the rows that stay, so merging the same version again changes nothing.
    max_id = tensors.filter(F.col("model_id") != FLOW_MODEL).agg(F.max("tensor_row_id")).first()[0] or 0
    new_tensors = new_tensors.withColumn("tensor_row_id", F.lit(max_id + 1) + F.col("tensor").cast("long"))
    new_spec = specs.filter(F.col("model_id") == ROUND_MODEL).withColumn("model_id", F.lit(FLOW_MODEL))
    out_specs, out_tensors = wt.merge_model_version(specs, tensors, new_spec, new_tensors)
    path = path or new_work_dir(spark, "registry")
    out_specs.write.parquet(f"{path}/model_specs.parquet")
    out_tensors.write.parquet(f"{path}/model_tensors.parquet")
    reg = spark.read.parquet(f"{path}/model_tensors.parquet")
    return reg.groupBy("model_id", "client_id").agg(F.count(F.lit(1)).cast("int").alias("n_tensors"),
                                                    F.sum(F.size("values")).cast("long").alias("n_parameters"))


# --- the same results stated as DuckDB SQL, checked against the jobs by the tests ---

AVERAGE_CLIENT_WEIGHTS_SQL = """
WITH t AS (
  SELECT tensor, shape, client_id, values FROM model_tensors
  WHERE model_id = 'flows-tiny-round1' AND client_id IS NOT NULL
), meta AS (
  SELECT tensor, any_value(shape) AS shape, count(DISTINCT client_id) AS n_clients FROM t GROUP BY tensor
), e AS (
  SELECT tensor, unnest(values) AS v, generate_subscripts(values, 1) AS p FROM t
), m AS (
  SELECT tensor, list(mean_v ORDER BY p) AS values
  FROM (SELECT tensor, p, avg(v) AS mean_v FROM e GROUP BY tensor, p) GROUP BY tensor
)
SELECT meta.tensor, meta.shape, meta.n_clients, m.values FROM meta JOIN m USING (tensor)
"""

WEIGHTED_AVERAGE_CLIENT_WEIGHTS_SQL = """
WITH t AS (
  SELECT tensor, shape, client_id, n_rows, values FROM model_tensors
  WHERE model_id = 'flows-tiny-round1' AND client_id IS NOT NULL
), meta AS (
  SELECT tensor, any_value(shape) AS shape, sum(n_rows) AS n_rows FROM t GROUP BY tensor
), e AS (
  SELECT tensor, n_rows, unnest(values) AS v, generate_subscripts(values, 1) AS p FROM t
), m AS (
  SELECT tensor, list(mean_v ORDER BY p) AS values
  FROM (SELECT tensor, p, sum(n_rows * v) / sum(n_rows) AS mean_v FROM e GROUP BY tensor, p) GROUP BY tensor
)
SELECT meta.tensor, meta.shape, meta.n_rows, m.values FROM meta JOIN m USING (tensor)
"""

LOAD_SAVED_MODEL_SQL = """
SELECT t.model_id, t.client_id, CAST(count(*) AS INTEGER) AS n_tensors, sum(len(t.values)) AS n_parameters,
       coalesce(
         any_value(s.widths) IS NOT NULL
         AND count(*) = 2 * (len(any_value(s.widths)) - 1)
         AND list_sort(list(t.tensor)) = range(0, 2 * (len(any_value(s.widths)) - 1))
         AND bool_and(
               t.shape = CASE WHEN t.tensor % 2 = 0
                              THEN [s.widths[t.tensor // 2 + 1], s.widths[t.tensor // 2 + 2]]
                              ELSE [s.widths[t.tensor // 2 + 2]] END
               AND len(t.values) = list_product(t.shape)
               AND NOT list_contains(list_transform(t.values, lambda x: x IS NULL), true)),
         false) AS valid
FROM model_tensors t LEFT JOIN model_specs s USING (model_id)
GROUP BY t.model_id, t.client_id
"""

SAVE_MODEL_TABLES_SQL = """
SELECT model_id, tensor, shape, values FROM model_tensors WHERE model_id = 'flows-tiny-v1' AND client_id IS NULL
"""

CLIENT_UPDATE_SUMMARY_SQL = """
WITH t AS (
  SELECT client_id, tensor, n_rows, loss, values FROM model_tensors
  WHERE model_id = 'flows-tiny-round1' AND client_id IS NOT NULL
), e AS (
  SELECT client_id, tensor, unnest(values) AS v, generate_subscripts(values, 1) AS p FROM t
), m AS (SELECT tensor, p, avg(v) AS mean_v FROM e GROUP BY tensor, p)
SELECT t2.client_id, t2.n_rows, t2.loss, t2.n_parameters, d.distance
FROM (SELECT client_id, max(n_rows) AS n_rows, max(loss) AS loss, sum(len(values)) AS n_parameters
      FROM t GROUP BY client_id) t2
JOIN (SELECT e.client_id, sqrt(sum((e.v - m.mean_v) ** 2)) AS distance
      FROM e JOIN m USING (tensor, p) GROUP BY e.client_id) d USING (client_id)
"""

REGISTER_MODEL_VERSION_SQL = """
SELECT model_id, client_id, CAST(count(*) AS INTEGER) AS n_tensors, sum(len(values)) AS n_parameters
FROM model_tensors WHERE model_id <> 'flows-tiny-v1' GROUP BY model_id, client_id
UNION ALL
SELECT 'flows-tiny-v1', NULL, CAST(count(*) AS INTEGER), sum(len(values))
FROM (SELECT tensor, any_value(values) AS values FROM model_tensors
      WHERE model_id = 'flows-tiny-round1' AND client_id IS NOT NULL GROUP BY tensor)
"""
