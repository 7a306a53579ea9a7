"""Weight tables as data: averaging client updates, distances, validation, registry merges.

A weights table has one row per (model, client, tensor) with the tensor's
values as a row-major ``array<double>``.  Merging client updates is an
element-wise mean per tensor, computed by a Spark aggregate (``Summarizer``
keeps a running mean vector per group and merges partial results), so client
updates are never gathered in one place.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.tables import broadcast_if_small


def average_weights(updates: DataFrame, weighted: bool = False, keys: tuple[str, ...] = ("tensor",)) -> DataFrame:
    """Element-wise mean of each tensor over client updates.

    ``weighted=False`` gives every client the same weight (plain federated
    averaging); ``weighted=True`` weights each client by its ``n_rows``
    (McMahan et al., 2017).  Returns ``keys``, shape, n_clients, n_rows and values.
    """
    w = F.col("n_rows").cast("double") if weighted else F.lit(1.0)
    agg = updates.groupBy(*keys).agg(
        Summarizer.mean(array_to_vector(F.col("values")), w).alias("_mean"),
        F.min("shape").alias("shape"),
        F.max("shape").alias("_shape_hi"),
        F.count(F.lit(1)).alias("n_clients"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )
    return agg.select(*keys, F.when(F.col("shape") == F.col("_shape_hi"), F.col("shape"))
                      .otherwise(F.raise_error(F.lit("clients disagree on a tensor shape"))).alias("shape"),
                      "n_clients", "n_rows", vector_to_array(F.col("_mean")).alias("values"))


def distance_to_mean(updates: DataFrame, client: str = "client_id") -> DataFrame:
    """Per client: Euclidean distance between its parameters and the unweighted mean over clients."""
    mean = average_weights(updates).select("tensor", F.col("values").alias("_mean"))
    joined = updates.join(broadcast_if_small(mean, 100_000), "tensor")
    sq = F.aggregate(F.zip_with("values", "_mean", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, e: s + e)
    return joined.groupBy(client).agg(F.sqrt(F.sum(sq)).alias("distance"),
                                      F.sum(F.size("values")).cast("long").alias("n_parameters"))


def tensor_validity(tensors: DataFrame, specs: DataFrame) -> DataFrame:
    """Per (model_id, client_id): tensor count, parameter count and whether tensors fit the spec widths.

    Valid means tensors are numbered 0 .. 2L-1 without gaps or repeats, tensor
    2k is ``[widths[k], widths[k+1]]`` and 2k+1 is ``[widths[k+1]]``, every values
    array has the product of its shape elements and no nulls, and the spec exists.
    Only tensor metadata (never values) is grouped.
    """
    info = tensors.select("model_id", "client_id", "tensor", "shape", F.size("values").alias("n_values"),
                          F.exists("values", lambda v: v.isNull()).alias("has_null"))
    g = info.groupBy("model_id", "client_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum("n_values").cast("long").alias("n_parameters"),
        F.sort_array(F.collect_list(F.struct("tensor", "shape", "n_values", "has_null"))).alias("_items"))
    spec = broadcast_if_small(specs.select("model_id", F.col("widths").alias("_widths")), 100_000)
    j = g.join(spec, "model_id", "left")
    valid = F.expr("""
        _widths IS NOT NULL
        AND n_tensors = 2 * (size(_widths) - 1)
        AND transform(_items, x -> x.tensor) = sequence(0, 2 * (size(_widths) - 1) - 1)
        AND forall(_items, x ->
              x.shape = IF(x.tensor % 2 = 0,
                           array(_widths[x.tensor DIV 2], _widths[x.tensor DIV 2 + 1]),
                           array(_widths[x.tensor DIV 2 + 1]))
              AND x.n_values = aggregate(x.shape, 1L, (acc, s) -> acc * s)
              AND NOT x.has_null)
    """)
    return j.select("model_id", "client_id", "n_tensors", "n_parameters",
                    F.coalesce(valid, F.lit(False)).alias("valid"))


def merge_model_version(specs: DataFrame, tensors: DataFrame, new_spec: DataFrame,
                        new_tensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace every spec and tensor row of the new version's model_id; keep all other rows.

    The replaced model's old rows are removed as a unit (anti-join on model_id)
    before the new rows are added, so old and new tensors never mix.
    """
    ids = broadcast_if_small(new_spec.select("model_id").distinct(), 100_000)
    keep_specs = specs.join(ids, "model_id", "left_anti")
    keep_tensors = tensors.join(ids, "model_id", "left_anti")
    return (keep_specs.unionByName(new_spec.select(*specs.columns)),
            keep_tensors.unionByName(new_tensors.select(*tensors.columns)))
