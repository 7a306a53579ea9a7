"""Jobs over digit images: pixel scaling, flattening, reshaping and the saved image autoencoder.

Images are ``array<array<int>>`` (28 rows of 28 values, 0-255).  A *usable*
image is non-null with exactly 28 rows of 28 values; the others are kept by
the shape-preserving jobs and left out of model work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.arrays import flatten_image, reshape_vector, scale_pixels
from tidewatch.operators import inference as inf
from tidewatch.sources.models import Autoencoder, load_model
from tidewatch.sources.tables import read_table

IMAGE_MODEL = "digits-image-v1"
SIDE = 28


def digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def usable_image(c: str = "pixels", side: int = SIDE) -> Column:
    """True for a non-null image of ``side`` rows of ``side`` non-null values."""
    p = F.col(c)
    return F.coalesce(
        p.isNotNull() & (F.size(p) == side)
        & F.forall(p, lambda r: r.isNotNull() & (F.size(r) == side) & ~F.exists(r, lambda v: v.isNull())),
        F.lit(False))


def model_vector(c: str = "pixels") -> Column:
    """Row-major flattening of an image, scaled to [0, 1]."""
    return F.transform(flatten_image(c), lambda v: v.cast("double") / F.lit(255.0))


def scale_digit_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels divided by 255, same nesting; a null image stays null."""
    return digits(spark, data_dir).select("image_id", scale_pixels("pixels").alias("scaled"))


def flatten_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-major pixel vector and its length (0 for a null image)."""
    v = flatten_image("pixels")
    return digits(spark, data_dir).select("image_id", v.alias("vector"),
                                          F.when(v.isNull(), F.lit(0)).otherwise(F.size(v)).alias("n_values"))


def reshape_digit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened vectors cut back into 28 rows of 28; null unless 784 values."""
    return digits(spark, data_dir).select("image_id", reshape_vector(flatten_image("pixels"), SIDE, SIDE).alias("image"))


def image_model(spark: SparkSession, data_dir: str) -> Autoencoder:
    return load_model(read_table(spark, data_dir, "model_specs"), read_table(spark, data_dir, "model_tensors"),
                      IMAGE_MODEL)


def usable_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images with their scaled 784-value vector ``scaled``."""
    return digits(spark, data_dir).filter(usable_image()).withColumn("scaled", model_vector())


def encode_digit_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-value latent code of every usable image, either split."""
    model = image_model(spark, data_dir)
    return inf.encode(usable_digits(spark, data_dir), model, "scaled", "code").select("image_id", "split", "code")


def digit_error_by_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error of usable test images, per drawn digit."""
    model = image_model(spark, data_dir)
    test = usable_digits(spark, data_dir).filter(F.col("split") == "test")
    scored = test.select("digit", inf.error_column(test, model, "scaled").alias("error"))
    return scored.groupBy("digit").agg(F.count(F.lit(1)).alias("n_images"), F.avg("error").alias("mean_error"),
                                       F.max("error").alias("max_error"))


def sample_digit_reconstructions(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 7) -> DataFrame:
    """``n`` seeded random usable test images with their code and reconstruction.

    The draw orders images by a seeded hash of their id and keeps the first
    ``n`` (a per-partition top-n, then a merge), so it is repeatable and never
    sorts the whole table.
    """
    model = image_model(spark, data_dir)
    test = usable_digits(spark, data_dir).filter(F.col("split") == "test")
    drawn = test.orderBy(F.xxhash64(F.lit(seed), F.col("image_id")), F.col("image_id")).limit(n)
    coded = inf.encode(drawn, model, "scaled", "code")
    return inf.decode(coded, model, "code", "reconstruction").select("image_id", "scaled", "code", "reconstruction")


# --- the same results stated as DuckDB SQL, checked against the jobs by the tests ---

FLATTEN_DIGIT_IMAGES_SQL = """
SELECT image_id, flatten(pixels) AS vector, coalesce(len(flatten(pixels)), 0) AS n_values FROM digit_images
"""

SCALE_DIGIT_PIXELS_SQL = """
SELECT image_id, list_transform(pixels, lambda r: list_transform(r, lambda p: p / 255.0)) AS scaled FROM digit_images
"""

RESHAPE_DIGIT_VECTORS_SQL = """
SELECT image_id,
       CASE WHEN len(flatten(pixels)) = 784
            THEN list_transform(range(0, 28), lambda r: flatten(pixels)[r * 28 + 1 : r * 28 + 28]) END AS image
FROM digit_images
"""


# Saved image model in DuckDB SQL: flatten, divide by 255, then each weighted layer as list lambdas.
def _sql_dense(h: str, k: str, b: str, n_in: int, n_out: int, act: str) -> str:
    z = f"list_transform(range({n_out}), lambda j: list_sum(list_transform(range({n_in}), " \
        f"lambda i: {h}[i + 1] * {k}[i * {n_out} + j + 1])) + {b}[j + 1])"
    if act == "relu":
        return f"list_transform({z}, lambda v: greatest(v, 0.0))"
    return f"list_transform({z}, lambda v: CASE WHEN v >= 0 THEN 1.0 / (1.0 + exp(-v)) ELSE exp(v) / (1.0 + exp(v)) END)"


_SQL_IMAGE_ERRORS = f"""
WITH w AS (
  SELECT {", ".join(f"first(values) FILTER (WHERE tensor = {t}) AS {'k' if t % 2 == 0 else 'b'}{t // 2}" for t in range(8))}
  FROM model_tensors WHERE model_id = 'digits-image-v1' AND client_id IS NULL
), x AS (
  SELECT image_id, split, digit, list_transform(flatten(pixels), lambda p: p / 255.0) AS scaled FROM digit_images
  WHERE pixels IS NOT NULL AND len(pixels) = 28
    AND list_bool_and(list_transform(pixels, lambda r: r IS NOT NULL AND len(r) = 28
                                      AND NOT list_bool_or(list_transform(r, lambda v: v IS NULL))))
), l1 AS (SELECT x.*, w.*, {_sql_dense("scaled", "k0", "b0", 784, 128, "relu")} AS h1 FROM x, w
), l2 AS (SELECT l1.*, {_sql_dense("h1", "k1", "b1", 128, 32, "relu")} AS code FROM l1
), l3 AS (SELECT l2.*, {_sql_dense("code", "k2", "b2", 32, 128, "relu")} AS h3 FROM l2
), l4 AS (SELECT l3.*, {_sql_dense("h3", "k3", "b3", 128, 784, "sigmoid")} AS rec FROM l3
), err AS (
  SELECT l4.*, list_sum(list_transform(range(784), lambda i: (scaled[i + 1] - rec[i + 1]) ** 2)) / 784.0 AS error
  FROM l4
)
"""

ENCODE_DIGIT_IMAGES_SQL = _SQL_IMAGE_ERRORS + "SELECT image_id, split, code FROM err"
DIGIT_ERROR_BY_DIGIT_SQL = _SQL_IMAGE_ERRORS + """
SELECT digit, count(*) AS n_images, avg(error) AS mean_error, max(error) AS max_error
FROM err WHERE split = 'test' GROUP BY digit"""
