"""Feature operators: assemble vectors, fit and apply min-max scaling, split into clients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.arrays import minmax_scale_array


@dataclass(frozen=True)
class MinMaxScaler:
    """Per-feature minimum and maximum; small enough to inline into expressions."""

    features: tuple[str, ...]
    mins: tuple[float, ...]
    maxs: tuple[float, ...]


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(f"`{c}`").cast("double") for c in cols]))


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> MinMaxScaler:
    """Each feature's minimum and maximum, from one aggregate (partial, then final)."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(f"`{c}`")).alias(f"lo{i}"), F.max(F.col(f"`{c}`")).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    mins = tuple(float(row[f"lo{i}"]) if row[f"lo{i}"] is not None else 0.0 for i in range(len(cols)))
    maxs = tuple(float(row[f"hi{i}"]) if row[f"hi{i}"] is not None else 0.0 for i in range(len(cols)))
    return MinMaxScaler(tuple(cols), mins, maxs)


def feature_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per feature: feature, position (1-based), min_value, max_value; one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(f"`{c}`")).alias(f"lo{i}"), F.max(F.col(f"`{c}`")).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                        F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def apply_minmax(df: DataFrame, scaler: MinMaxScaler, out: str = "scaled",
                 cols: Sequence[str] | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` per feature into an array; 0.5 for a constant feature, no clipping."""
    cols = list(cols or scaler.features)
    return df.withColumn(out, minmax_scale_array([F.col(f"`{c}`") for c in cols], scaler.mins, scaler.maxs))


def assign_clients(df: DataFrame, n: int, key_cols: Sequence[str] | None = None, out: str = "client_id") -> DataFrame:
    """Give each row a client in ``0 .. n-1`` from a hash of its stored values.

    Identical rows land on the same client, reruns give the same split and
    clients are balanced in expectation; no shuffle is needed to decide it.
    """
    keys = list(key_cols or df.columns)
    return df.withColumn(out, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in keys]), F.lit(n)).cast("int"))


def select_features(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = (),
                    keep: Sequence[str] = ()) -> DataFrame:
    """Pick feature columns: an ordered list, or every column but ``exclude`` (for example the label).

    ``keep`` columns (keys) come first and are never treated as features.
    """
    feats = list(include) if include is not None else [c for c in df.columns if c not in set(exclude) | set(keep)]
    return df.select(*[F.col(f"`{c}`") for c in list(keep) + feats])


def vectors_to_arrays(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """MLlib vectors as dense ``array<double>`` columns, computed in the JVM (no collect)."""
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(out or col, vector_to_array(F.col(col)))


def scale_pixel_images(df: DataFrame, col: str, divisor: float = 255.0, out: str | None = None) -> DataFrame:
    """Pixel intensities divided by ``divisor``, nesting kept (null stays null)."""
    from tidewatch.functions.arrays import scale_pixels

    return df.withColumn(out or col, scale_pixels(col, divisor))


def flatten_images(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Row-major flattening of ``array<array<...>>`` images."""
    return df.withColumn(out or col, F.flatten(F.col(col)))


def reshape_images(df: DataFrame, col: str, height: int, width: int, out: str | None = None) -> DataFrame:
    """The inverse of :func:`flatten_images`; null unless the vector has height x width values."""
    from tidewatch.functions.arrays import reshape_vector

    return df.withColumn(out or col, reshape_vector(col, height, width))
