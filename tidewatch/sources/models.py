"""Autoencoder models as two tables: a one-row spec and one row per weight tensor.

Spec columns: model_id, preset, widths, activations, latent_index, feature_names,
scaler_min, scaler_max, threshold, saved_at.  Tensor columns: model_id,
client_id (null for a merged model), tensor (0-based, layer order, kernel
before bias), shape (``[in, out]`` or ``[out]``), values (row-major doubles),
n_rows and loss (of a client update).

A model is small and fixed in size, so loading it means collecting its tensor
rows to the driver and broadcasting them to tasks; the data never moves.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPEC_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType(), False),
    T.StructField("preset", T.StringType(), True),
    T.StructField("widths", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("activations", T.ArrayType(T.StringType(), False), False),
    T.StructField("latent_index", T.IntegerType(), False),
    T.StructField("feature_names", T.ArrayType(T.StringType(), False), False),
    T.StructField("scaler_min", T.ArrayType(T.DoubleType(), False), True),
    T.StructField("scaler_max", T.ArrayType(T.DoubleType(), False), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("saved_at", T.TimestampType(), True),
])

TENSOR_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType(), False),
    T.StructField("client_id", T.LongType(), True),
    T.StructField("tensor", T.IntegerType(), False),
    T.StructField("shape", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("values", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("loss", T.DoubleType(), True),
])

# Layer widths around the input width d, the activation of each weighted layer
# and the index of the latent layer, for the model shapes the project uses.
PRESETS = {
    "deep_sigmoid": (lambda d: [d, 256, 128, 32, 128, 256, d], ["relu"] * 5 + ["sigmoid"], 2),
    "deep_linear": (lambda d: [d, 256, 128, 32, 128, 256, d], ["relu"] * 5 + ["linear"], 2),
    "tiny": (lambda d: [d, 8, 4, 8, d], ["relu"] * 3 + ["sigmoid"], 1),
    "image": (lambda d: [d, 128, 32, 128, d], ["relu"] * 3 + ["sigmoid"], 1),
}

MAX_BROADCAST_VALUES = 64_000_000  # 512 MB of doubles: a model larger than this is refused


@dataclass
class Autoencoder:
    """A dense autoencoder: spec plus weights ``[kernel_0, bias_0, ...]``."""

    model_id: str
    widths: list[int]
    activations: list[str]
    latent_index: int
    feature_names: list[str]
    weights: list[np.ndarray] = field(default_factory=list)
    preset: str | None = None
    scaler_min: list[float] | None = None
    scaler_max: list[float] | None = None
    threshold: float | None = None

    @property
    def n_layers(self) -> int:
        return len(self.widths) - 1

    @property
    def n_parameters(self) -> int:
        return int(sum(w.size for w in self.weights))

    def with_weights(self, weights: list[np.ndarray], model_id: str | None = None) -> "Autoencoder":
        return replace(self, weights=[np.asarray(w, dtype=np.float64) for w in weights],
                       model_id=model_id or self.model_id)

    def check(self) -> None:
        """Raise unless the tensors fit the declared widths."""
        if len(self.activations) != self.n_layers:
            raise ValueError(f"{self.model_id}: {len(self.activations)} activations for {self.n_layers} layers")
        if len(self.weights) != 2 * self.n_layers:
            raise ValueError(f"{self.model_id}: {len(self.weights)} tensors for {self.n_layers} layers")
        for k in range(self.n_layers):
            a, b = self.widths[k], self.widths[k + 1]
            if self.weights[2 * k].shape != (a, b) or self.weights[2 * k + 1].shape != (b,):
                raise ValueError(f"{self.model_id}: layer {k} does not have shape {a}x{b}")
        if self.n_parameters > MAX_BROADCAST_VALUES:
            raise ValueError(f"{self.model_id}: {self.n_parameters} parameters is too large to broadcast")


def new_autoencoder(model_id: str, preset: str, feature_names: list[str], seed: int,
                    scaler_min=None, scaler_max=None, threshold=None) -> Autoencoder:
    """A freshly initialised (Glorot-uniform, seeded) model of a preset shape."""
    from tidewatch._nn import glorot_init

    make_widths, acts, latent = PRESETS[preset]
    widths = make_widths(len(feature_names))
    weights = glorot_init(widths, np.random.default_rng(seed))
    return Autoencoder(model_id, widths, list(acts), latent, list(feature_names), weights, preset,
                       scaler_min, scaler_max, threshold)


def load_model(specs: DataFrame, tensors: DataFrame, model_id: str, client_id: int | None = None) -> Autoencoder:
    """Collect one model's spec and tensors (null client_id unless given) and check them."""
    spec_rows = specs.filter(F.col("model_id") == model_id).collect()
    if len(spec_rows) != 1:
        raise ValueError(f"model {model_id!r}: {len(spec_rows)} spec rows")
    s = spec_rows[0].asDict()
    cond = (F.col("model_id") == model_id) & F.col("client_id").eqNullSafe(F.lit(client_id).cast("long"))
    rows = tensors.filter(cond).select("tensor", "shape", "values").collect()
    rows.sort(key=lambda r: r["tensor"])
    if [r["tensor"] for r in rows] != list(range(len(rows))):
        raise ValueError(f"model {model_id!r}: tensors are not numbered 0..{len(rows) - 1}")
    weights = [np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows]
    model = Autoencoder(
        model_id=s["model_id"], widths=list(s["widths"]), activations=list(s["activations"]),
        latent_index=int(s["latent_index"]), feature_names=list(s["feature_names"]), weights=weights,
        preset=s.get("preset"),
        scaler_min=list(s["scaler_min"]) if s.get("scaler_min") is not None else None,
        scaler_max=list(s["scaler_max"]) if s.get("scaler_max") is not None else None,
        threshold=s.get("threshold"),
    )
    model.check()
    return model


def spec_frame(spark: SparkSession, model: Autoencoder, saved_at: _dt.datetime | None = None) -> DataFrame:
    """The model's one-row spec table."""
    saved_at = saved_at or _dt.datetime.now(_dt.timezone.utc)
    row = (model.model_id, model.preset, [int(w) for w in model.widths], list(model.activations),
           int(model.latent_index), list(model.feature_names),
           None if model.scaler_min is None else [float(v) for v in model.scaler_min],
           None if model.scaler_max is None else [float(v) for v in model.scaler_max],
           None if model.threshold is None else float(model.threshold), saved_at)
    return spark.createDataFrame([row], SPEC_SCHEMA)


def tensor_frame(spark: SparkSession, model: Autoencoder, client_id: int | None = None,
                 n_rows: int | None = None, loss: float | None = None) -> DataFrame:
    """The model's tensors, one row each."""
    rows = [(model.model_id, client_id, t, [int(s) for s in w.shape], [float(v) for v in w.ravel()],
             n_rows, loss) for t, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, TENSOR_SCHEMA)


def new_version() -> str:
    """A save version: UTC time to the microsecond plus a random suffix; sorts by time."""
    import uuid

    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def save_tables(spec: DataFrame, tensors: DataFrame, path: str) -> str:
    """Write a model's spec and tensor tables under ``path`` as a new version; returns the version.

    Nothing is deleted: each save goes to ``tensors/version=V`` and then
    ``spec/version=V``.  The spec is written last, so a version whose spec
    exists is complete, and readers take the newest such version; a later
    save therefore replaces an earlier one for every reader.
    """
    v = new_version()
    tensors.write.parquet(f"{path}/tensors/version={v}")
    spec.coalesce(1).write.parquet(f"{path}/spec/version={v}")
    return v


def read_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The newest complete version of the spec and tensor tables saved under ``path``."""
    specs = spark.read.parquet(f"{path}/spec")
    latest = specs.agg(F.max("version")).first()[0]
    tensors = spark.read.parquet(f"{path}/tensors")
    return (specs.filter(F.col("version") == latest).drop("version"),
            tensors.filter(F.col("version") == latest).drop("version"))


def save_model(spark: SparkSession, model: Autoencoder, path: str) -> str:
    """Save the spec and tensors under ``path`` as a new version (see :func:`save_tables`)."""
    return save_tables(spec_frame(spark, model), tensor_frame(spark, model).coalesce(1), path)


def read_saved_model(spark: SparkSession, path: str, model_id: str | None = None) -> Autoencoder:
    """Read the newest model saved by :func:`save_model` under ``path``."""
    specs, tensors = read_tables(spark, path)
    if model_id is None:
        model_id = specs.select("model_id").first()["model_id"]
    return load_model(specs, tensors, model_id)


def weights_from_rows(rows, n_tensors: int) -> list[np.ndarray]:
    """Rebuild a weight list from collected (tensor, shape, values) rows."""
    by_t = {int(r["tensor"]): r for r in rows}
    return [np.asarray(by_t[t]["values"], dtype=np.float64).reshape(by_t[t]["shape"]) for t in range(n_tensors)]
