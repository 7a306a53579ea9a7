"""Batch inference with broadcast weights: encode, decode, reconstruct, score.

Each operator is a scalar Arrow UDF.  Spark hands it an Arrow batch of the
input array column, the UDF turns the list values into one (rows x width)
NumPy matrix without copying row by row, applies the layers and returns a
list array.  The UDF is a plain projection: no shuffle, other columns never
pass through Python, and filters around it still push down to the scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch import ship_code
from tidewatch._nn import ROWS_AT_ONCE, cnn_layers, cnn_shapes, forward, row_squared_error
from tidewatch.sources.models import Autoencoder

ship_code()

_VEC = T.ArrayType(T.DoubleType())


def list_to_matrix(arr: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<double> array as a (rows x width) matrix, plus a mask of usable rows.

    A row is usable when it is non-null, has exactly ``width`` elements and no
    null element; other rows come back as zeros and are masked out.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    lengths = pc.fill_null(pc.list_value_length(arr), -1).to_numpy(zero_copy_only=False)
    ok = lengths == width
    flat = arr.flatten()
    if ok.all() and flat.null_count == 0:
        return flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, width), ok
    out = np.zeros((n, width))
    for i in np.nonzero(ok)[0]:
        row = arr[int(i)].values
        if row.null_count:
            ok[i] = False
            continue
        out[i] = row.to_numpy(zero_copy_only=False)
    return out, ok


def matrix_to_list(m: np.ndarray, ok: np.ndarray | None = None) -> pa.Array:
    """A (rows x width) matrix as a list<double> array; rows outside ``ok`` are null."""
    n, width = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32))
    values = pa.array(np.ascontiguousarray(m, dtype=np.float64).ravel())
    if ok is None or ok.all():
        return pa.ListArray.from_arrays(offsets, values)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~ok))


def _broadcast(df: DataFrame, model: Autoencoder):
    model.check()
    return df.sparkSession.sparkContext.broadcast(
        ([np.asarray(w) for w in model.weights], list(model.activations), list(model.widths)))


def layers_udf(df: DataFrame, model: Autoencoder, start: int, stop: int):
    """Arrow UDF applying weighted layers ``start`` .. ``stop - 1`` to an array column."""
    bc = _broadcast(df, model)
    width = model.widths[start]

    @F.arrow_udf(_VEC)
    def apply_layers(x: pa.Array) -> pa.Array:
        weights, acts, _ = bc.value
        m, ok = list_to_matrix(x, width)
        out = np.empty((len(m), weights[2 * stop - 1].shape[0]))
        for at in range(0, len(m), ROWS_AT_ONCE):
            out[at:at + ROWS_AT_ONCE] = forward(m[at:at + ROWS_AT_ONCE], weights, acts, start, stop)
        return matrix_to_list(out, ok)

    return apply_layers


def error_udf(df: DataFrame, model: Autoencoder):
    """Arrow UDF giving each row's mean squared reconstruction error."""
    bc = _broadcast(df, model)
    width = model.widths[0]

    @F.arrow_udf(T.DoubleType())
    def reconstruction_error(x: pa.Array) -> pa.Array:
        weights, acts, _ = bc.value
        m, ok = list_to_matrix(x, width)
        err = row_squared_error(m, weights, acts)
        return pa.array(err, mask=~ok)

    return reconstruction_error


def encode(df: DataFrame, model: Autoencoder, x: str, out: str = "code") -> DataFrame:
    """Append the latent code: the output of weighted layer ``latent_index``."""
    f = layers_udf(df, model, 0, model.latent_index + 1)
    return df.withColumn(out, f(F.col(x)))


def decode(df: DataFrame, model: Autoencoder, code: str, out: str = "reconstruction") -> DataFrame:
    """Append the output of every weighted layer after the latent one, applied to ``code``."""
    f = layers_udf(df, model, model.latent_index + 1, model.n_layers)
    return df.withColumn(out, f(F.col(code)))


def reconstruct(df: DataFrame, model: Autoencoder, x: str, out: str = "reconstruction") -> DataFrame:
    """Append the full forward pass of ``x``."""
    f = layers_udf(df, model, 0, model.n_layers)
    return df.withColumn(out, f(F.col(x)))


def reconstruction_error(df: DataFrame, model: Autoencoder, x: str, out: str = "error") -> DataFrame:
    """Append each row's mean over features of (input - reconstruction)^2."""
    return df.withColumn(out, error_udf(df, model)(F.col(x)))


def error_column(df: DataFrame, model: Autoencoder, x: Column | str) -> Column:
    """The reconstruction-error expression, for use inside a larger select."""
    return error_udf(df, model)(F.col(x) if isinstance(x, str) else x)


# --- 1-D convolutional scoring -------------------------------------------------

def cnn_udf(df: DataFrame, weights: list[np.ndarray], length: int = 64, sub_batch: int = 256):
    """Arrow UDF scoring (length x 1) traces with the three-branch 1-D CNN.

    Layers: Conv1D(64, k=1|3|5) in parallel with ReLU, concatenated per position
    (192 channels), Conv1D(64, k=7) ReLU, flatten position-major, Dense 256 ReLU,
    Dense 128 ReLU, Dense 12 softmax.  Rows are scored ``sub_batch`` at a time
    so the (rows x 64 x 192) activations stay small.
    """
    bc = df.sparkSession.sparkContext.broadcast([np.asarray(w) for w in weights])
    n_out = weights[-1].shape[0]

    @F.arrow_udf(T.StructType([T.StructField("probabilities", _VEC),
                               T.StructField("predicted_class", T.IntegerType())]))
    def score_cnn(x: pa.Array) -> pa.Array:
        w = bc.value
        m, ok = list_to_matrix(x, length)
        probs = np.zeros((m.shape[0], n_out))
        for s in range(0, m.shape[0], sub_batch):
            probs[s:s + sub_batch] = cnn_layers(m[s:s + sub_batch], w)[-1]
        cls = probs.argmax(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [matrix_to_list(probs, ok), pa.array(cls, mask=~ok)],
            names=["probabilities", "predicted_class"], mask=pa.array(~ok))

    return score_cnn


def cnn_stand_in_weights(length: int = 64, classes: int = 12) -> list[np.ndarray]:
    """Deterministic stand-in weights: element p of tensor t is ((31p + 17t) mod 19 - 9) / 50."""
    out = []
    for t, shape in enumerate(cnn_shapes(length, classes)):
        p = np.arange(int(np.prod(shape)), dtype=np.int64)
        out.append((((31 * p + 17 * t) % 19) - 9).astype(np.float64).reshape(shape) / 50.0)
    return out


def score_cnn(df: DataFrame, x: str, weights: list[np.ndarray] | None = None, length: int = 64,
              probabilities: str = "probabilities", predicted_class: str = "predicted_class") -> DataFrame:
    """Append class probabilities and the arg-max class (lowest index on ties) for each trace."""
    udf = cnn_udf(df, weights or cnn_stand_in_weights(length), length)
    scored = df.withColumn("_tw_cnn", udf(F.col(x)))
    return scored.withColumn(probabilities, F.col("_tw_cnn.probabilities")) \
        .withColumn(predicted_class, F.col("_tw_cnn.predicted_class")).drop("_tw_cnn")
