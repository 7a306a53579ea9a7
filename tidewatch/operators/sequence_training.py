"""Training the 1-D convolutional network that classifies traces.

Rows are written once and dealt over shards, as for autoencoders (see
:mod:`tidewatch.operators.training`).  In each epoch every shard trains its own
copy of the network on its rows, in shuffled batches; the copies are then
averaged by rows.  A copy learns little from a few batches, so the number of
shards follows from the rows that each should hold: a small table is one shard
and trains exactly as on one machine, a large one has as many as its rows fill.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch._nn import Adam, cnn_gradients, cnn_shapes
from tidewatch.operators.training import WINDOW_ROWS, State, flatten, packed_vectors, prepare, windows, with_states
from tidewatch.sources.models import new_version

ROWS_PER_SHARD = 16_384  # 64 batches: a trace costs about a hundred times as much as a row of an autoencoder
ROWS_AT_ONCE = 64  # rows whose activations are held at a time
# A copy of the network with its optimiser's moments fills megabytes, so it travels as parts of packed numbers.
PART_VALUES = 1 << 18
PARTS = "part int, n_rows long, steps long, loss double, state binary"


@dataclass
class SequenceClassifier:
    """Weights of the trace network and the class of each of its outputs; outputs beyond the classes have none."""

    weights: list[np.ndarray]
    classes: list[str]

    def likeliest(self, probabilities: Column) -> Column:
        """The likeliest class, the first on ties; outputs without a class are passed over."""
        known = F.slice(probabilities, 1, len(self.classes))
        names = F.array(*[F.lit(c) for c in self.classes]).cast("array<string>")
        return F.get(names, (F.array_position(known, F.array_max(known)) - 1).cast("int"))


def starting_weights(length: int, outputs: int, seed: int) -> list[np.ndarray]:
    """Glorot-uniform kernels and zero biases."""
    rng, out = np.random.default_rng(seed), []
    for shape in cnn_shapes(length, outputs):
        fan = int(np.prod(shape[:-2])) * sum(shape[-2:])
        limit = np.sqrt(6.0 / fan) if len(shape) > 1 else 0.0
        out.append(rng.uniform(-limit, limit, shape).astype(np.float32))
    return out


def train_batches(x: np.ndarray, weights: list[np.ndarray], adam: Adam, rng: np.random.Generator, batch_size: int) -> float:
    """One shuffled pass over rows of steps and, last, the class number; changes ``weights`` and returns the summed loss."""
    order, total = rng.permutation(len(x)), 0.0
    for at in range(0, len(x), batch_size):
        batch = x[order[at:at + batch_size]]
        grads = None
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch[start:start + ROWS_AT_ONCE]
            loss, part = cnn_gradients(rows[:, :-1].astype(np.float32), rows[:, -1].astype(int), weights)
            total += loss
            grads = part if grads is None else [np.add(a, b, out=a) for a, b in zip(grads, part)]
        adam.step(weights, [g / np.float32(len(batch)) for g in grads])
    return total


def part_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of :data:`PARTS`."""
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.binary())
    names = ("part", "n_rows", "steps", "loss", "state")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def average_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one part over all shards, by rows, one shard after another; rows and losses are added up."""
    total, n, steps, loss = 0.0, 0, 0, 0.0
    for batch in batches:
        for row in batch.to_pylist():
            total = total + np.frombuffer(row["state"], np.float32).astype(np.float64) * row["n_rows"]
            n, steps, loss = n + row["n_rows"], max(steps, row["steps"]), loss + row["loss"]
    yield part_rows([(key[0].as_py(), n, steps, loss, (total / n).astype(np.float32).tobytes())])


def fit_sequence_classifier(df: DataFrame, x: str, label: str, classes: list[str], length: int = 64, outputs: int = 12,
                            epochs: int = 10, batch_size: int = 256, seed: int = 0, rows_per_shard: int = ROWS_PER_SHARD
                            ) -> tuple[SequenceClassifier, list[float]]:
    """Train on rows with ``length`` steps in ``x`` and one of ``classes`` in ``label``; returns model and loss per epoch.

    Other rows are left out.  The loss is the mean cross-entropy while the epoch ran.  The network has ``outputs``
    outputs, or more if there are more classes.  Without rows it keeps its random start.
    """
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)) - 1 if classes else F.lit(-1)
    rows = df.select(F.concat(F.col(x).cast("array<double>"), F.array(number.cast("double"))).alias("x")).filter(
        F.element_at("x", -1) >= 0)
    shapes = cnn_shapes(length, max(outputs, len(classes)))
    state = State(starting_weights(length, max(outputs, len(classes)), seed))
    shards = max(1, -(-rows.count() // rows_per_shard))
    losses = []
    with prepare(rows, "x", length + 1, None, shards, "sequences") as prep:
        for epoch in range(epochs if prep.n_rows else 0):
            shared = prep.send(state)

            def train_shard(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                start, shard = shared.value, key[1].as_py()
                weights = [w.copy() for w in start.weights]
                adam = Adam(weights, start.m, start.v, start.steps)
                n, loss = 0, 0.0
                for part, held in enumerate(windows(packed_vectors(batches, length + 1), length + 1, WINDOW_ROWS)):
                    n += len(held)
                    loss += train_batches(held, weights, adam, np.random.default_rng([seed, shard, epoch, part]), batch_size)
                flat = flatten([*weights, *adam.m, *adam.v]).astype(np.float32)
                for at in range(0, len(flat), PART_VALUES):
                    yield part_rows([(at // PART_VALUES, n, adam.t, loss, flat[at:at + PART_VALUES].tobytes())])

            trained = with_states(prep, None).applyInArrow(train_shard, PARTS)
            parts = sorted(trained.groupBy("part").applyInArrow(average_part, PARTS).collect())
            flat = np.frombuffer(b"".join(r["state"] for r in parts), np.float32)
            state = State.from_flat(flat, parts[0]["steps"], shapes)
            losses.append(parts[0]["loss"] / parts[0]["n_rows"])
    return SequenceClassifier(state.weights, classes), losses


def save_classifier(spark: SparkSession, model: SequenceClassifier, path: str) -> str:
    """Add a version of the model under ``path``: its tensors, then its classes; returns the version."""
    version = new_version()
    tensors = pa.table({
        "tensor": pa.array(range(len(model.weights)), pa.int32()),
        "shape": pa.array([w.shape for w in model.weights], pa.list_(pa.int32())),
        "values": pa.array([w.ravel().astype(np.float64) for w in model.weights], pa.list_(pa.float64()))})
    spark.createDataFrame(tensors).coalesce(1).write.parquet(f"{path}/tensors/version={version}")
    classes = spark.createDataFrame(list(enumerate(model.classes)), "output int, traffic_class string")
    classes.coalesce(1).write.parquet(f"{path}/classes/version={version}")
    return version


def read_classifier(spark: SparkSession, path: str) -> SequenceClassifier:
    """The newest complete version that :func:`save_classifier` wrote under ``path``."""
    classes = spark.read.parquet(f"{path}/classes")
    latest = classes.agg(F.max("version")).first()[0]
    newest = lambda df: df.filter(F.col("version") == latest)
    tensors = newest(spark.read.parquet(f"{path}/tensors")).toArrow().sort_by("tensor")
    weights = [values.values.to_numpy().reshape(shape.as_py()) for values, shape in zip(tensors["values"], tensors["shape"])]
    return SequenceClassifier(weights, [r["traffic_class"] for r in newest(classes).orderBy("output").collect()])
