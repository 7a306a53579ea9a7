"""Distributed autoencoder training: whole table, per client, federated.

How a training run is laid out
------------------------------
1. :func:`prepare` writes the training rows once as a table bucketed by
   ``(client_id, shard)``, packed in blocks of a few thousand rows, so that an
   epoch moves blocks and not single rows.  Every client has the same number of
   shards: what the caller states, else as many as the rows fill.
2. A *pass* is one epoch: one ``groupBy(client_id, shard).applyInArrow`` job
   that reads the table in place.  Each shard streams its rows in windows of
   fixed size through mini-batch Adam, so its memory does not depend on its
   rows, and returns one row with its new weights and optimiser moments.
3. Spark averages these rows: the shards of a client by row count, then, for
   federated training, the clients (plainly or by rows).

One merged model is broadcast to the next pass.  Models of single clients stay
in a table, which a pass joins to the first row of each shard.  Only the models
move for that: the rows stay in their buckets from one epoch to the next.

More shards use more cores and average more copies of the model, each trained
on fewer rows, so a run is repeatable only with the same ``shards``.  Rows are
ordered by a hash of their content and every random choice is seeded, so a
rerun or a restart gives the same weights up to rounding.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import ship_code
from tidewatch._nn import Adam, glorot_init, gradients, narrowed, row_squared_error, train_epochs
from tidewatch.operators.inference import error_column, list_to_matrix
from tidewatch.sources.models import Autoencoder
from tidewatch.sources.tables import materialise
from tidewatch.workspace import new_work_dir

ship_code()

CLIENT = "client_id"
SHARD = "shard"
UNIT = "unit"  # the client as text, empty for null, so that tables can be joined on it
SHARDS = 10  # shards per client unless the caller states another number or the rows fill more
ROWS_PER_SHARD = 65_536  # 256 batches
BLOCK_VALUES = 32_768  # numbers that one row of a training table packs
WINDOW_ROWS = 16_384  # rows that a task holds and shuffles at a time
PORTIONS = 4_096  # a repeated vector's copies are dealt out in at most so many portions

BLOCKS = "client_id long, unit string, shard int, place long, n long, copies binary, x binary"
STATE_SCHEMA = "client_id long, n_rows long, steps long, squared_error double, state array<double>"
STATE_ARROW = pa.schema([(CLIENT, pa.int64()), ("n_rows", pa.int64()), ("steps", pa.int64()),
                         ("squared_error", pa.float64()), ("state", pa.list_(pa.float64()))])


# --- rows ---------------------------------------------------------------------------------------

def unit_name(client: str) -> Column:
    return F.coalesce(F.col(client).cast("string"), F.lit(""))


def deal_rows(df: DataFrame, x: str, width: int, client: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Training rows dealt over ``shards`` shards per client: client_id, shard, place, copies, x.

    ``client`` names the column whose values are clients (null is a client of
    its own); without it the whole table is one client.  Equal vectors are
    counted before they are shuffled and their copies dealt out again, so no
    shard fills up with them.  Vectors that are null, hold a null or have
    another length than ``width`` are left out.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    who = F.col(client).cast("long") if client else F.lit(0).cast("long")
    rows = df.select(who.alias(CLIENT), F.col(x).cast("array<double>").alias("x"))
    usable = (F.size("x") == width) & ~F.exists("x", lambda v: v.isNull())
    counted = rows.filter(F.col("x").isNotNull() & usable).groupBy(CLIENT, "x").agg(F.count(F.lit(1)).alias("n"))
    portions = F.least(F.col("n"), F.lit(PORTIONS))
    dealt = counted.select(CLIENT, "x", "n", portions.alias("portions"),
                           F.explode(F.sequence(F.lit(0).cast("long"), portions - 1)).alias("portion"))
    start = F.xxhash64("x")
    return dealt.select(
        CLIENT, F.pmod(F.pmod(start, F.lit(shards)) + F.col("portion"), F.lit(shards)).cast("int").alias(SHARD),
        F.xxhash64("x", "portion").alias("place"),
        (F.floor(F.col("n") / F.col("portions"))
         + (F.col("portion") < F.col("n") % F.col("portions")).cast("long")).alias("copies"), "x")


@dataclass
class Prepared:
    """Training rows written as a bucketed table."""

    spark: SparkSession
    table: str
    width: int
    shards: int
    n_rows: int
    n_clients: int
    sent: list = field(default_factory=list)

    def send(self, value: object) -> Broadcast:
        """Broadcast what the next pass needs; executors let go of what earlier passes had."""
        for old in self.sent:
            old.unpersist()
        self.sent = [self.spark.sparkContext.broadcast(value)]
        return self.sent[0]

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def __enter__(self) -> Prepared:
        return self

    def __exit__(self, *_error) -> None:
        """Forget the catalog entry; the files stay in the checkpoint folder."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def filled_shards(df: DataFrame, client: str | None = None) -> int:
    """Shards of :data:`ROWS_PER_SHARD` rows that an average client fills, at least :data:`SHARDS`."""
    clients = F.count_distinct(unit_name(client)) if client else F.lit(1)
    n_rows, n_clients = df.agg(F.count(F.lit(1)), clients).first()
    return max(SHARDS, -(-n_rows // (ROWS_PER_SHARD * max(n_clients, 1))))


def bucket_number(spark: SparkSession, shards: int) -> int:
    """The number of buckets, up to four per shard, that puts the fewest shards of a single client together."""
    hashes = spark.range(shards).select(F.hash(F.lit("0"), F.col("id").cast("int"))).toArrow().column(0).to_numpy()
    return min(range(shards, 4 * shards + 1), key=lambda n: np.bincount(hashes % n).max())


def pack_blocks(width: int) -> Callable:
    """Packs a shard's rows, in their order: client_id, unit, shard, place (the block's number), n, copies, x."""
    size = max(1, BLOCK_VALUES // width)

    def pack(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            x, _ = list_to_matrix(batch.column("x"), width)
            copies = batch.column("copies").to_numpy()
            for at in range(0, len(x), size):
                part = copies[at:at + size]
                yield pa.RecordBatch.from_pydict({
                    CLIENT: batch.column(CLIENT)[:1], UNIT: [key[0]], SHARD: [key[1]], "place": [place],
                    "n": [int(part.sum())], "copies": [part.tobytes()], "x": [x[at:at + size].tobytes()]})
                place += 1

    return pack


def prepare(df: DataFrame, x: str, width: int, client: str | None = None, shards: int | None = SHARDS,
            name: str = "train") -> Prepared:
    """Write :func:`deal_rows` in blocks, as a table whose buckets each pass reads without a shuffle.

    Without ``shards`` there are as many as the rows fill (:func:`filled_shards`).
    """
    spark = df.sparkSession
    shards = filled_shards(df, client) if shards is None else shards
    path = new_work_dir(spark, name)
    table = f"tidewatch_{name}_{path.rsplit('-', 1)[-1]}"
    dealt = deal_rows(df, x, width, client, shards).withColumn(UNIT, unit_name(CLIENT))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = bucket_number(spark, shards) if client is None else max(shards, partitions)
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000")))
    blocks = (dealt.repartition(buckets, UNIT, SHARD).sortWithinPartitions(UNIT, SHARD, "place").groupBy(UNIT, SHARD)
              .applyInArrow(pack_blocks(width), BLOCKS))
    # Readers hold whole row groups of such large values, so these are kept small.
    (blocks.write.bucketBy(buckets, UNIT, SHARD).sortBy(UNIT, SHARD, "place")
     .option("path", path).option("parquet.block.size", 16 << 20).saveAsTable(table))
    per_client = spark.table(table).groupBy(CLIENT).agg(F.sum("n").alias("n"))
    n_rows, n_clients = per_client.agg(F.sum("n"), F.count(F.lit(1))).first()
    return Prepared(spark, table, width, shards, int(n_rows or 0), int(n_clients))


def prepared(df: DataFrame | Prepared, x: str, width: int, client: str | None = None, shards: int | None = SHARDS,
             name: str = "train") -> AbstractContextManager[Prepared]:
    """:func:`prepare`, unless ``df`` is prepared already: then its owner keeps it for further steps."""
    return nullcontext(df) if isinstance(df, Prepared) else prepare(df, x, width, client, shards, name)


def dealt_vectors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors and their numbers of copies from rows of :func:`deal_rows`."""
    for batch in batches:
        yield list_to_matrix(batch.column("x"), width)[0], batch.column("copies").to_numpy()


def packed_vectors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors and their numbers of copies from the blocks of :func:`prepare`."""
    for batch in batches:
        for x, copies in zip(batch.column("x"), batch.column("copies")):
            yield np.frombuffer(x.as_buffer()).reshape(-1, width), np.frombuffer(copies.as_buffer(), np.int64)


def windows(parts: Iterator[tuple[np.ndarray, np.ndarray]], width: int, size: int) -> Iterator[np.ndarray]:
    """A shard's vectors, every copy counted, in matrices of ``size`` rows (the last may have fewer)."""
    held, n = None, 0
    for x, copies in parts:
        ends = np.cumsum(copies)
        at, total = 0, int(ends[-1]) if len(ends) else 0
        while at < total:
            take = min(size - n, total - at)
            held = np.empty((size, width)) if held is None else held
            held[n:n + take] = x[at:at + take] if total == len(x) else \
                x[np.searchsorted(ends, np.arange(at, at + take), side="right")]
            at, n = at + take, n + take
            if n == size:
                yield held
                held, n = None, 0
    if n:
        yield held[:n]


# --- models as flat states ----------------------------------------------------------------------

def flatten(arrays: list[np.ndarray]) -> np.ndarray:
    """Tensors as one vector, in order and row-major."""
    return np.concatenate([np.asarray(a, dtype=np.float64).ravel() for a in arrays])


def unflatten(flat: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    """Inverse of :func:`flatten`."""
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [part.reshape(s).copy() for part, s in zip(np.split(np.asarray(flat), ends[:-1]), shapes)]


@dataclass
class State:
    """Weights with Adam's two moments and number of steps."""

    weights: list
    m: list | None = None
    v: list | None = None
    steps: int = 0

    @classmethod
    def from_flat(cls, flat: np.ndarray, steps: int, shapes: list[tuple]) -> State:
        k, size = len(shapes), sum(int(np.prod(s)) for s in shapes)
        if len(flat) == size:  # weights without moments
            return cls(unflatten(flat, shapes))
        parts = unflatten(flat, shapes * 3)
        return cls(parts[:k], parts[k:2 * k], parts[2 * k:], int(steps))


def tensor_rows(states: DataFrame, template: Autoencoder, *columns) -> DataFrame:
    """One row per tensor (tensor, shape, values) from flat states, with the given columns beside them."""
    shapes = [w.shape for w in template.weights]
    starts = np.concatenate(([0], np.cumsum([int(np.prod(s)) for s in shapes])))
    parts = [F.struct(F.lit(t).alias("tensor"), F.array(*[F.lit(int(d)) for d in s]).alias("shape"),
                      F.slice("state", int(starts[t]) + 1, int(np.prod(s))).alias("values"))
             for t, s in enumerate(shapes)]
    return states.select(*columns, F.explode(F.array(*parts)).alias("_part")).select("*", "_part.*").drop("_part")


# --- one pass -----------------------------------------------------------------------------------

def client_seed(client: int | None) -> int:
    """A client's part of the random seeds."""
    return zlib.crc32(repr(client).encode())


def with_states(prep: Prepared, states: DataFrame | None):
    """The table's blocks grouped by client and shard, in order; a client's state, if there are any, is in each first block.

    The join uses the table's buckets, so it sends states to the rows and no row elsewhere.
    """
    rows = prep.rows()
    if states is not None:
        sent = states.select(unit_name(CLIENT).alias("to"), F.explode(F.sequence(F.lit(0), F.lit(prep.shards - 1)))
                             .alias("to_shard"), "steps", "state")
        rows = rows.join(sent, (F.col(UNIT) == F.col("to")) & (F.col(SHARD) == F.col("to_shard"))
                         & (F.col("place") == 0), "left").drop("to", "to_shard")
    return rows.sortWithinPartitions(UNIT, SHARD, "place").groupBy(UNIT, SHARD)


def run_pass(prep: Prepared, template: Autoencoder, start: State | DataFrame | None, epoch: int, batch_size: int = 256,
             seed: int = 0, shuffle: bool = True, train: bool = True, moments: bool = True, measure: bool = True,
             single: bool = False) -> DataFrame:
    """One epoch over every shard; one row per shard with rows, steps, squared error at the start and new state.

    ``start`` is one state for all clients, a table with a state per client, or
    None for fresh weights of each client's own.  Without ``train`` the pass
    only measures.  Without ``moments`` the new states are weights alone, and
    without ``measure`` there is no squared error.  ``single`` trains with
    products in single precision, about twice as fast for wide layers.
    """
    width, shapes, acts = prep.width, [w.shape for w in template.weights], list(template.activations)
    widths = list(template.widths)
    by_client = isinstance(start, DataFrame)
    shared = None if by_client else prep.send(start)
    size = batch_size * max(1, WINDOW_ROWS // batch_size)

    def train_shard(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, shard = int(key[0].as_py()) if key[0].as_py() else None, key[1].as_py()
        if by_client:
            ahead = next(batches)
            batches = chain([ahead], batches)
            state = State.from_flat(ahead.column("state")[0].values.to_numpy(), ahead.column("steps")[0].as_py(), shapes)
        else:
            state = shared.value or State(glorot_init(widths, np.random.default_rng([seed, client_seed(client)])))
        adam = Adam(state.weights, state.m, state.v, state.steps)
        weights, n, error = state.weights, 0, 0.0 if measure else None
        for number, x in enumerate(windows(packed_vectors(batches, width), width, size)):
            n += len(x)
            x = narrowed(x) if single else x
            if measure:
                error += float(row_squared_error(x, [w.astype(x.dtype, copy=False) for w in state.weights], acts).sum())
            if train:
                rng = np.random.default_rng([seed, client_seed(client), shard, epoch, number]) if shuffle else None
                weights = train_epochs(x, weights, acts, [rng], batch_size, adam)
        if n:
            yield pa.RecordBatch.from_pydict(
                {CLIENT: [client], "n_rows": [n], "steps": [adam.t], "squared_error": [error],
                 "state": [flatten([*weights, *adam.m, *adam.v] if moments else weights)]}, schema=STATE_ARROW)

    return with_states(prep, start if by_client else None).applyInArrow(train_shard, STATE_SCHEMA)


def average_states(states: DataFrame, *keys: str, by_rows: bool = True) -> DataFrame:
    """Mean state per ``keys``, by rows or plainly, with summed rows and errors."""
    weight = F.col("n_rows").cast("double") if by_rows else F.lit(1.0)
    return states.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.max("steps").alias("steps"), F.sum("squared_error").alias("squared_error"),
        vector_to_array(Summarizer.mean(array_to_vector("state"), weight)).alias("state"))


# --- training runs ------------------------------------------------------------------------------

@dataclass
class RoundRecord:
    """One round (or epoch) of training; ``loss`` is the resulting model's mean squared error over all rows."""

    round: int
    n_rows: int
    n_clients: int
    loss: float | None = None


def train_rounds(prep: Prepared, template: Autoencoder, start: list, rounds: int, local_epochs: int = 1,
                 batch_size: int = 256, shuffle: bool = True, seed: int = 0, weighted: bool = True,
                 keep_moments: bool = False, track_loss: bool = True, first_round: int = 1,
                 on_round: Callable | None = None, single: bool = False) -> tuple[list, list[RoundRecord]]:
    """Rounds of training from shared weights, merged over all clients after each; returns weights and history.

    ``weighted`` merges clients by rows, else each counts the same.
    ``keep_moments`` carries the optimiser's state into the next round.  A
    round's loss is measured while the next one starts, and by one more pass
    after the last; without ``track_loss`` it stays None.  ``on_round(round,
    weights, record_before)`` is called after each round, for checkpoints.
    ``single`` is as in :func:`run_pass`.
    """
    if prep.n_rows == 0:
        raise ValueError("no rows to train on")
    shapes = [w.shape for w in template.weights]
    state, history = State(list(start)), []
    loss = lambda squared_error: float(squared_error) / prep.n_rows
    for r in range(first_round, first_round + rounds):
        at, error = state, None
        for e in range(local_epochs):
            out = run_pass(prep, template, at, (r - 1) * local_epochs + e, batch_size, seed, shuffle,
                           moments=keep_moments or e < local_epochs - 1,
                           measure=track_loss and e == 0 and bool(history), single=single)
            if e < local_epochs - 1:
                at = materialise(average_states(out, CLIENT), "client-states")
                error = at.agg(F.sum("squared_error")).first()[0] if error is None else error
        # Averaging shards by rows and then clients by rows is one average by rows.
        merged = (average_states(out) if weighted else average_states(average_states(out, CLIENT), by_rows=False)).first()
        if history and track_loss:
            history[-1].loss = loss(merged["squared_error"] if error is None else error)
        state = State.from_flat(merged["state"], merged["steps"], shapes)
        if on_round is not None:
            on_round(r, state.weights, history[-1] if history else None)
        history.append(RoundRecord(r, prep.n_rows, prep.n_clients))
    if track_loss and history:
        out = run_pass(prep, template, state, 0, batch_size, train=False, moments=False, single=single)
        history[-1].loss = loss(out.agg(F.sum("squared_error")).first()[0])
    return state.weights, history


def train_clients(prep: Prepared, template: Autoencoder, start: State | None, epochs: int, batch_size: int = 256,
                  seed: int = 0) -> DataFrame:
    """Train every client's own model; a weights table with one row per client and tensor.

    ``n_rows`` are the client's rows and ``loss`` its model's mean squared error over them.
    """
    for e in range(epochs):
        trained = run_pass(prep, template, start, e, batch_size, seed, measure=False)
        start = materialise(average_states(trained, CLIENT), "client-states")
    measured = average_states(run_pass(prep, template, start, 0, batch_size, train=False, moments=False), CLIENT)
    return materialise(tensor_rows(
        measured, template, F.lit(template.model_id).alias("model_id"), CLIENT, "n_rows",
        (F.col("squared_error") / F.col("n_rows")).alias("loss"))
        .select("model_id", CLIENT, "tensor", "shape", "values", "n_rows", "loss"), "client-weights")


def fit_autoencoder(df: DataFrame, x: str, template: Autoencoder, epochs: int, batch_size: int = 256,
                    shuffle: bool = True, seed: int = 0, shards: int | None = None, track_loss: bool = False,
                    on_epoch: Callable | None = None, single: bool = False) -> tuple[Autoencoder, list[RoundRecord]]:
    """Train one model on the whole table: its shards are averaged after every epoch.

    Without ``shards`` there are as many as the rows fill; ``single`` is as in :func:`run_pass`.
    """
    with prepare(df, x, template.widths[0], None, shards, "fit") as prep:
        weights, history = train_rounds(prep, template, template.weights, epochs, 1, batch_size, shuffle, seed,
                                        keep_moments=True, track_loss=track_loss, on_round=on_epoch, single=single)
    return template.with_weights(weights), history


def fit_per_client(df: DataFrame | Prepared, x: str, client: str, template: Autoencoder, epochs: int = 10,
                   batch_size: int = 256, seed: int = 0, shards: int = SHARDS) -> DataFrame:
    """Train a model of its own for each client, from fresh weights; a weights table (see :func:`train_clients`)."""
    with prepared(df, x, template.widths[0], client, shards, "per_client") as prep:
        return train_clients(prep, template, None, epochs, batch_size, seed)


def local_updates(df: DataFrame, x: str, client: str, model: Autoencoder, epochs: int = 1, batch_size: int = 256,
                  seed: int = 0, shards: int = SHARDS) -> DataFrame:
    """Every client trains from the same weights on its own rows and gives only weights (see :func:`train_clients`)."""
    with prepare(df, x, model.widths[0], client, shards, "local") as prep:
        return train_clients(prep, model, State(model.weights), epochs, batch_size, seed)


def fit_federated(df: DataFrame, x: str, client: str, template: Autoencoder, rounds: int, local_epochs: int = 1,
                  batch_size: int = 256, seed: int = 0, weighted: bool = False, start_weights: list | None = None,
                  first_round: int = 1, on_round: Callable | None = None, shards: int | None = None,
                  single: bool = False) -> tuple[list, list[RoundRecord]]:
    """Federated averaging: each round every client trains from the merged weights, then they are averaged.

    ``weighted`` averages by client row counts instead of plainly.  The
    optimiser starts afresh each round.  ``shards`` and ``single`` are as in
    :func:`fit_autoencoder`.
    """
    with prepare(df, x, template.widths[0], client, shards, "federated") as prep:
        return train_rounds(prep, template, template.weights if start_weights is None else start_weights, rounds,
                            local_epochs, batch_size, seed=seed, weighted=weighted, first_round=first_round,
                            on_round=on_round, single=single)


def validation_history(train: DataFrame, validation: DataFrame, x: str, template: Autoencoder, epochs: int,
                       batch_size: int = 256, seed: int = 0,
                       shards: int | None = None) -> tuple[Autoencoder, list[tuple[int, float, float]]]:
    """Train on ``train`` and report (epoch, training loss, held-out loss) after every epoch.

    The held-out loss is one aggregate over ``validation`` per epoch, scored
    with the epoch's weights; ``validation`` should be a materialised table.
    """
    held_out: dict[int, float] = {}

    def on_epoch(epoch: int, weights: list, _before: RoundRecord | None) -> None:
        model = template.with_weights(weights)
        held_out[epoch] = validation.agg(F.avg(error_column(validation, model, x))).first()[0]

    model, history = fit_autoencoder(train, x, template, epochs, batch_size, True, seed, shards, True, on_epoch)
    return model, [(h.round, h.loss, held_out.get(h.round)) for h in history]


# --- per-client steps and errors ----------------------------------------------------------------

def client_gradient_step(df: DataFrame, x: str, client: str, model: Autoencoder, lr: float = 0.001,
                         eps: float = 1e-7, shards: int = SHARDS) -> DataFrame:
    """Every client takes one full-batch Adam step from the same weights.

    Each shard gives the *sums* of its gradients and Spark adds them up, so the
    step uses the client's exact full-batch gradient however many shards hold
    it.  On a first Adam step the bias-corrected moments are ``g`` and ``g^2``,
    so each parameter moves by ``-lr * g / (|g| + eps)``.  Returns client_id,
    tensor, n_rows and the updated values.
    """
    width, acts = model.widths[0], list(model.activations)
    start = df.sparkSession.sparkContext.broadcast([np.asarray(w) for w in model.weights])

    def shard_gradient(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0.0, 0
        for rows in windows(dealt_vectors(batches, width), width, WINDOW_ROWS):
            # gradients() averages over rows and features.
            total = total + flatten(gradients(rows, start.value, acts)[1]) * (len(rows) * width)
            n += len(rows)
        yield pa.RecordBatch.from_pydict(
            {CLIENT: [key[0].as_py()], "n_rows": [n], "steps": [1], "squared_error": [None], "state": [total]},
            schema=STATE_ARROW)

    rows = deal_rows(df, x, width, client, shards).repartition(CLIENT, SHARD).sortWithinPartitions(CLIENT, SHARD, "place")
    sums = rows.groupBy(CLIENT, SHARD).applyInArrow(shard_gradient, STATE_SCHEMA).groupBy(CLIENT).agg(
        F.sum("n_rows").alias("n_rows"), vector_to_array(Summarizer.sum(array_to_vector("state"))).alias("sums"))

    @F.arrow_udf("array<double>")
    def step(gradient: pa.Array, n_rows: pa.Array) -> pa.Array:
        weights = flatten(start.value)
        means = (np.asarray(g.values) / (n.as_py() * width) for g, n in zip(gradient, n_rows))
        return pa.array([weights - lr * g / (np.abs(g) + eps) for g in means], pa.list_(pa.float64()))

    return materialise(tensor_rows(sums.withColumn("state", step("sums", "n_rows")), model, CLIENT, "n_rows")
                       .select(CLIENT, "tensor", "n_rows", "values"))


def client_errors(df: DataFrame | Prepared, x: str, client: str, weights: DataFrame, template: Autoencoder,
                  shards: int = SHARDS) -> DataFrame:
    """Each row's reconstruction error under its own client's model, as a written table: client_id, error.

    ``weights`` is a weights table.  Rows of clients without a model are left
    out.  Rows that were prepared for training are scored where they lie.
    """
    width, shapes, acts = template.widths[0], [w.shape for w in template.weights], list(template.activations)
    # A client's tensors are one model, so this list is as short as the model has layers.
    tensors = F.sort_array(F.collect_list(F.struct("tensor", "values")))
    flat = F.flatten(F.transform(tensors, lambda t: t["values"]))
    states = weights.groupBy(CLIENT).agg(flat.alias("state")).withColumn("steps", F.lit(0).cast("long"))

    def score(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        flat = first.column("state")[0]
        if not flat.is_valid:
            return
        client, model = int(key[0].as_py()) if key[0].as_py() else None, unflatten(flat.values.to_numpy(), shapes)
        for rows in windows(packed_vectors(chain([first], batches), width), width, WINDOW_ROWS):
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(client, pa.int64()), len(rows)),
                                              pa.array(row_squared_error(rows, model, acts))], names=[CLIENT, "error"])

    with prepared(df, x, width, client, shards, "score") as prep:
        return materialise(with_states(prep, states).applyInArrow(score, "client_id long, error double"), "client-errors")
