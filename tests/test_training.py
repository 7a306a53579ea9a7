"""Training against sequential NumPy loops, for small and large clients alike."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewatch import _nn
from tidewatch.operators import training as tr
from tidewatch.operators.inference import list_to_matrix
from tidewatch.sources.models import new_autoencoder

D = 6
MODEL = new_autoencoder("m", "tiny", [f"f{i}" for i in range(D)], 3)


def frame(spark, x, clients=None):
    clients = [i % 4 for i in range(len(x))] if clients is None else clients
    return spark.createDataFrame([([float(v) for v in row], c) for row, c in zip(x, clients)],
                                 "x array<double>, client long").repartition(3)


def vectors(n, seed=1):
    x = np.random.default_rng(seed).random((n, D))
    x[5] = x[4]
    return x


def mean_error(x, weights):
    return float(np.mean(_nn.row_squared_error(x, weights, MODEL.activations)))


def shard_rows(df, client=None, shards=1):
    """{(client, shard): rows in training order}, every copy counted."""
    out = {}
    for r in tr.deal_rows(df, "x", D, client, shards).orderBy("client_id", "shard", "place").collect():
        out.setdefault((r.client_id, r.shard), []).extend([r.x] * r.copies)
    return {k: np.array(v) for k, v in out.items()}


def expected_epoch(x, client, shard, epoch, weights, adam, window, batch):
    for number, at in enumerate(range(0, len(x), window)):
        rng = np.random.default_rng([5, tr.client_seed(client), shard, epoch, number])
        weights = _nn.train_epochs(x[at:at + window], weights, MODEL.activations, [rng], batch, adam)
    return weights


@pytest.mark.parametrize("n", [40, 1000])
def test_one_shard_trains_like_a_sequential_loop_at_every_size(spark, monkeypatch, n):
    monkeypatch.setattr(tr, "WINDOW_ROWS", 96)
    df = frame(spark, vectors(n))
    fitted, history = tr.fit_autoencoder(df, "x", MODEL, epochs=3, batch_size=32, seed=5, shards=1, track_loss=True)
    rows = shard_rows(df)[(0, 0)]
    assert len(rows) == n
    weights, adam = MODEL.weights, _nn.Adam(MODEL.weights)
    for epoch in range(3):
        weights = expected_epoch(rows, 0, 0, epoch, weights, adam, 96, 32)
        assert history[epoch].loss == pytest.approx(mean_error(rows, weights), rel=1e-9)
    for a, b in zip(fitted.weights, weights):
        assert np.allclose(a, b, atol=1e-10)
    assert history[-1].loss < mean_error(rows, MODEL.weights)


def test_shards_are_averaged_by_rows(spark):
    df = frame(spark, vectors(200))
    fitted, _ = tr.fit_autoencoder(df, "x", MODEL, epochs=1, batch_size=16, seed=5, shards=3)
    parts = shard_rows(df, shards=3)
    trained = [expected_epoch(x, 0, s, 0, MODEL.weights, _nn.Adam(MODEL.weights), tr.WINDOW_ROWS, 16)
               for (_, s), x in parts.items()]
    sizes = [len(x) for x in parts.values()]
    assert len(sizes) == 3 and sum(sizes) == 200
    for t, a in enumerate(fitted.weights):
        assert np.allclose(a, np.average([w[t] for w in trained], axis=0, weights=sizes), atol=1e-10)


def test_equal_vectors_spread_over_all_shards(spark):
    df = spark.range(10_000).select(F.array(*[F.lit(0.5)] * D).alias("x"))
    sizes = [r.n for r in tr.deal_rows(df, "x", D, shards=8).groupBy("shard").agg(F.sum("copies").alias("n")).collect()]
    assert len(sizes) == 8 and sum(sizes) == 10_000 and max(sizes) < 1.01 * min(sizes)


def test_unusable_vectors_are_left_out(spark):
    rows = [([0.1] * D, 1), (None, 1), ([0.1] * (D - 1), 1), ([None] + [0.1] * (D - 1), 2), ([0.2] * D, None)]
    df = spark.createDataFrame(rows, "x array<double>, client long")
    assert {k[0]: len(v) for k, v in shard_rows(df, "client").items()} == {1: 1, None: 1}


def test_training_does_not_depend_on_input_partitioning(spark):
    df = frame(spark, vectors(240))
    a, _ = tr.fit_autoencoder(df, "x", MODEL, epochs=2, batch_size=16, seed=9)
    b, _ = tr.fit_autoencoder(df.repartition(7), "x", MODEL, epochs=2, batch_size=16, seed=9)
    for u, v in zip(a.weights, b.weights):
        assert np.allclose(u, v, atol=1e-9)


def test_passes_read_the_table_without_a_shuffle(spark):
    with tr.prepare(frame(spark, vectors(100)), "x", D, "client", 2) as prep:
        out = tr.run_pass(prep, MODEL, tr.State(MODEL.weights), 0)
        plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("Sort ") == 1


def test_each_client_trains_its_own_model(spark):
    x = vectors(120)
    clients = [None if i % 3 == 0 else 7 if i % 3 == 1 else 8 for i in range(120)]
    df = frame(spark, x, clients)
    weights = tr.fit_per_client(df, "x", "client", MODEL, epochs=2, batch_size=16, seed=5, shards=1)
    models = {}
    for r in weights.orderBy("tensor").collect():
        models.setdefault(r.client_id, []).append(np.array(r["values"]).reshape(r["shape"]))
        assert r.n_rows == 40
    rows = shard_rows(df, "client")
    assert set(models) == {None, 7, 8}
    for client, model in models.items():
        start = _nn.glorot_init(MODEL.widths, np.random.default_rng([5, tr.client_seed(client)]))
        want, adam = start, _nn.Adam(start)
        for epoch in range(2):
            want = expected_epoch(rows[(client, 0)], client, 0, epoch, want, adam, tr.WINDOW_ROWS, 16)
        for a, b in zip(model, want):
            assert np.allclose(a, b, atol=1e-10)
    losses = {r.client_id: r.loss for r in weights.filter("tensor = 0").collect()}
    errors = tr.client_errors(df, "x", "client", weights.filter("client_id is null or client_id = 7"), MODEL)
    found = {r.client_id: (r.n, r.e) for r in errors.groupBy("client_id").agg(
        F.count("error").alias("n"), F.avg("error").alias("e")).collect()}
    assert set(found) == {None, 7}
    for client, (n, error) in found.items():
        assert n == 40 and error == pytest.approx(losses[client], rel=1e-9)
        assert error == pytest.approx(mean_error(rows[(client, 0)], models[client]), rel=1e-9)


def test_prepared_rows_serve_both_training_and_scoring(spark):
    df = frame(spark, vectors(90), [None if i % 3 == 0 else i % 3 for i in range(90)])
    with tr.prepare(df, "x", D, "client", 2) as rows:
        weights = tr.fit_per_client(rows, "x", "client", MODEL, epochs=1, batch_size=16, seed=5)
        errors = tr.client_errors(rows, "x", "client", weights, MODEL)
    apart = tr.client_errors(df, "x", "client", weights, MODEL, shards=3)
    found, want = (sorted((r.client_id or 0, r.error) for r in e.collect()) for e in (errors, apart))
    assert len(found) == 90 and np.allclose(found, want, rtol=1e-12)


def test_part_of_a_list_column_is_read_as_that_part():
    whole = pa.array([[9.0, 9.0], [1.0, 2.0], [3.0, 4.0], None, [5.0, None]], pa.list_(pa.float64()))
    m, ok = list_to_matrix(whole.slice(1, 2), 2)
    assert m.tolist() == [[1.0, 2.0], [3.0, 4.0]] and ok.all()
    m, ok = list_to_matrix(whole.slice(2), 2)
    assert m[0].tolist() == [3.0, 4.0] and ok.tolist() == [True, False, False]


@pytest.mark.parametrize("weighted", [False, True])
def test_a_federated_round_averages_local_updates(spark, weighted):
    x = vectors(100)
    df = frame(spark, x, [0 if i < 70 else 1 for i in range(100)])
    merged, history = tr.fit_federated(df, "x", "client", MODEL, rounds=1, local_epochs=2, batch_size=16, seed=5,
                                       weighted=weighted, shards=2)
    local = tr.local_updates(df, "x", "client", MODEL, epochs=2, batch_size=16, seed=5, shards=2).collect()
    for t, a in enumerate(merged):
        parts = [(np.array(r["values"]), r.n_rows if weighted else 1) for r in local if r.tensor == t]
        assert len(parts) == 2
        assert np.allclose(a.ravel(), np.average([p for p, _ in parts], axis=0, weights=[n for _, n in parts]), atol=1e-10)
    assert history[0].n_clients == 2 and history[0].n_rows == 100
    assert history[0].loss == pytest.approx(mean_error(x, merged), rel=1e-9)


def test_resumed_rounds_equal_an_uninterrupted_run(spark):
    df = frame(spark, vectors(160))
    run = lambda rounds, start=None, first=1: tr.fit_federated(
        df, "x", "client", MODEL, rounds, batch_size=16, seed=4, weighted=True, start_weights=start, first_round=first)
    whole, history = run(4)
    half, _ = run(2)
    resumed, rest = run(2, half, 3)
    for a, b in zip(whole, resumed):
        assert np.allclose(a, b, rtol=1e-9, atol=1e-12)
    assert [h.round for h in rest] == [3, 4] and history[-1].loss == pytest.approx(rest[-1].loss, rel=1e-9)


@pytest.mark.parametrize("shards", [1, 5])
def test_client_gradient_step_is_exact(spark, shards):
    x = vectors(120)
    out = {(r.client_id, r.tensor): np.array(r["values"]) for r in
           tr.client_gradient_step(frame(spark, x), "x", "client", MODEL, shards=shards).collect()}
    for c in range(4):
        _, g = _nn.gradients(x[np.arange(len(x)) % 4 == c], MODEL.weights, MODEL.activations)
        for t, (w, gt) in enumerate(zip(MODEL.weights, g)):
            assert np.allclose(out[(c, t)], (w - 0.001 * gt / (np.abs(gt) + 1e-7)).ravel(), atol=1e-11)


def test_rows_stay_in_their_buckets_when_clients_train_alone(spark):
    """Three clients, one of them null: from the second epoch on, only states are sent."""
    table = frame(spark, vectors(200), [[None, 1, 2][i % 3] for i in range(200)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # states may be too large to broadcast
    try:
        with tr.prepare(table, "x", D, "client", 3) as prep:
            states = tr.materialise(tr.average_states(tr.run_pass(prep, MODEL, None, 0), "client_id"))
            after = tr.run_pass(prep, MODEL, states, 1)
            lines = after._jdf.queryExecution().executedPlan().toString().split("\n")
            depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
            scan = next(i for i, line in enumerate(lines) if prep.table in line)
            above, least = [], depth(lines[scan])
            for line in reversed(lines[:scan]):
                if depth(line) < least:
                    above, least = [*above, line], depth(line)
            assert not [line for line in above if "Exchange" in line]
            trained = {r["client_id"]: r for r in tr.average_states(after, "client_id").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {c: r["n_rows"] for c, r in trained.items()} == {None: 67, 1: 67, 2: 66}
    assert all(r["steps"] == 2 for r in trained.values())


def test_shards_grow_with_the_rows_and_each_has_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_PER_SHARD", 25)
    with tr.prepare(frame(spark, vectors(400)), "x", D, None, None) as prep:
        assert prep.shards == 16 and prep.n_rows == 400
        files = spark.table(prep.table).select("shard", F.input_file_name().alias("file")).distinct()
        per_file = files.groupBy("file").count().agg(F.max("count")).first()[0]
    assert per_file == 1
    assert tr.filled_shards(frame(spark, vectors(400)), "client") == tr.SHARDS


def test_single_precision_trains_as_well_and_spares_large_values(spark):
    df = frame(spark, vectors(300))
    double, _ = tr.fit_autoencoder(df, "x", MODEL, epochs=2, batch_size=16, seed=5)
    single, history = tr.fit_autoencoder(df, "x", MODEL, epochs=2, batch_size=16, seed=5, single=True)
    assert all(np.allclose(a, b, atol=1e-3) for a, b in zip(double.weights, single.weights))
    assert [h.loss for h in history] == [None, None]
    assert _nn.narrowed(np.array([[1e10]])).dtype == np.float32
    assert _nn.narrowed(np.array([[1.0, -1e200]])).dtype == np.float64


def test_measuring_wide_rows_takes_little_memory():
    x = np.random.default_rng(0).random((8_192, 784))
    weights = _nn.glorot_init([784, 32, 784], np.random.default_rng(1))
    tracemalloc.start()
    try:
        error = _nn.row_squared_error(x, weights, ["relu", "sigmoid"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < x.nbytes
    assert error[-1] == pytest.approx(np.mean((x[-1:] - _nn.forward(x[-1:], weights, ["relu", "sigmoid"])) ** 2))


def test_every_round_but_the_first_measures_the_model_before_it(spark, monkeypatch):
    measured, run_pass = [], tr.run_pass
    monkeypatch.setattr(tr, "run_pass", lambda *a, **k: measured.append(k.get("measure", True)) or run_pass(*a, **k))
    x = vectors(60)
    _, history = tr.fit_federated(frame(spark, x), "x", "client", MODEL, rounds=2, batch_size=16, seed=5, shards=1)
    assert measured == [False, True, True]
    assert all(h.loss > 0 for h in history)


def test_sigmoid_is_accurate_and_finite_for_large_values():
    z = np.array([-800.0, -40.0, -1.0, 0.0, 1.0, 40.0, 800.0])
    with np.errstate(over="raise"):
        got = _nn.activate("sigmoid", z)
    np.testing.assert_allclose(got, np.exp(-np.logaddexp(0.0, -z)), rtol=1e-14, atol=1e-300)
