"""Inference, weight averaging and saved models against brute-force NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch import _nn
from tidewatch.operators import inference as inf
from tidewatch.operators import weights as wt
from tidewatch.sources.models import Autoencoder, new_autoencoder, read_saved_model, save_model


def _vectors(spark, n=300, d=6, seed=1, parts=3):
    rng = np.random.default_rng(seed)
    x = rng.random((n, d))
    x[5] = x[4]  # an exact repeated row
    rows = [(i, [float(v) for v in x[i]], int(i % 4)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, x array<double>, client long").repartition(parts), x


def _model(d=6, preset="tiny", seed=3) -> Autoencoder:
    return new_autoencoder("m", preset, [f"f{i}" for i in range(d)], seed)


def test_forward_matches_numpy_and_decode_after_encode(spark):
    df, x = _vectors(spark)
    m = _model()
    rng = np.random.default_rng(11)
    m = m.with_weights([rng.normal(size=w.shape) for w in m.weights])
    out = inf.reconstruct(inf.encode(df, m, "x", "code"), m, "x", "rec")
    out = inf.decode(out, m, "code", "dec")
    out = inf.reconstruction_error(out, m, "x", "err").orderBy("id").collect()
    for r in out:
        xi = x[r.id]
        code = _nn.forward(xi[None], m.weights, m.activations, 0, m.latent_index + 1)[0]
        rec = _nn.forward(xi[None], m.weights, m.activations)[0]
        assert np.allclose(r.code, code, atol=1e-12)
        assert np.allclose(r.rec, rec, atol=1e-12)
        assert np.allclose(r.dec, r.rec, atol=1e-12)
        assert r.err == pytest.approx(np.mean((xi - rec) ** 2), abs=1e-12)


def test_ragged_and_null_vectors_give_null(spark):
    m = _model(d=3)
    df = spark.createDataFrame([(1, [0.1, 0.2, 0.3]), (2, [0.1, 0.2]), (3, None), (4, [0.1, None, 0.3])],
                               "id long, x array<double>")
    got = {r.id: r.err for r in inf.reconstruction_error(df, m, "x", "err").collect()}
    assert got[1] is not None and got[2] is None and got[3] is None and got[4] is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    for preset in ("tiny", "deep_linear"):
        m = new_autoencoder("g", preset, [f"f{i}" for i in range(5)], 2)
        w = [a + rng.normal(scale=0.1, size=a.shape) for a in m.weights]
        x = rng.random((7, 5))
        _, g = _nn.gradients(x, w, m.activations)
        for t in (0, 1, len(w) - 2):
            idx = tuple(rng.integers(0, s) for s in w[t].shape)
            h = 1e-6
            wp = [a.copy() for a in w]
            wm = [a.copy() for a in w]
            wp[t][idx] += h
            wm[t][idx] -= h
            num = (_nn.gradients(x, wp, m.activations)[0] - _nn.gradients(x, wm, m.activations)[0]) / (2 * h)
            assert g[t][idx] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_average_weights_plain_and_weighted(spark):
    rows = [(0, 0, [2], [1.0, 2.0], 1), (1, 0, [2], [3.0, 6.0], 3)]
    df = spark.createDataFrame(rows, "client_id long, tensor int, shape array<int>, values array<double>, n_rows long")
    plain = wt.average_weights(df).first()
    weighted = wt.average_weights(df, weighted=True).first()
    assert plain["values"] == pytest.approx([2.0, 4.0]) and plain["n_clients"] == 2
    assert weighted["values"] == pytest.approx([2.5, 5.0]) and weighted["n_rows"] == 4


def test_save_then_load_round_trip(spark, scratch_dir):
    m = _model()
    m.scaler_min, m.scaler_max, m.threshold = [0.0] * 6, [1.0] * 6, 0.5
    save_model(spark, m, scratch_dir)
    save_model(spark, m, scratch_dir)
    back = read_saved_model(spark, scratch_dir)
    assert back.widths == m.widths and back.activations == m.activations and back.threshold == 0.5
    for a, b in zip(back.weights, m.weights):
        assert np.array_equal(a, b)


def test_cnn_matches_naive_loop(spark):
    w = inf.cnn_stand_in_weights()
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3, 64))
    df = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(3)], "id long, steps array<double>")
    udf = inf.cnn_udf(df, w)
    got = {r.id: r.s for r in df.select("id", udf(F.col("steps")).alias("s")).collect()}

    def conv(seq, k, b):
        width = k.shape[0]
        left = (width - 1) // 2
        out = np.zeros((64, k.shape[2]))
        for i in range(64):
            for j in range(width):
                p = i - left + j
                if 0 <= p < 64:
                    out[i] += seq[p] @ k[j]
        return out + b

    for i in range(3):
        seq = x[i][:, None]
        br = [np.maximum(conv(seq, w[2 * k], w[2 * k + 1]), 0) for k in range(3)]
        h = np.maximum(conv(np.concatenate(br, axis=1), w[6], w[7]), 0).reshape(-1)
        h = np.maximum(h @ w[8] + w[9], 0)
        h = np.maximum(h @ w[10] + w[11], 0)
        z = h @ w[12] + w[13]
        p = np.exp(z - z.max())
        p /= p.sum()
        assert np.allclose(got[i].probabilities, p, atol=1e-9)
        assert got[i].predicted_class == int(np.argmax(p))
