"""The trace network: gradients against finite differences, averaging over shards, and a model that is saved and used."""

from __future__ import annotations

import numpy as np
import pytest

from tidewatch._nn import cnn_gradients, cnn_layers, cnn_shapes, conv1d_same
from tidewatch.operators import sequence_training as st
from tidewatch.operators.inference import score_cnn
from tidewatch.plans.sequences import flow_sequence_cnn_training

CLASSES = ["falling", "flat", "rising"]


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(5)
    weights = [rng.normal(0, 0.2, s) for s in cnn_shapes(8, 5)]
    x, labels = rng.normal(size=(4, 8)), np.array([0, 3, 4, 3])
    loss, grads = cnn_gradients(x, labels, weights)
    assert loss == pytest.approx(-np.log(cnn_layers(x, weights)[-1][np.arange(4), labels]).sum())
    for w, g in zip(weights, grads):
        for at in rng.choice(w.size, 3):
            place, old = np.unravel_index(at, w.shape), w.flat[at]
            ends = []
            for step in (1e-6, -1e-6):
                w[place] = old + step
                ends.append(cnn_gradients(x, labels, weights)[0])
            w[place] = old
            assert (ends[0] - ends[1]) / 2e-6 == pytest.approx(g[place], rel=1e-4, abs=1e-6)


@pytest.mark.parametrize("channels", [1, 2])
def test_convolution_equals_its_definition(channels):
    rng = np.random.default_rng(3)
    x, kernel, bias = rng.normal(size=(2, 6, channels)), rng.normal(size=(3, channels, 4)), rng.normal(size=4)
    padded = np.pad(x, ((0, 0), (1, 1), (0, 0)))
    want = [[np.einsum("wc,wcf->f", row[i:i + 3], kernel) + bias for i in range(6)] for row in padded]
    assert conv1d_same(x, kernel, bias) == pytest.approx(np.array(want))


def test_a_large_table_of_traces_keeps_many_cores_busy(spark, monkeypatch):
    """Invented traces: 40,000 of them fill three shards."""
    shards = []
    monkeypatch.setattr(st, "prepare", lambda rows, x, width, client, n, name: shards.append(n) or 1 / 0)
    rows = spark.range(40_000).selectExpr("array_repeat(0.5D, 8) steps", "'flat' name")
    with pytest.raises(ZeroDivisionError):
        st.fit_sequence_classifier(rows, "steps", "name", CLASSES, 8, 4)
    assert shards == [3]


@pytest.fixture(scope="module")
def traces(spark):
    """Invented traces of 8 steps whose class is their slope, with rows that cannot be used."""
    rng = np.random.default_rng(2)
    rows = [((np.arange(8) * (k - 1) / 2 + rng.normal(0, 0.2, 8)).tolist(), CLASSES[k]) for k in range(3) for _ in range(60)]
    return spark.createDataFrame([*rows, (None, "flat"), ([1.0], "flat"), ([None] * 8, "flat"), ([0.0] * 8, None),
                                  ([0.0] * 8, "unknown")], "steps array<double>, name string")


@pytest.mark.parametrize("rows_per_shard", [1000, 70])
def test_training_learns_and_the_saved_model_scores(spark, traces, scratch_dir, rows_per_shard):
    model, losses = st.fit_sequence_classifier(traces, "steps", "name", CLASSES, 8, 4, epochs=4, batch_size=16,
                                               rows_per_shard=rows_per_shard)
    assert losses[-1] < losses[0] / 2
    st.save_classifier(spark, model, scratch_dir)
    read = st.read_classifier(spark, scratch_dir)
    assert read.classes == CLASSES and all((a == b).all() for a, b in zip(read.weights, model.weights))
    usable = traces.filter("name in ('falling', 'flat', 'rising') and size(steps) = 8 and steps[0] is not null")
    named = score_cnn(usable, "steps", read.weights, 8).select("name", read.likeliest("probabilities").alias("found"))
    assert named.filter("name = found").count() >= 170


def test_one_shard_equals_training_on_one_machine(traces):
    model, _ = st.fit_sequence_classifier(traces, "steps", "name", CLASSES, 8, 4, epochs=1, batch_size=1000)
    weights = st.starting_weights(8, 4, 0)
    rows = [(r["steps"], CLASSES.index(r["name"])) for r in traces.collect() if r["name"] in CLASSES
            and r["steps"] and len(r["steps"]) == 8 and r["steps"][0] is not None]
    _, grads = cnn_gradients(np.array([x for x, _ in rows]), np.array([k for _, k in rows]), weights)
    for new, old, total in zip(model.weights, weights, grads):
        g = total / len(rows)  # the first step of Adam moves each value by the rate, less for gradients near zero
        sure = np.abs(g) > 1e-5
        assert new[sure] == pytest.approx((old - 0.001 * g / (np.abs(g) + 1e-7))[sure], abs=2e-6)


def test_without_rows_the_network_keeps_its_start(traces):
    model, losses = st.fit_sequence_classifier(traces.limit(0), "steps", "name", [], 8, 4)
    assert losses == [] and (model.weights[0] == st.starting_weights(8, 4, 0)[0]).all()


def test_report_of_the_traffic_classes(spark, sf0001):
    rows = flow_sequence_cnn_training(spark, sf0001, epochs=2).collect()
    total = lambda c: sum(r[c] for r in rows)
    assert total("n_test") == total("n_predicted") > 0
    assert all(r["n_correct"] <= min(r["n_test"], r["n_predicted"]) for r in rows)
    assert len({r["traffic_class"] for r in rows}) == len(rows)
