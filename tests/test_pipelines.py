"""End-to-end pipelines on small made-up tables with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.plans import pipelines as pl
from tidewatch.plans.flows import flow_intrusion_classification
from tidewatch.sources.tables import read_table


def test_classify_table_one_binary_feature_gives_group_means(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, 400)
    y = np.where(x == 1, rng.random(400) < 0.7, rng.random(400) < 0.2).astype(int)
    df = spark.createDataFrame([(str(a), str(b)) for a, b in zip(x, y)], "f string, y string")
    _, scored, acc = pl.classify_table(df, ["f"], "y")
    got = {r.f: r.probability for r in scored.select("f", "probability").distinct().collect()}
    for v in (0, 1):
        assert got[float(v)] == pytest.approx(y[x == v].mean(), abs=1e-6)
    assert acc.first().n_rows == 400


def test_classify_flows_matches_the_flow_job(spark, sf001):
    raw = read_table(spark, sf001, "flow_records")
    from tidewatch.operators.cleaning import FLOW_FEATURES

    padded = raw.select(*[F.col(c).alias(" " + c) for c in FLOW_FEATURES], F.col("label").alias(" Label"))
    _, scored, acc = pl.classify_flows(padded, label="Label")
    want = flow_intrusion_classification(spark, sf001).first()
    got = acc.first()
    assert (got.n_rows, got.n_correct) == (want.n_rows, want.n_correct)
    benign = sum((r.label or "").strip(" ") == "BENIGN" for r in raw.select("label").collect())
    table = scored.select("Label", "prediction").toPandas()
    assert table["Label"].sum() == benign
    assert got.n_correct == (table["Label"] == table["prediction"]).sum() > 0.5 * len(table)


def test_detect_anomalies_flags_planted_outliers(spark):
    rng = np.random.default_rng(1)
    n = 600
    base = rng.normal(size=(n, 1)) @ np.ones((1, 5)) + 0.05 * rng.normal(size=(n, 5))
    outliers = rng.choice(n, 20, replace=False)
    base[outliers] = rng.uniform(-6, 6, size=(20, 5))
    rows = [tuple(f"{v:.6f}" for v in r) + ("DDoS" if i in set(outliers) else "BENIGN",) for i, r in enumerate(base)]
    df = spark.createDataFrame(rows, [f"f{i}" for i in range(5)] + ["Label"])
    _, flagged, summary = pl.detect_anomalies(df, preset="tiny", epochs=30, batch_size=32, seed=3)
    s = summary.first()
    assert s.n_rows == n and s.n_flagged <= n - 1 - int(np.floor(0.95 * (n - 1)))
    caught = flagged.filter((F.col("flag") == 1) & (F.col("Label") == 0)).count()
    assert caught >= 10


def test_train_and_save_then_evaluate(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [(int(i % 3),) + tuple(float(v) for v in rng.random(4)) + (float(i % 2),) for i in range(300)]
    df = spark.createDataFrame(rows, "site long, a double, b double, c double, d double, target double")
    model, hist = pl.train_and_save(df, scratch_dir, client="site", preset="tiny", rounds=2,
                                    features=["a", "b", "c", "d", "target"])
    assert [h.round for h in hist] == [1, 2] and hist[-1].n_clients == 3
    scored, summary = pl.evaluate_saved(df.select(*[F.col(c).cast("string") for c in df.columns]), f"{scratch_dir}/merged",
                                        label="target", threshold=0.1)
    s = summary.first()
    assert s.n_rows == 300 and s.mean_error == pytest.approx(hist[-1].loss, rel=1e-9)


def test_compress_images_round_trip_shapes(spark):
    rng = np.random.default_rng(4)
    imgs = [(i, [[int(v) for v in row] for row in rng.integers(0, 256, (8, 8))]) for i in range(60)]
    df = spark.createDataFrame(imgs, "image_id long, pixels array<array<int>>")
    train, test = df.filter("image_id % 5 != 0"), df.filter("image_id % 5 = 0")
    _, history, out = pl.compress_images(train, test, "pixels", "image_id", side=8, epochs=2, batch_size=16)
    assert [h[0] for h in history] == [1, 2] and all(h[2] is not None for h in history)
    rows = out.collect()
    assert len(rows) == 12
    assert all(len(r.reconstruction) == 8 and all(len(x) == 8 for x in r.reconstruction) for r in rows)
    assert all(0 < v < 1 for r in rows for x in r.reconstruction for v in x)
    pixels = {i: np.array(image) / 255 for i, image in imgs}
    assert all(r.error == pytest.approx(((pixels[r.image_id] - np.array(r.reconstruction)) ** 2).mean()) for r in rows)
