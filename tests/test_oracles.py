"""Every job whose result is also stated as DuckDB SQL matches it on the sf0.01 tables."""

from __future__ import annotations

import pytest
from tidewatch.plans import flows

_MODEL_TABLES = ["flow_records", "model_specs", "model_tensors"]
_HEART_TABLES = ["heart_records", "model_specs", "model_tensors"]


def test_percentile_jobs_match_duckdb_on_the_jobs_own_errors(spark, sf001):
    import duckdb

    errors = flows.flow_reconstruction_errors(spark, sf001).select("sensor_id", "error").toPandas()
    con = duckdb.connect()
    con.register("e", errors)
    want = con.sql("SELECT quantile_cont(error, 0.95) FROM e").fetchall()[0][0]
    assert flows.flow_error_percentile_threshold(spark, sf001).first().threshold == pytest.approx(want, abs=1e-15)
    per = dict(con.sql("SELECT coalesce(sensor_id, -1), quantile_cont(error, 0.95) FROM e GROUP BY 1").fetchall())
    got = {(r.sensor_id if r.sensor_id is not None else -1): r.threshold
           for r in flows.per_sensor_error_thresholds(spark, sf001).collect()}
    assert got.keys() == per.keys()
    for k, v in per.items():
        assert got[k] == pytest.approx(v, abs=1e-15)
