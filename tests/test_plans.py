"""Plan shape checks: cleaning stays in the JVM, scoring does not shuffle, scans read only needed columns."""

from __future__ import annotations

import pytest
from tidewatch.operators.cleaning import clean_flows
from tidewatch.plans import flows
from tidewatch.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_prunes_columns(spark, sf001):
    raw = read_table(spark, sf001, "flow_records")
    plan = _plan(clean_flows(raw, keep=("flow_id",)))
    assert "Python" not in plan and "Exchange" not in plan
    assert "src_ip" not in plan and "dst_port" not in plan


def test_scoring_is_a_projection_without_shuffle(spark, sf001):
    plan = _plan(flows.flow_reconstruction_errors(spark, sf001))
    assert "ArrowEvalPython" in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "src_ip" not in plan and "label" not in plan
