"""Values at the edge of what exports hold, made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.text import parse_number, value_class
from tidewatch.plans import models


def test_text_that_ends_in_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("5\n",), ("5\r",), ("5",), (" 5 ",)], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [None, None, 5.0, 5.0]


def test_numbers_beyond_a_double_are_infinite(spark):
    df = spark.createDataFrame([("1e999",), ("-1e999",), ("1e300",), ("x",)], "v string")
    assert [r[0] for r in df.select(value_class("v")).collect()] == ["pos_inf", "neg_inf", "valid", "not_number"]


def export_lines(spark, headers, values):
    rows = [("a.csv", 1, ",".join(headers))] + [("a.csv", i + 2, ",".join(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_registering_a_version_twice_gives_the_same_registry(spark, sf0001, scratch_dir):
    once, twice = f"{scratch_dir}/once", f"{scratch_dir}/twice"
    models.register_model_version(spark, sf0001, once)
    names = ("model_specs", "model_tensors")
    assert all(spark.read.parquet(f"{once}/{n}.parquet").count() for n in names)
    models.register_model_version(spark, once, twice)
    for name in names:
        a, b = (spark.read.parquet(f"{d}/{name}.parquet") for d in (once, twice))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    merged = models.average_client_weights(spark, sf0001).select("tensor", "values")
    saved = spark.read.parquet(f"{once}/model_tensors.parquet").filter(F.col("model_id") == models.FLOW_MODEL)
    assert merged.exceptAll(saved.select("tensor", "values")).count() == 0
