"""Golden cases for text cleaning, under ANSI mode on and off."""

from __future__ import annotations

import pytest

from tidewatch.functions.text import (
    benign_flag,
    clean_number,
    fill_missing_label,
    parse_number,
    strip_spaces,
    value_class,
)
from tidewatch.operators.cleaning import clean_table, strip_column_names


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def test_strip_column_names_keeps_inner_spaces(spark):
    df = spark.createDataFrame([(1, 2)], ["  Flow Duration", " Label "])
    assert strip_column_names(df).columns == ["Flow Duration", "Label"]


def test_strip_column_names_conflict_raises(spark):
    df = spark.createDataFrame([(1, 2)], [" a", "a"])
    with pytest.raises(ValueError):
        strip_column_names(df)


def test_trim_only_spaces(spark, ansi):
    rows = _one_col(spark, [" \ta ", "   ", None]).select("i", strip_spaces("v").alias("t")).orderBy("i").collect()
    assert [r.t for r in rows] == ["\ta", "", None]


def test_parse_clean_golden(spark, ansi):
    raw = [" 2 ", "", None, "abc", "NaN", "Infinity", "-Infinity", "1e12", "0x1F", "1.2.3", "−5", "n/a", "-", "1d", ".5"]
    df = _one_col(spark, raw)
    got = {r.i: (r.p, r.c) for r in df.select("i", parse_number("v").alias("p"), clean_number("v").alias("c")).collect()}
    cleaned = [got[i][1] for i in range(len(raw))]
    assert cleaned == [2.0, 0.0, 0.0, 0.0, 0.0, 1e10, -1e10, 1e12, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5]
    parsed = [got[i][0] for i in range(len(raw))]
    assert parsed[0] == 2.0 and parsed[2] is None and parsed[3] is None and parsed[5] == float("inf")
    assert parsed[8] is None and parsed[13] is None


def test_labels_golden(spark, ansi):
    raw = ["BENIGN", " BENIGN ", "benign", "DDoS", None, "NaN", "BENIGN\t", ""]
    df = _one_col(spark, raw).select("i", benign_flag("v").alias("b"), fill_missing_label("v").alias("f"))
    got = {r.i: (r.b, r.f) for r in df.collect()}
    assert [got[i][0] for i in range(len(raw))] == [1, 1, 0, 0, 0, 0, 0, 0]
    assert [got[i][1] for i in range(len(raw))] == ["BENIGN", "BENIGN", "benign", "DDoS", "0", "0", "BENIGN\t", ""]


def test_value_classes(spark, ansi):
    raw = [None, "  ", "NaN", "Infinity", "-Infinity", "abc", " 3.5"]
    got = {r.i: r.k for r in _one_col(spark, raw).select("i", value_class("v").alias("k")).collect()}
    assert [got[i] for i in range(len(raw))] == ["null", "empty", "nan", "pos_inf", "neg_inf", "not_number", "valid"]


def test_clean_table_keeps_every_row(spark, ansi):
    df = spark.createDataFrame(
        [(1, " 1 ", " BENIGN"), (1, " 1 ", " BENIGN"), (2, "Infinity", None), (3, "junk", "DDoS")],
        ["id", " x", " Label"])
    out = clean_table(df, ["x"], label="Label", keep=["id"]).orderBy("id").collect()
    assert [(r.id, r.x, r.Label) for r in out] == [(1, 1.0, 1), (1, 1.0, 1), (2, 1e10, 0), (3, 0.0, 0)]


def test_number_parsing_matches_the_grammar_on_random_text(spark):
    import math
    import random
    import re

    grammar = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|-Infinity|NaN")
    rnd = random.Random(5)
    alphabet = list("0123456789") * 3 + list("+-.eE xd\t") + ["Infinity", "NaN", "−", "0x", "inf"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 7))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, v string") \
        .select("i", parse_number("v").alias("p"), clean_number("v").alias("c")).collect()
    got = {r.i: (r.p, r.c) for r in rows}
    for i, t in enumerate(texts):
        s = t.strip(" ")
        want = float(s.replace("Infinity", "inf")) if grammar.fullmatch(s) else None
        p, c = got[i]
        if want is None:
            assert p is None and c == 0.0, t
        elif math.isnan(want):
            assert math.isnan(p) and c == 0.0, t
        else:
            assert p == want, t
            assert c == (want if math.isfinite(want) else math.copysign(1e10, want)), t
