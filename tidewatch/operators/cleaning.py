"""Cleaning operators for text exports: trim, parse, fill, replace infinities, binarize labels.

Every operator is a narrow projection of built-in column expressions, so
cleaning runs in generated code next to the scan, with no shuffle and no
Python; no row is ever dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import (
    INFINITY_BOUND,
    benign_flag,
    fill_missing,
    fill_missing_label,
    finite_value,
    parse_number,
    parse_trimmed,
    replace_infinite,
    strip_spaces,
)

# The twenty flow features, in table order.
FLOW_FEATURES = [
    "flow_duration", "fwd_packets", "bwd_packets", "fwd_bytes", "bwd_bytes",
    "fwd_pkt_len_max", "fwd_pkt_len_mean", "bwd_pkt_len_max", "bwd_pkt_len_mean",
    "flow_bytes_per_s", "flow_pkts_per_s", "flow_iat_mean", "flow_iat_std", "flow_iat_max",
    "syn_flags", "ack_flags", "psh_flags", "down_up_ratio", "init_win_fwd", "idle_mean",
]

# The thirteen clinical measures, in their fixed order, and the disease label.
HEART_MEASURES = [
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal",
]
HEART_LABEL = "target"


def _q(name: str):
    """Column by exact name, even when it holds dots or spaces."""
    return F.col(f"`{name}`")


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding spaces from column names; inner spaces stay.

    Two names that become equal after stripping are a conflict and raise.
    """
    new = [c.strip(" ") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both strip to {name!r}")
        seen[name] = old
    return df.select(*[_q(o).alias(n) for o, n in zip(df.columns, new)])


def trim_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim surrounding spaces from the given text columns (all string columns by default)."""
    cols = set(cols if cols is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"])
    return df.select(*[strip_spaces(_q(c)).alias(c) if c in cols else _q(c) for c in df.columns])


def fill_missing_labels(df: DataFrame, label: str, fill: str = "0", out: str | None = None) -> DataFrame:
    """Trimmed label, with null or NaN replaced by the text ``fill``."""
    return df.withColumn(out or label, fill_missing_label(_q(label), fill))


def binarize_label(df: DataFrame, label: str, positive: str = "BENIGN", out: str | None = None) -> DataFrame:
    """1 where the trimmed label equals ``positive`` exactly (case-sensitive), else 0."""
    return df.withColumn(out or label, benign_flag(_q(label), positive))


def cast_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Read text columns as doubles; malformed text gives null, never an error."""
    cols = set(cols)
    return df.select(*[parse_number(_q(c)).alias(c) if c in cols else _q(c) for c in df.columns])


def fill_missing_values(df: DataFrame, cols: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Null or NaN doubles become ``fill``."""
    cols = set(cols)
    return df.select(*[fill_missing(_q(c), fill).alias(c) if c in cols else _q(c) for c in df.columns])


def replace_infinite_values(df: DataFrame, cols: Sequence[str], bound: float = INFINITY_BOUND) -> DataFrame:
    """+-Infinity become +-``bound``; finite values however large are kept."""
    cols = set(cols)
    return df.select(*[replace_infinite(_q(c), bound).alias(c) if c in cols else _q(c) for c in df.columns])


def clean_table(df: DataFrame, features: Sequence[str], label: str | None = None,
                positive: str = "BENIGN", keep: Sequence[str] = (),
                bound: float = INFINITY_BOUND) -> DataFrame:
    """Strip names, then parse, fill and bound features and binarize the label.

    Output: ``keep`` columns as stored, the features as finite doubles, and the
    label as a 0/1 integer when one is given.  No row is dropped.  The work is
    three narrow projections (trim, parse, finish) so that each value is
    trimmed and matched against the number pattern once; Catalyst keeps them
    apart because each stage reuses the previous one's results several times.
    """
    named = strip_column_names(df)
    feats = list(features)
    kept = [_q(k) for k in keep]
    lab = [_q(label)] if label is not None else []
    trimmed = named.select(*kept, *lab, *[strip_spaces(_q(f)).alias(f"_t{i}") for i, f in enumerate(feats)])
    parsed = trimmed.select(*kept, *lab, *[parse_trimmed(F.col(f"_t{i}")).alias(f"_p{i}") for i in range(len(feats))])
    cols = kept + [finite_value(F.col(f"_p{i}"), 0.0, bound).alias(f) for i, f in enumerate(feats)]
    if label is not None:
        cols.append(benign_flag(_q(label), positive).alias(label))
    return parsed.select(*cols)


def clean_flows(df: DataFrame, keep: Sequence[str] = ("flow_id", "sensor_id", "start_time")) -> DataFrame:
    """Raw flow records to finite double features and a benign flag ``label``."""
    return clean_table(df, FLOW_FEATURES, label="label", keep=keep)


def heart_measures_as_numbers(df: DataFrame, keep: Sequence[str] = ("record_id", "site_id"),
                              with_target: bool = False) -> DataFrame:
    """The clinical measures read as doubles (null where missing or malformed)."""
    cols = [_q(k) for k in keep] + [parse_number(_q(c)).alias(c) for c in HEART_MEASURES]
    if with_target:
        cols.append(parse_number(_q(HEART_LABEL)).alias(HEART_LABEL))
    return df.select(*cols)


def usable_heart_rows(df: DataFrame, keep: Sequence[str] = ("record_id", "site_id", "recorded_at")) -> tuple[DataFrame, DataFrame]:
    """Split clinical rows into those whose 13 measures and target all read as finite numbers, and the rest."""
    parsed = heart_measures_as_numbers(df, keep=keep, with_target=True)
    ok = F.lit(True)
    for c in HEART_MEASURES + [HEART_LABEL]:
        v = F.col(c)
        ok = ok & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    flagged = parsed.withColumn("_usable", ok)
    return flagged.filter("_usable").drop("_usable"), flagged.filter(~F.col("_usable")).drop("_usable")
