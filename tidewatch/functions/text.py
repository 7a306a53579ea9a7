"""Text-to-number expressions used to clean exported tables.

Exports carry numbers as text with padding, empty fields, junk such as
``n/a`` or ``0x1F`` and the special values ``NaN``, ``Infinity`` and
``-Infinity``.  Spark's own string-to-double cast is more lenient than the
export format (it accepts ``1d``, ``0x1p3`` or ``inf``) and, under ANSI mode,
raises on junk.  These expressions gate the cast with a strict pattern and use
``try_cast`` so that no value can fail a job, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of a number in an export: optional sign, digits with an optional
# decimal point, optional exponent; or exactly Infinity, -Infinity or NaN.
NUMBER_PATTERN = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|-Infinity|NaN)\z"

# Bound that replaces an infinite feature value (not a clamp).
INFINITY_BOUND = 1e10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def parse_number(c: Column | str) -> Column:
    """Trim spaces and read the text as a double; anything not a number gives null."""
    s = strip_spaces(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def fill_missing(c: Column | str, fill: float = 0.0) -> Column:
    """A null or NaN double becomes ``fill``; infinities and finite values are kept."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(float(fill))).otherwise(x)


def replace_infinite(c: Column | str, bound: float = INFINITY_BOUND) -> Column:
    """+Infinity becomes ``bound`` and -Infinity ``-bound``; finite values are kept."""
    x = _col(c)
    return (
        F.when(x == F.lit(float("inf")), F.lit(float(bound)))
        .when(x == F.lit(float("-inf")), F.lit(-float(bound)))
        .otherwise(x)
    )


def clean_number(c: Column | str, fill: float = 0.0, bound: float = INFINITY_BOUND) -> Column:
    """Parse, then fill missing values and replace infinities: always a finite double.

    For many columns prefer :func:`tidewatch.operators.cleaning.clean_table`,
    which parses each value once in its own projection.
    """
    return finite_value(parse_number(c), fill, bound)


def parse_trimmed(t: Column | str) -> Column:
    """Read already-trimmed text as a double; anything not a number gives null."""
    s = _col(t)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def finite_value(c: Column | str, fill: float = 0.0, bound: float = INFINITY_BOUND) -> Column:
    """One flat CASE over a parsed double: null/NaN -> fill, +-Infinity -> +-bound, else the value."""
    x = _col(c)
    return (F.when(x.isNull() | F.isnan(x), F.lit(float(fill)))
            .when(x == F.lit(float("inf")), F.lit(float(bound)))
            .when(x == F.lit(float("-inf")), F.lit(-float(bound)))
            .otherwise(x))


def benign_flag(c: Column | str, positive: str = "BENIGN") -> Column:
    """1 when the space-trimmed label equals ``positive`` exactly, else 0 (null included)."""
    return F.when(strip_spaces(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def fill_missing_label(c: Column | str, fill: str = "0") -> Column:
    """Trimmed label, with null or NaN (any letter case) replaced by the text ``fill``."""
    s = strip_spaces(c)
    return F.when(s.isNull() | (F.lower(s) == F.lit("nan")), F.lit(fill)).otherwise(s)


def value_class(c: Column | str) -> Column:
    """Classify a raw text value: null, empty, nan, pos_inf, neg_inf, not_number or valid."""
    return value_class_of_trimmed(strip_spaces(c))


def value_class_of_trimmed(t: Column | str) -> Column:
    """:func:`value_class` of text that is already trimmed of surrounding spaces."""
    s = _col(t)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s == F.lit(""), F.lit("empty"))
        .when(s == F.lit("NaN"), F.lit("nan"))
        .when(s == F.lit("Infinity"), F.lit("pos_inf"))
        .when(s == F.lit("-Infinity"), F.lit("neg_inf"))
        .when(~s.rlike(NUMBER_PATTERN), F.lit("not_number"))
        # Digits beyond the range of a double, such as 1e999, read as infinity too.
        .when(s.try_cast("double") == F.lit(float("inf")), F.lit("pos_inf"))
        .when(s.try_cast("double") == F.lit(float("-inf")), F.lit("neg_inf"))
        .otherwise(F.lit("valid"))
    )
