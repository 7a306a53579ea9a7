"""Array expressions: min-max scaling, image flattening and reshaping, row errors.

All are higher-order SQL functions over ``array<...>`` columns, so they run in
the JVM next to the scan and never pass through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minmax_scale_array(values: Sequence[Column], mins: Sequence[float], maxs: Sequence[float]) -> Column:
    """Array of ``(x - min) / (max - min)``, 0.5 where the bounds are equal; no clipping.

    ``mins`` and ``maxs`` are fitted statistics (one number per feature), so they
    are inlined as literals and the whole expression stays in generated code.
    """
    out = []
    for x, lo, hi in zip(values, mins, maxs):
        lo, hi = float(lo), float(hi)
        if hi == lo:
            out.append(F.lit(0.5))
        else:
            out.append((x - F.lit(lo)) / F.lit(hi - lo))
    return F.array(*out)


def scale_pixels(c: Column | str, divisor: float = 255.0) -> Column:
    """Divide every pixel of an ``array<array<int>>`` image by ``divisor``, keeping shape."""
    d = F.lit(float(divisor))
    return F.transform(_col(c), lambda row: F.transform(row, lambda p: p.cast("double") / d))


def flatten_image(c: Column | str) -> Column:
    """Concatenate the rows of an image in order: element ``w*r + c`` is pixel (r, c)."""
    return F.flatten(_col(c))


def reshape_vector(c: Column | str, height: int, width: int) -> Column:
    """Cut a vector into ``height`` rows of ``width``; null unless it has height*width values."""
    v = _col(c)
    rows = F.transform(
        F.sequence(F.lit(0), F.lit(height - 1)),
        lambda r: F.slice(v, r * F.lit(width) + F.lit(1), F.lit(width)),
    )
    return F.when(F.size(v) == F.lit(height * width), rows)


def squared_error_mean(x: Column | str, y: Column | str) -> Column:
    """Mean over positions of ``(x_i - y_i)^2`` for two equally long arrays."""
    a, b = _col(x), _col(y)
    sq = F.zip_with(a, b, lambda p, q: (p - q) * (p - q))
    return F.aggregate(sq, F.lit(0.0), lambda acc, e: acc + e) / F.size(a)
