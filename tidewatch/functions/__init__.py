"""Column expressions built from ``pyspark.sql.functions`` only (JVM-side, codegen)."""

from tidewatch.functions.text import (
    NUMBER_PATTERN,
    benign_flag,
    clean_number,
    fill_missing,
    fill_missing_label,
    parse_number,
    replace_infinite,
    strip_spaces,
    value_class,
)
from tidewatch.functions.arrays import (
    flatten_image,
    minmax_scale_array,
    reshape_vector,
    scale_pixels,
    squared_error_mean,
)

__all__ = [
    "NUMBER_PATTERN",
    "benign_flag",
    "clean_number",
    "fill_missing",
    "fill_missing_label",
    "parse_number",
    "replace_infinite",
    "strip_spaces",
    "value_class",
    "flatten_image",
    "minmax_scale_array",
    "reshape_vector",
    "scale_pixels",
    "squared_error_mean",
]
