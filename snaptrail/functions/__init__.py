"""Column-level helpers: change predicates, padded code keys and text rendering."""

from snaptrail.functions.compare import (
    NULL_BLIND,
    NULL_SAFE,
    changed,
    column_differs,
    differing_columns,
    differs_null_safe,
)
from snaptrail.functions.text import long_date_text, timestamp_text, value_text

__all__ = [
    "NULL_BLIND",
    "NULL_SAFE",
    "changed",
    "column_differs",
    "differing_columns",
    "differs_null_safe",
    "long_date_text",
    "timestamp_text",
    "value_text",
]
