"""Rendering typed values as text for reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def timestamp_text(ts: Column, sep: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only when the fraction is non-zero."""
    whole = F.date_format(ts, f"yyyy-MM-dd'{sep}'HH:mm:ss")
    micros = F.date_format(ts, f"yyyy-MM-dd'{sep}'HH:mm:ss.SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        F.date_format(ts, "SSSSSS") == "000000", whole
    ).otherwise(micros)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: booleans true/false, timestamps as above, numbers in plain form."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def long_date_text(d: Column) -> Column:
    """English month name, day without leading zero, four-digit year: ``January 2, 2024``."""
    return F.date_format(d, "MMMM d, yyyy")
