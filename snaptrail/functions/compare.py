"""Column expressions that compare an incoming record with a stored version.

Three NULL rules coexist on purpose and must not share a helper:

* change detection (``changed``) is NULL-blind by default: a column differs only when both values
  are non-NULL and unequal, so a value going to or from NULL starts no version;
* field diffs over a record's versions treat NULL as a value of its own (``differs_null_safe``);
* representative values skip NULL (plain ``max``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_BLIND = "null_blind"
NULL_SAFE = "null_safe"


def column_differs(old: Column, new: Column, compare: str = NULL_BLIND) -> Column:
    """True when one column's value differs under the chosen NULL rule; never NULL."""
    if compare == NULL_BLIND:
        return F.coalesce(old != new, F.lit(False))
    if compare == NULL_SAFE:
        return ~old.eqNullSafe(new)
    raise ValueError(f"unknown compare mode {compare!r}")


def differs_null_safe(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def changed(old: Column, new: Column, columns, compare: str = NULL_BLIND) -> Column:
    """True when any of ``columns`` of struct ``old`` and struct ``new`` differ."""
    tests = [column_differs(old[c], new[c], compare) for c in columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def differing_columns(old: Column, new: Column, columns, compare: str) -> Column:
    """Array of the names of ``columns`` that differ, in the given order."""
    return F.array_compact(
        F.array(*[F.when(column_differs(old[c], new[c], compare), F.lit(c)) for c in columns])
    )
