"""Snapshot change tracking on Spark.

Given dated full snapshots of a keyed table, validate and deduplicate them, find new, edited
and missing records, keep a Type 2 versioned history with soft deletes, and report on it.
"""

from snaptrail.spec import CODES, CRIME, TableSpec

__all__ = ["CODES", "CRIME", "TableSpec"]
