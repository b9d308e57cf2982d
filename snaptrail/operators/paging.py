"""Paging over a totally ordered report: consecutive pages neither repeat nor lose a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.operators.history import placed

PAGE_ROWS = 100


def page(df: DataFrame, order, limit: int = PAGE_ROWS, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` … ``offset + limit`` of ``df`` in ``order`` (a total order).

    Plans as a top-k (TakeOrderedAndProject), so only ``offset + limit`` rows per partition reach
    the final merge.
    """
    limit = max(0, int(limit))
    offset = max(0, int(offset))
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def page_offset(page_no: int, limit: int = PAGE_ROWS) -> int:
    return max(0, (int(page_no) - 1) * limit)


def page_count(df: DataFrame, size: int = PAGE_ROWS) -> DataFrame:
    """One row: the number of rows and of ``size``-row pages they fill (0 for no rows)."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("total_rows"), F.ceil(n / F.lit(size)).cast("bigint").alias("pages"))


class SortedPages:
    """A report written once in a total order, from which any page is read without those before it.

    The rows are sorted into ranges, one file or more each. Only the ranges' row counts come to the
    driver; they tell which ranges, and which places in them, hold a page.
    """

    def __init__(self, df: DataFrame, order, path: str):
        placed(df.orderBy(*order)).write.parquet(path)
        self.rows = df.sparkSession.read.parquet(path)
        counts = self.rows.groupBy("_task").agg(F.count("*"), F.min("_place")).collect()
        self.ranges = sorted(map(tuple, counts))
        self.total = sum(count for _, count, _ in self.ranges)

    def page(self, number: int, size: int = PAGE_ROWS) -> DataFrame:
        """The rows of a page, counted from 1; none if there is no such page."""
        wanted, before = F.lit(False), page_offset(number, size)
        left = size
        for task, count, first in self.ranges:
            if before < count and left > 0:
                taken = min(count - before, left)
                here = F.col("_place").between(first + before, first + before + taken - 1)
                wanted |= (F.col("_task") == task) & here
                left -= taken
            before = max(0, before - count)
        return self.rows.where(wanted).drop("_task", "_place")

    def last_page(self, size: int = PAGE_ROWS) -> DataFrame:
        return self.page(-(-self.total // size) or 1, size)
