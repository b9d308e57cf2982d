"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrail.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the session's shared folder and rereads it.

    The reread table cuts the lineage: later steps scan stored rows, also after executors are
    lost, and see the same rows however often they are read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def learning_part(doc_id: Column) -> Column:
    """A stable quarter (0 to 3) per document; labels of quarter 2 are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4


class Recent:
    """What is known of strings that were asked for lately, to bound the memory for it.

    ``renew`` starts a new table once the present one has more than ``most`` strings. Those from the one
    before come back when they are asked for, and are gone when the next is started.
    """

    def __init__(self, most: int):
        self.most = most
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def renew(self) -> None:
        if len(self.known) > self.most:
            self.known, self.before = {}, self.known

    def missing(self, strings: set[str]) -> set[str]:
        """Those that are to be added to ``known``; the others are there."""
        new = strings.difference(self.known)
        again = {x: self.before[x] for x in new if x in self.before}
        self.known.update(again)
        return new.difference(again)
