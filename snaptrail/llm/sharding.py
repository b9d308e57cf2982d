"""Shards by jump consistent hashing: a stable key and the number of shards decide.

No table of shards is kept. When shards are appended, rows move only into the new ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.llm.common import stored


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, by Lamping and Veach's jump consistent hash."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[active] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        inside = jump < shards
        active = active[inside]
        shard[active] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type. Missing keys share one shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards), dtype="int32")

    return jump(F.xxhash64(key))


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Adds each row's place in its shard, from 0 without gaps.

    The rows are stored once with the task that wrote them. Places then follow from counts per
    shard and task, so a shard of any size is numbered in parallel.
    """
    placed = stored(
        rows.select(
            F.struct("*").alias("row"),
            F.col(shard).alias("shard"),
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "shard-rows",
    )
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "task")
        .count()
        .withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .drop("count")
    )
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("place"))
    numbered = placed.withColumn("within", within).join(starts, ["shard", "task"])
    return numbered.select("row.*", (F.col("start") + F.col("within") - 1).alias(slot))


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, size and checksum of each document, its shard and its slot there.

    ``grown_shard`` is the shard with one more shard in use. The size is the text's UTF-8 bytes
    and one for the record's end; a missing text has no bytes. Rows with equal keys share a
    shard and get a slot each; other columns are left out.
    """
    raw = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
    )
    return number_in_shards(rows)
