"""URL block lists that change over time: each capture is judged by the lists of its own day.

List changes are dated: a host is added to a list, later perhaps removed. They become intervals
of validity. A capture is blocked if an interval of its host, or of a domain above it, holds at
the time it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Captures of one host are judged in so many parts.
PARTS = 32


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port or final dot; NULL if there is none.

    An IPv6 address keeps its brackets.
    """
    pattern = r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]+\]|[^/?#:\[]+)"
    found = F.regexp_extract(url, pattern, 1)
    host = F.rtrim(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity(changes: DataFrame) -> DataFrame:
    """Intervals ``list_name``, ``host``, ``valid_from``, ``valid_to`` from dated changes.

    ``changes`` has ``list_name``, ``host``, ``changed_at`` and ``listed``. An entry holds from its
    addition until, but not at, the next change; ``valid_to`` is NULL while it holds. Of changes
    at the same moment an addition wins. Changes without host, time or direction are left out.
    """
    known = (
        changes.select("list_name", F.lower("host").alias("host"), "changed_at", "listed")
        .dropna(subset=["host", "changed_at", "listed"])
        .groupBy("list_name", "host", "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    order = Window.partitionBy("list_name", "host").orderBy("changed_at")
    return (
        known.withColumn("valid_to", F.lead("changed_at").over(order))
        .where("listed")
        .select("list_name", "host", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(
    captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """``key``, ``host``, ``fetched_at``, ``blocked`` and the sorted ``lists`` that block it.

    Hosts are matched to entries once each, however many captures they have; captures then find
    their host's intervals by an equality join and look up their own time in them. Intervals are
    sent to every part of their host's captures, so that no task has all captures of a frequent host.
    A capture without a host or time is not blocked. Other columns are left out.
    """
    rows = captures.select(
        F.col(key).alias("key"),
        "fetched_at",
        host_of(F.col(url)).alias("host"),
        F.pmod(F.xxhash64(key, url, "fetched_at"), F.lit(PARTS)).cast("int").alias("part"),
    )
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    hosts = rows.select("host").where("host is not null").distinct()
    entries = validity(changes).withColumnRenamed("host", "entry")
    spans = (
        hosts.select("host", F.explode(above).alias("entry"))
        .join(entries, "entry")
        .groupBy("host")
        .agg(F.collect_set(F.struct("list_name", "valid_from", "valid_to")).alias("spans"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    )
    holds = lambda x: (x["valid_from"] <= F.col("fetched_at")) & (
        x["valid_to"].isNull() | (F.col("fetched_at") < x["valid_to"])
    )
    active = F.transform(F.filter("spans", holds), lambda x: x["list_name"])
    judged = rows.join(spans, ["host", "part"], "left").withColumn(
        "lists", F.coalesce(F.array_sort(F.array_distinct(active)), F.array().cast("array<string>"))
    )
    return judged.select(
        F.col("key").alias(key), "host", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists"
    )
