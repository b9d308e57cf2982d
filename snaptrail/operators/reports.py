"""Reports on a versioned history: which records were edited, how, and in which fields.

All reports group by key over the whole history; nothing is collected to the driver. Paging
is a separate step (``snaptrail.operators.paging``) applied to a report's totally ordered
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrail.functions.text import value_text
from snaptrail.spec import TableSpec

# Columns whose largest value the change list shows for each edited record.
CHANGE_LIST_VALUES = (
    "case_number",
    "orig_date",
    "block",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "updated_on",
)


def version_counts(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys with more than one version and their number of versions."""
    return (
        history.groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def multi_version_rows(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version, unchanged, of the keys that have two or more versions."""
    return history.join(version_counts(history, spec).select(spec.key), spec.key, "left_semi")


def _multi_valued(c: str) -> F.Column:
    """True when column ``c`` takes more than one value over a group, NULL counting as a value."""
    col = F.col(c)
    return (F.min(col) != F.max(col)) | (
        (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
    )


def diff_fields(columns) -> F.Column:
    """Aggregate: names of ``columns`` that take several values in the group, in order."""
    return F.array_compact(F.array(*[F.when(_multi_valued(c), F.lit(c)) for c in columns]))


def change_list(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key with several versions: largest values, number of versions, differing fields.

    The representative values are the largest non-NULL value of each column over the key's
    versions, not the latest. ``diff_fields`` covers the payload columns other than the key and
    ``location``, in payload order.
    """
    compared = [c for c in spec.non_key if c != "location"]
    return (
        versions.groupBy(spec.key)
        .agg(
            *[F.max(c).alias(c) for c in CHANGE_LIST_VALUES],
            F.count(F.lit(1)).alias("change_count"),
            diff_fields(compared).alias("diff_fields"),
        )
        .where(F.col("change_count") > 1)
        .withColumn("code_changed", F.array_contains("diff_fields", "iucr"))
    )


# History columns that the grouped export leaves out.
GROUPED_SKIP = ("id", "start_date", "end_date", "current_flag", "dup_ver", "source_filename")


def grouped_columns(spec: TableSpec) -> list[str]:
    return ["row_id", "deleted_flag", "deleted_on"] + [
        c for c in spec.non_key if c not in GROUPED_SKIP
    ]


def _field_getter(name: str):
    return lambda v: v[name]


def grouped_changes(
    history: DataFrame, spec: TableSpec, order=("start_date", "version_no")
) -> DataFrame:
    """Per key with several versions, one array per column, aligned by version start time.

    NULL values stay in the arrays as elements, so position k is the same version everywhere.
    ``order`` lists the columns that order a key's versions.
    """
    cols = grouped_columns(spec)
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.array_sort(F.collect_list(F.struct(*keys, *cols)))
    return (
        history.groupBy(spec.key)
        .agg(packed.alias("_v"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(spec.key, *[F.transform("_v", _field_getter(c)).alias(c) for c in cols])
    )


def field_matrix(
    rows: DataFrame, spec: TableSpec, fields, position_col: str = "position"
) -> DataFrame:
    """One row per input row and field: the field's value as text and whether it changed.

    ``changed`` is true when the field takes more than one value over the key's rows, NULL
    counting as a value. It is found before rows are split into fields, so each row is sorted once.
    """
    schema = rows.schema
    texts = {f"_f{i}": f for i, f in enumerate(fields)}
    wide = rows.select(
        spec.key,
        position_col,
        *[value_text(F.col(f), schema[f].dataType).alias(t) for t, f in texts.items()],
    )
    per_key = Window.partitionBy(spec.key)

    def changed(text: str) -> F.Column:
        known = F.count(text).over(per_key)
        some_missing = (known > 0) & (known < F.count(F.lit(1)).over(per_key))
        differ = F.min(text).over(per_key) != F.max(text).over(per_key)
        return F.coalesce(differ | some_missing, F.lit(False))

    flagged = wide.withColumns({f"{t}_changed": changed(t) for t in texts})
    members = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(t).alias("value"),
            F.col(f"{t}_changed").alias("changed"),
        )
        for t, f in texts.items()
    ]
    return flagged.select(spec.key, position_col, F.inline(F.array(*members)))


def display_projection(versions: DataFrame, labels: dict[str, str]) -> DataFrame:
    """The columns of ``versions`` that ``labels`` names, under their labels, in its order."""
    return versions.select(*[F.col(c).alias(label) for c, label in labels.items()])


def field_version_matrix(
    versions: DataFrame, spec: TableSpec, fields, order=("start_date", "version_no")
) -> DataFrame:
    """One row per key and field: the field's values over the key's versions, as text.

    ``values`` follows the version order given by ``order`` and keeps NULLs as elements;
    ``changed`` is true when the field takes more than one value, NULL counting as one.
    """
    schema = versions.schema
    keys = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    long = versions.select(
        spec.key,
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        value_text(F.col(f), schema[f].dataType).alias("value"),
                    )
                    for f in fields
                ]
            )
        ).alias("_f"),
    )
    order_keys = [F.col(f"_o{i}") for i in range(len(order))]
    ordered = F.array_sort(
        F.collect_list(F.struct(*order_keys, F.col("_f.value").alias("value")))
    )
    grouped = long.groupBy(spec.key, F.col("_f.field").alias("field")).agg(
        ordered.alias("_v"),
        (
            (F.min("_f.value") != F.max("_f.value"))
            | ((F.count("_f.value") > 0) & (F.count("_f.value") < F.count(F.lit(1))))
        ).alias("_changed"),
    )
    return grouped.select(
        spec.key,
        "field",
        F.transform("_v", _field_getter("value")).alias("values"),
        F.coalesce(F.col("_changed"), F.lit(False)).alias("changed"),
    )
