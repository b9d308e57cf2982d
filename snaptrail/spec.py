"""Table descriptions: which columns form the key, which are tracked, which are carried.

Every job in the package takes a ``TableSpec`` so that the same change-tracking logic serves any
keyed table that is published as full snapshots. ``CRIME`` describes the incident register that
the bundled jobs load; ``CODES`` describes its offence-code dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}

# Bookkeeping columns of a stored version, in the order the history table keeps them.
VERSION_COLUMNS = (
    ("version_no", "bigint"),
    ("start_date", "timestamp_ntz"),
    ("end_date", "timestamp_ntz"),
    ("current_flag", "boolean"),
    ("deleted_flag", "boolean"),
    ("deleted_on", "timestamp_ntz"),
    ("dup_ver", "int"),
    ("source_filename", "string"),
)


@dataclass(frozen=True)
class TableSpec:
    """Describes a keyed table published as dated full snapshots.

    ``payload`` lists (name, type) in file order, key included. ``tracked`` columns start a new
    version when they change; all other non-key payload columns are carried along unchanged.
    ``text_limits`` holds the maximum character length of text columns.
    """

    name: str
    key: str
    payload: tuple[tuple[str, str], ...]
    tracked: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    order_column: str | None = None
    dataset_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.payload]

    @property
    def non_key(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    @property
    def carried(self) -> list[str]:
        return [c for c in self.non_key if c not in self.tracked]

    def type_of(self, column: str) -> str:
        return dict(self.payload)[column]

    def spark_type(self, column: str) -> T.DataType:
        return _TYPES[self.type_of(column)]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.payload])

    def history_columns(self) -> list[str]:
        return self.columns + [c for c, _ in VERSION_COLUMNS] + ["row_id"]

    def history_schema(self) -> T.StructType:
        fields = [T.StructField(c, _TYPES[t], True) for c, t in self.payload]
        fields += [T.StructField(c, _TYPES[t], True) for c, t in VERSION_COLUMNS]
        fields.append(T.StructField("row_id", T.LongType(), True))
        return T.StructType(fields)

    def with_tracked(self, tracked) -> "TableSpec":
        return replace(self, tracked=tuple(tracked))

    def all_columns_tracked(self) -> "TableSpec":
        return self.with_tracked(self.non_key)


# Payload of the incident register, in file order (position binds CSV fields to columns).
CRIME_PAYLOAD = (
    ("id", "bigint"),
    ("case_number", "string"),
    ("orig_date", "timestamp_ntz"),
    ("block", "string"),
    ("iucr", "string"),
    ("primary_type", "string"),
    ("description", "string"),
    ("location_description", "string"),
    ("arrest", "boolean"),
    ("domestic", "boolean"),
    ("beat", "string"),
    ("district", "string"),
    ("ward", "int"),
    ("community_area", "string"),
    ("fbi_code", "string"),
    ("x_coordinate", "int"),
    ("y_coordinate", "int"),
    ("year", "int"),
    ("updated_on", "timestamp_ntz"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("location", "string"),
)

# Columns whose edits make a new version of an incident.
CRIME_TRACKED = (
    "orig_date",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "fbi_code",
)

# Maximum character lengths of the incident register's text columns.
CRIME_TEXT_LIMITS = {
    "case_number": 10,
    "block": 50,
    "iucr": 10,
    "primary_type": 100,
    "description": 100,
    "location_description": 100,
    "beat": 10,
    "district": 5,
    "community_area": 10,
    "fbi_code": 10,
    "location": 50,
}

CRIME = TableSpec(
    name="crime",
    key="id",
    payload=CRIME_PAYLOAD,
    tracked=CRIME_TRACKED,
    text_limits=CRIME_TEXT_LIMITS,
    order_column="updated_on",
    dataset_name="crime_incidents",
)

# Offence-code dimension: code, two descriptions, class letter and an active flag.
CODES = TableSpec(
    name="offense_codes",
    key="iucr",
    payload=(
        ("iucr", "string"),
        ("primary_description", "string"),
        ("secondary_description", "string"),
        ("index_code", "string"),
        ("active", "boolean"),
    ),
    tracked=("primary_description", "secondary_description", "index_code", "active"),
    text_limits={
        "iucr": 5,
        "primary_description": 50,
        "secondary_description": 100,
        "index_code": 1,
    },
)
