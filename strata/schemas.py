"""Record, clean-layer and summary-layer schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a directory record, in their published order.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

COORDINATE_FIELDS = ("longitude", "latitude")

# Record fields other than the id: the "content" compared between runs.
CONTENT_FIELDS = tuple(f for f in RECORD_FIELDS if f != "id")

# Keys of the summary layer.
GROUP_KEYS = ("brewery_type", "city", "state_province", "country")

PARTITION_KEY = "state_province"
UNKNOWN_STATE = "UNKNOWN"

LAYERS = ("bronze", "silver", "gold")

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in COORDINATE_FIELDS else T.StringType(), True)
        for f in RECORD_FIELDS
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in GROUP_KEYS]
    + [T.StructField("brewery_count", T.LongType(), True)]
)

# Columns of the raw snapshot: one record per row, kept as its JSON text.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for from_json and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
