"""From raw records to clean rows: schema matching, coordinate casts and the partition key.

Raw records keep every value as text. Clean rows have the same 16 fields with longitude and
latitude as DOUBLE and a NULL state_province replaced by 'UNKNOWN' (the partition key of the
clean layer; an empty string is kept and Spark stores it as the default partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.coordinates import coordinate_is_valid, strict_coordinate, parse_coordinate
from strata.functions.text import fill_state
from strata.schemas import COORDINATE_FIELDS, PARTITION_KEY, RAW_SCHEMA, RECORD_FIELDS
from strata.tables import latest_run, load_table


def enforce_schema(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Projects loose records onto the 16 record fields by name, as text.

    Extra columns are dropped and absent fields become NULL; `keep` names extra columns to carry
    in front (run_id, page, ...).
    """
    cols = set(df.columns)
    out = [F.col(k) for k in keep]
    for f in RAW_SCHEMA.fields:
        out.append(
            F.col(f.name).cast("string").alias(f.name)
            if f.name in cols
            else F.lit(None).cast("string").alias(f.name)
        )
    return df.select(*out)


def cast_coordinates(df: DataFrame, strict: bool = True) -> DataFrame:
    """Longitude and latitude text to DOUBLE. With `strict`, text that is not a decimal number
    fails the job when it runs; otherwise it becomes NULL."""
    return df.withColumns(
        {
            c: strict_coordinate(F.col(c), c) if strict else parse_coordinate(F.col(c))
            for c in COORDINATE_FIELDS
            if c in df.columns
        }
    )


def fill_partition_key(df: DataFrame) -> DataFrame:
    """NULL state_province becomes 'UNKNOWN'; nothing else changes (state is not filled)."""
    return df.withColumn(PARTITION_KEY, fill_state(F.col(PARTITION_KEY)))


def clean_records(raw: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Raw records (16 text fields) to clean rows in record-field order."""
    return fill_partition_key(cast_coordinates(enforce_schema(raw, keep), strict=strict))


def invalid_coordinate_reason(df: DataFrame) -> DataFrame:
    """Adds `reason`: 'latitude', 'longitude' or 'both' for rows with coordinate text that is
    not a number, NULL for rows that clean."""
    lat_ok = coordinate_is_valid(F.col("latitude"))
    lon_ok = coordinate_is_valid(F.col("longitude"))
    return df.withColumn(
        "reason",
        F.when(~lat_ok & ~lon_ok, F.lit("both"))
        .when(~lat_ok, F.lit("latitude"))
        .when(~lon_ok, F.lit("longitude")),
    )


def location_filter(clean: DataFrame, state_province: str, brewery_type: str) -> DataFrame:
    """Clean rows of one state_province and brewery_type, compared exactly.

    On a layer read from partitioned Parquet, the state condition becomes a partition filter
    and only that state's directory is listed and read.
    """
    return clean.where(
        (F.col(PARTITION_KEY) == F.lit(state_province))
        & (F.col("brewery_type") == F.lit(brewery_type))
    )


# ---- entry points over the input tables -------------------------------------------------


def run_cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's coordinates as doubles; fails on coordinate text that is not a number."""
    entries = latest_run(load_table(spark, tables_dir, "directory_entries"))
    # The result's own check doesn't run where nobody reads the coordinates.
    wrong = invalid_coordinate_reason(entries).where("reason is not null").select("id", "reason").first()
    if wrong is not None:
        raise ValueError(f"record {wrong['id']}: {wrong['reason']} isn't a number")
    return entries.select(
        "run_id",
        "page",
        "position",
        "id",
        strict_coordinate(F.col("latitude"), "latitude").alias("latitude"),
        strict_coordinate(F.col("longitude"), "longitude").alias("longitude"),
    )


def run_fill_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with NULL state_province replaced by 'UNKNOWN'."""
    entries = load_table(spark, tables_dir, "directory_entries")
    return entries.select(
        "run_id", "page", "position", "id", fill_state(F.col(PARTITION_KEY)).alias(PARTITION_KEY), "state"
    )


def run_enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of every page's valid response matched to the 16 fields as text."""
    from strata.sources.responses import enforce_record_schema, page_objects

    responses = load_table(spark, tables_dir, "page_responses")
    return enforce_record_schema(page_objects(responses))


__all__ = [
    "RECORD_FIELDS",
    "cast_coordinates",
    "clean_records",
    "enforce_schema",
    "fill_partition_key",
    "invalid_coordinate_reason",
    "location_filter",
]


# ---- DuckDB SQL stating the same results over the input tables, for tests

CAST_COORDINATES_SQL = r"""
SELECT run_id, page, position, id,
       CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS latitude,
       CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) AS longitude
FROM directory_entries WHERE run_id = (SELECT max(run_id) FROM directory_entries)
"""
