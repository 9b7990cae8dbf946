"""One master record for each brewery, merged from all listings that describe it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import lake
from strata.functions.coordinates import parse_coordinate, strip_space
from strata.operators.entities import entity_clusters
from strata.operators.history import representative_rows
from strata.schemas import CONTENT_FIELDS, PARTITION_KEY, UNKNOWN_STATE
from strata.session import fresh_dir
from strata.tables import latest_run_id, load_table

TEXT_FIELDS = ("name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country", "phone", "website_url")
MASTER_COLUMNS = (*TEXT_FIELDS[:7], "longitude", "latitude", *TEXT_FIELDS[7:])
MASTER_SCHEMA = "master_id string, listings bigint, " + ", ".join(f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in MASTER_COLUMNS)


def merged_listings(listings: DataFrame) -> DataFrame:
    """One row for each master_id: every field from the first listing in rank order that has it.

    listings: master_id, id, first_run and the record fields. Ids rank by first_run, then by id. Fields
    are minima over structs led by the rank, so a group of any size is merged as it is shuffled.
    """
    rank = ["first_run", "id"]
    text = lambda f: F.min(F.when(F.length(strip_space(f)) > 0, F.struct(*rank, strip_space(f).alias("value"))))["value"].alias(f)
    lon, lat = parse_coordinate("longitude"), parse_coordinate("latitude")
    place = F.min(F.when(lon.isNotNull() & lat.isNotNull(), F.struct(*rank, lon.alias("lon"), lat.alias("lat")))).alias("place")
    merged = listings.groupBy("master_id").agg(F.count("*").alias("listings"), *[text(f) for f in TEXT_FIELDS], place)
    merged = merged.withColumns({"longitude": F.col("place.lon"), "latitude": F.col("place.lat"), PARTITION_KEY: F.coalesce(PARTITION_KEY, F.lit(UNKNOWN_STATE))})
    return merged.select("master_id", "listings", *MASTER_COLUMNS)


def master_directory(spark: SparkSession, entries: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """(master records, master_id of each listed id), both written below `root` and read back.

    Ids of the latest run are one brewery where they share a phone, or a name and city, over any
    number of steps.
    """
    run = latest_run_id(entries)
    rows = entries.where(F.col("id").isNotNull() & (F.col("run_id") == F.lit(run)))
    clusters = entity_clusters(rows).select("id", F.col("cluster_id").alias("master_id"))
    members, masters = f"{root}/members", f"{root}/masters"
    lake.write_dataset(clusters, members)
    member = lake.read_dataset(spark, members, schema="id string, master_id string")
    first_runs = entries.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("run_id").alias("first_run"))
    speaks = representative_rows(rows.select("run_id", "id", "fetched_at", "page", "position", *CONTENT_FIELDS))
    lake.write_dataset(merged_listings(speaks.join(member, "id").join(first_runs, "id")), masters)
    return lake.read_dataset(spark, masters, schema=MASTER_SCHEMA), member


def run_master_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master records of the latest run."""
    return master_directory(spark, load_table(spark, tables_dir, "directory_entries"), fresh_dir(spark, "masters"))[0]
