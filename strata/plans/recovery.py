"""The clean directory rebuilt from whatever files the lake folders still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import lake
from strata.functions.text import fill_state
from strata.plans.jobs import write_silver
from strata.schemas import CLEAN_SCHEMA, PARTITION_KEY, RECORD_FIELDS
from strata.session import fresh_dir
from strata.sources.auto_records import auto_format_records
from strata.sources.listing import partition_value
from strata.tables import load_table

RECOVERED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("source_path", T.StringType()), T.StructField("copies", T.LongType())])


def newest_records(records: DataFrame) -> DataFrame:
    """For each id the record from the file changed last, and in how many places the id was found.

    records: path, format, pos, modification_time and the record fields. Equally new files rank by path,
    records of one file by place. A minimum over structs, so an id's copies are never gathered.
    """
    in_folder = (F.col("format") == "parquet") & F.col("path").rlike(f"(^|/){PARTITION_KEY}=[^/]*/")
    placed = records.where("id is not null").withColumn(PARTITION_KEY, F.when(in_folder, partition_value()).otherwise(F.col(PARTITION_KEY)))
    rank = F.struct((-F.unix_micros("modification_time")).alias("age"), "path", "pos", *[f for f in RECORD_FIELDS if f != "id"])
    newest = placed.groupBy("id").agg(F.min(rank).alias("r"), F.count("*").alias("copies"))
    fields = ["id" if f == "id" else fill_state("r.state_province").alias(f) if f == PARTITION_KEY else f"r.{f}" for f in RECORD_FIELDS]
    return newest.select(*fields, F.col("r.path").alias("source_path"), "copies")


def directory_recovery(spark: SparkSession, listing: DataFrame, root: str) -> DataFrame:
    """Recovers one record for each id from all readable files and replaces the clean layer with them.

    Below `root` it also leaves the folders `recovered` (the records with their source, which are
    returned), `unreadable` (files that their decoder rejected) and `left_out` (records without an id,
    counted for each file). Nothing is replaced until all files have been read.
    """
    records, rejected = auto_format_records(listing)
    changed = listing.select("path", F.col("modification_time").cast("timestamp").alias("modification_time"))
    lake.write_dataset(records.join(changed, "path"), f"{root}/records")
    found = lake.read_dataset(spark, f"{root}/records")
    lake.write_dataset(rejected, f"{root}/unreadable")
    lake.write_dataset(found.where("id is null").groupBy("path").agg(F.count("*").alias("records")), f"{root}/left_out")
    lake.write_dataset(newest_records(found), f"{root}/recovered")
    recovered = lake.read_dataset(spark, f"{root}/recovered", schema=RECOVERED_SCHEMA)
    write_silver(recovered, root)
    return recovered


def run_directory_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest record of each id in any lake file."""
    return directory_recovery(spark, load_table(spark, tables_dir, "layer_files"), fresh_dir(spark, "lake"))
