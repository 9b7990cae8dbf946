"""One spelling for every brewery type and place, in the clean layer and in the counts made from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import lake
from strata.functions.text import normalize_text, spelling
from strata.operators.cleaning import clean_records
from strata.schemas import CLEAN_SCHEMA, GROUP_KEYS, PARTITION_KEY, RAW_SCHEMA, RECORD_FIELDS, SUMMARY_SCHEMA, UNKNOWN_STATE
from strata.session import fresh_dir
from strata.tables import latest_run_id, load_table

SPELLINGS_SCHEMA = "field string, value string, standard string"

#: Clean rows with the values that they were served with.
STANDARD_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("served", T.StructType([T.StructField(k, T.StringType()) for k in GROUP_KEYS]))])
COUNTS_SCHEMA = T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("gold_groups", T.LongType())])


def standard_spellings(entries: DataFrame) -> DataFrame:
    """field, value and standard for every value that is to be replaced.

    Spellings that differ only by case are one name, and the one that most rows have is its standard;
    of equally frequent ones the smallest. Blank values have none (NULL), but a blank or missing state
    is called 'UNKNOWN'; its value is listed as ''. Text is only looked at once for each distinct value.
    """
    value = lambda k: F.coalesce(k, F.lit("")) if k == PARTITION_KEY else F.col(k)
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("field"), value(k).alias("value")) for k in GROUP_KEYS]))
    values = entries.select(each.alias("v")).select("v.*").where("value is not null").groupBy("field", "value").agg(F.count("*").alias("n"))
    spelt = values.withColumn("spelling", spelling("value"))
    spelt = spelt.withColumn("spelling", F.when((F.col("field") == PARTITION_KEY) & F.col("spelling").isNull(), UNKNOWN_STATE).otherwise(F.col("spelling")))
    named = spelt.withColumn("name", normalize_text("spelling"))
    votes = named.where("name is not null").groupBy("field", "name", "spelling").agg(F.sum("n").alias("n"))
    standard = votes.groupBy("field", "name").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return named.join(standard, ["field", "name"], "left").where(~F.col("value").eqNullSafe(F.col("standard"))).select("field", "value", "standard")


def with_standards(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """The rows with their values replaced, and what they were as `served`."""
    rows = rows.withColumn("served", F.struct(*GROUP_KEYS))
    for k in GROUP_KEYS:
        new = spellings.where(F.col("field") == k).select(F.col("value").alias("_value"), F.col("standard").alias("_standard"))
        old = F.coalesce(k, F.lit("")) if k == PARTITION_KEY else F.col(k)
        replaced = F.when(F.col("_value").isNotNull(), F.col("_standard")).otherwise(F.col(k))
        rows = rows.join(new, old == F.col("_value"), "left").withColumn(k, replaced).drop("_value", "_standard")
    return rows


def standardized_summary(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Replaces the clean layer with the latest run's rows in standard spellings, then the summary layer
    with their counts, and reads these back.

    `gold_groups` tells how many groups there would be without the standards. What replaced what is
    kept in the folder `spellings`. A failed step leaves its layer, and those after it, as they were.
    """
    lake.write_dataset(standard_spellings(entries), f"{root}/spellings")
    spellings = lake.read_dataset(spark, f"{root}/spellings", schema=SPELLINGS_SCHEMA)
    run = latest_run_id(entries)
    latest = entries.where(F.col("run_id") == F.lit(run)).select(*RECORD_FIELDS) if run is not None else spark.createDataFrame([], RAW_SCHEMA)
    clean = clean_records(with_standards(latest, spellings), keep=("served",)).select(*RECORD_FIELDS, "served")
    lake.write_layer(clean.hint("rebalance", PARTITION_KEY), root, "silver", partition_by=(PARTITION_KEY,))
    # Without standards a missing state is 'UNKNOWN' too.
    served = F.struct(*[F.coalesce("served.state_province", F.lit(UNKNOWN_STATE)) if k == PARTITION_KEY else F.col(f"served.{k}") for k in GROUP_KEYS])
    layer = lake.read_layer(spark, root, "silver", schema=STANDARD_SCHEMA)
    counts = layer.groupBy(*GROUP_KEYS).agg(F.count("id").alias("brewery_count"), F.countDistinct(served).alias("gold_groups"))
    lake.write_layer(counts.orderBy(F.desc("brewery_count"), *GROUP_KEYS), root, "gold")
    return lake.read_layer(spark, root, "gold", schema=COUNTS_SCHEMA)


def run_standardized_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the latest run by type and place, each in one spelling."""
    return standardized_summary(spark, load_table(spark, tables_dir, "directory_entries"), fresh_dir(spark, "lake"))
