"""The clean layer with gaps in type and location filled from what earlier runs knew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import lake
from strata.functions.coordinates import strip_space
from strata.operators.cleaning import clean_records
from strata.schemas import CLEAN_SCHEMA, PARTITION_KEY, RECORD_FIELDS, UNKNOWN_STATE
from strata.session import fresh_dir
from strata.tables import latest_run_id, load_table

#: Fields that are filled, in table order.
FILLED = ("brewery_type", "city", "state_province", "country")

REPAIRED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("filled", T.ArrayType(T.StringType()))])


def _blank(field: str) -> Column:
    return F.coalesce(strip_space(field) == "", F.lit(True))


def last_known(earlier: DataFrame) -> DataFrame:
    """For each id the value that each field last had: from its latest run with one, there from the
    row received first. A minimum over structs, so no id's history is ever gathered."""
    order = [(-F.col("run_id")).alias("latest"), "fetched_at", "page", "position"]
    value = lambda f: F.min(F.when(~_blank(f), F.struct(*order, F.col(f).alias("value"))))["value"].alias(f"known_{f}")
    return earlier.where(F.col("id").isNotNull()).groupBy("id").agg(*[value(f) for f in FILLED])


def repaired_records(entries: DataFrame, run_id: int) -> DataFrame:
    """A run's clean rows with each NULL or blank field in FILLED taken from the same id's earlier
    runs, and the names of the fields `filled` so. A state that nobody knew becomes 'UNKNOWN'."""
    rows = entries.where(F.col("run_id") == F.lit(run_id)).select(*RECORD_FIELDS)
    gaps = rows.where(F.greatest(*[_blank(f) for f in FILLED])).select("id").distinct()
    known = last_known(entries.where(F.col("run_id") < F.lit(run_id)).join(gaps, "id", "left_semi"))
    joined = rows.join(known, "id", "left")
    fill = lambda f: _blank(f) & F.col(f"known_{f}").isNotNull()
    filled = F.array_compact(F.array(*[F.when(fill(f), F.lit(f)) for f in FILLED])).alias("filled")
    repaired = joined.select(*[F.when(fill(f), F.col(f"known_{f}")).otherwise(F.col(f)).alias(f) if f in FILLED else f for f in RECORD_FIELDS], filled)
    state = F.when(_blank(PARTITION_KEY), F.lit(UNKNOWN_STATE)).otherwise(F.col(PARTITION_KEY))
    return clean_records(repaired, keep=("filled",)).withColumn(PARTITION_KEY, state)


def clean_layer_repair(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Replaces the clean layer with the latest run's repaired rows and reads it back.

    Coordinate text of that run that isn't a number fails the job, which leaves the layer as it was.
    """
    run = latest_run_id(entries)
    if run is None:
        return spark.createDataFrame([], REPAIRED_SCHEMA)
    rows = repaired_records(entries, run).select(*RECORD_FIELDS, "filled").hint("rebalance", PARTITION_KEY)
    lake.write_layer(rows, root, "silver", partition_by=(PARTITION_KEY,))
    return lake.read_layer(spark, root, "silver", schema=REPAIRED_SCHEMA).select(*RECORD_FIELDS, "filled")


def run_clean_layer_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's clean layer, gaps filled from earlier runs."""
    return clean_layer_repair(spark, load_table(spark, tables_dir, "directory_entries"), fresh_dir(spark, "lake"))
