"""Publishing runs only if they pass checks, so that readers never see a damaged or cut-short fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import lake
from strata.functions.coordinates import coordinate_is_valid
from strata.plans.jobs import write_silver
from strata.operators.cleaning import clean_records
from strata.schemas import COORDINATE_FIELDS, RECORD_FIELDS
from strata.session import fresh_dir
from strata.tables import load_table

#: A run needs this share, in percent, of the ids of the run that was published last.
LEAST_PERCENT = 90
CHECKS_SCHEMA = "run_id bigint, failed array<string>, served_run_id bigint, served_rows bigint, served_ids bigint"


def run_measures(entries: DataFrame) -> DataFrame:
    """What the checks need to know of each run, in one pass over its rows."""
    invalid = [~coordinate_is_valid(c) for c in COORDINATE_FIELDS]
    pages = F.countDistinct(F.when(F.col("page") >= 1, F.col("page")))
    return entries.groupBy("run_id").agg(
        F.count("*").alias("rows"), F.countDistinct("id").alias("ids"), F.max(invalid[0] | invalid[1]).alias("bad_coordinates"),
        (pages < F.max("page")).alias("page_gap"),
    )


def guarded_publication(spark: SparkSession, entries: DataFrame, root: str) -> DataFrame:
    """Judges every run that hasn't been judged before, in order, and publishes what passed.

    A run fails 'coordinates' if any isn't a number, 'page_gap' if a page is missing, and 'shrunk' if it
    has too few of the ids that the run published last had. A rejected run leaves the clean layer alone.
    Of several new runs that pass, the last one is written: it would replace the others at once. The
    results are kept in the folder `checks`, written after the layer; a job that stopped in between
    judges and publishes the same again.
    """
    known = lake.read_dataset(spark, f"{root}/checks", schema=CHECKS_SCHEMA)
    # One row for each run.
    results = [tuple(r) for r in known.orderBy("run_id").collect()]
    served = results[-1][2:] if results else (None, None, None)
    fresh = entries.where(F.col("run_id") > F.lit(results[-1][0])) if results else entries
    publish = None
    for run in run_measures(fresh).orderBy("run_id").collect():
        shrunk = served[2] is not None and 100 * run["ids"] < LEAST_PERCENT * served[2]
        failed = [name for name, bad in (("coordinates", run["bad_coordinates"]), ("page_gap", run["page_gap"]), ("shrunk", shrunk)) if bad]
        if not failed:
            publish = run["run_id"]
            served = (publish, run["rows"], run["ids"])
        results.append((run["run_id"], failed, *served))
    if publish is not None:
        write_silver(clean_records(entries.where(F.col("run_id") == F.lit(publish)).select(*RECORD_FIELDS)), root)
    lake.write_dataset(spark.createDataFrame(results, CHECKS_SCHEMA).coalesce(1), f"{root}/checks")
    return lake.read_dataset(spark, f"{root}/checks", schema=CHECKS_SCHEMA).drop("served_ids")


def run_guarded_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results of all runs, and which run readers saw after each."""
    return guarded_publication(spark, load_table(spark, tables_dir, "directory_entries"), fresh_dir(spark, "lake"))
