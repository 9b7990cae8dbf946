"""How long listings stay in the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import canonical_type
from strata.tables import load_table

#: Order of the rows that one run holds of one id.
_FIRST_SEEN = ("run_id", "fetched_at", "page", "position")


def listing_ages(entries: DataFrame) -> DataFrame:
    """id, brewery_type, age and removed for each id ever listed.

    The age counts runs from the id's first to its last, both included. An id that the latest run
    lacks is removed. The type is the one it was first listed under, trimmed and in lower case.
    """
    runs = entries.select("run_id").distinct()
    # One row per run, so one task numbers them and every task can hold them.
    numbered = runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("number"), F.max("run_id").over(Window.partitionBy()).alias("latest"))
    seen = entries.where("id is not null").select("id", "run_id", "fetched_at", "page", "position", canonical_type().alias("brewery_type"))
    # NULL comes first in the order of structs.
    ids = seen.groupBy("id").agg(F.min(F.struct(*_FIRST_SEEN, "brewery_type")).alias("first"), F.max("run_id").alias("last_run"))
    first = F.broadcast(numbered.select(F.col("run_id").alias("first_run"), F.col("number").alias("first_number")))
    last = F.broadcast(numbered.select(F.col("run_id").alias("last_run"), F.col("number").alias("last_number"), "latest"))
    return (
        ids.select("id", "last_run", F.col("first.run_id").alias("first_run"), F.col("first.brewery_type").alias("brewery_type"))
        .join(first, "first_run").join(last, "last_run")
        .select("id", "brewery_type", (F.col("last_number") - F.col("first_number") + 1).alias("age"), (F.col("last_run") < F.col("latest")).alias("removed"))
    )


def listing_survival(entries: DataFrame) -> DataFrame:
    """For each type and age at which listings were removed: how many were, how many had lasted that
    long, and the estimated share of listings that outlive the age.

    This is the Kaplan-Meier estimate: an id that is still listed counts among those at risk up to
    its present age, so young listings don't make lifetimes look short.
    """
    per_age = listing_ages(entries).groupBy("brewery_type", "age").agg(F.count("*").alias("n"), F.sum(F.col("removed").cast("long")).alias("removed"))
    # One row per type and age by now: at most as many per type as there are runs.
    by_age = Window.partitionBy("brewery_type").orderBy("age")
    older = Window.partitionBy("brewery_type").orderBy(F.desc("age"))
    lasting = per_age.withColumn("at_risk", F.sum("n").over(older)).where("removed > 0")
    steps = F.collect_list(1 - F.col("removed") / F.col("at_risk")).over(by_age)
    survival = F.aggregate(steps, F.lit(1.0), lambda product, step: product * step)
    return lasting.select("brewery_type", "age", "at_risk", "removed", survival.alias("survival"))


def run_listing_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival of listings by the type they were first listed under."""
    return listing_survival(load_table(spark, tables_dir, "directory_entries"))


LISTING_SURVIVAL_SQL = r"""
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS number FROM (SELECT DISTINCT run_id FROM directory_entries)),
seen AS (
    SELECT id, run_id, lower(regexp_replace(brewery_type, '^\s+|\s+$', '', 'g')) AS brewery_type,
        row_number() OVER (PARTITION BY id ORDER BY run_id, fetched_at, page, position, lower(regexp_replace(brewery_type, '^\s+|\s+$', '', 'g')) NULLS FIRST) AS nth
    FROM directory_entries WHERE id IS NOT NULL
),
ids AS (
    SELECT id, max(brewery_type) FILTER (WHERE nth = 1) AS brewery_type, max(number) - min(number) + 1 AS age,
        max(number) < (SELECT max(number) FROM runs) AS gone
    FROM seen JOIN runs USING (run_id) GROUP BY id
),
ages AS (
    SELECT a.brewery_type, a.age, a.removed,
        (SELECT count(*) FROM ids AS i WHERE i.brewery_type IS NOT DISTINCT FROM a.brewery_type AND i.age >= a.age) AS at_risk
    FROM (SELECT brewery_type, age, count(*) AS removed FROM ids WHERE gone GROUP BY ALL) AS a
)
SELECT brewery_type, age::INT AS age, at_risk, removed,
    product(1 - removed / at_risk) OVER (PARTITION BY brewery_type ORDER BY age) AS survival
FROM ages
"""
