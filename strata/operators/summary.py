"""Counts by type and location, and reports derived from them.

All of these are hash aggregations: Spark computes partial counts in every map task before the
shuffle, so a hot key (one state holding a large share of all rows) costs one partial row per
task, not one shuffled row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import fill_state
from strata.schemas import GROUP_KEYS, PARTITION_KEY
from strata.tables import first_and_last_run_ids, latest_run, load_table, two_latest_run_ids


def count_by_type_location(records: DataFrame) -> DataFrame:
    """Rows with a non-NULL id per (brewery_type, city, state_province, country).

    A NULL state_province counts as 'UNKNOWN'; other keys compare exactly with NULL as a group
    of its own; a group of only NULL ids counts 0.
    """
    return (
        records.withColumn(PARTITION_KEY, fill_state(F.col(PARTITION_KEY)))
        .groupBy(*GROUP_KEYS)
        .agg(F.count("id").alias("brewery_count"))
    )


def summary_order() -> list:
    """Count descending, ties by the four keys ascending with NULLs last."""
    return [F.col("brewery_count").desc()] + [F.col(k).asc_nulls_last() for k in GROUP_KEYS]


def order_by_count_desc(summary: DataFrame, top: int | None = None) -> DataFrame:
    """The summary in its total order; with `top`, only the first rows with their rank.

    With a limit Spark plans a TakeOrderedAndProject: each task keeps its own best rows and
    only those are merged, so no global sort or range shuffle runs.
    """
    if top is None:
        return summary.orderBy(*summary_order())
    w = Window.orderBy(*summary_order())
    best = summary.orderBy(*summary_order()).limit(top)
    return best.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", *GROUP_KEYS, "brewery_count"
    ).orderBy("rank")


def layer_row_counts(entries: DataFrame) -> DataFrame:
    """Per run: raw records, records with an id, and distinct summary groups."""
    keyed = entries.withColumn(PARTITION_KEY, fill_state(F.col(PARTITION_KEY)))
    per_group = keyed.groupBy("run_id", *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("records"), F.count("id").alias("ids")
    )
    return per_group.groupBy("run_id").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("ids").cast("bigint").alias("ids"),
        F.count(F.lit(1)).alias("groups"),
    )


def state_rollup(records: DataFrame) -> DataFrame:
    """Counts at total, country, state and city level in one result (a ROLLUP)."""
    keyed = records.withColumn(PARTITION_KEY, fill_state(F.col(PARTITION_KEY)))
    r = keyed.rollup("country", PARTITION_KEY, "city").agg(
        F.count("id").alias("brewery_count"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "city")
        .when(F.col("_g") == 1, "state")
        .when(F.col("_g") == 3, "country")
        .otherwise("total")
    )
    return r.select(level.alias("level"), "country", PARTITION_KEY, "city", "brewery_count")


def state_share_of_total(records: DataFrame) -> DataFrame:
    """Per state: count of rows with an id, share of the total and dense rank by count.

    The total and the rank run over one row per state (a small, bounded set of places), so the
    un-partitioned window and the cross-state total see only that per-state table.
    """
    per_state = records.groupBy(fill_state(F.col(PARTITION_KEY)).alias(PARTITION_KEY)).agg(
        F.count("id").alias("brewery_count")
    )
    total = F.sum("brewery_count").over(Window.partitionBy())
    rank = F.dense_rank().over(Window.orderBy(F.col("brewery_count").desc()))
    return per_state.select(
        PARTITION_KEY,
        "brewery_count",
        F.when(total != 0, F.col("brewery_count") / total).cast("double").alias("share"),
        rank.cast("int").alias("rank"),
    )


def top_cities_per_state(records: DataFrame, top: int = 3) -> DataFrame:
    """Per state, the `top` cities by count of rows with an id, ties by city (NULL last)."""
    per_city = records.groupBy(
        fill_state(F.col(PARTITION_KEY)).alias(PARTITION_KEY), "city"
    ).agg(F.count("id").alias("brewery_count"))
    w = Window.partitionBy(PARTITION_KEY).orderBy(
        F.col("brewery_count").desc(), F.col("city").asc_nulls_last()
    )
    return (
        per_city.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select(PARTITION_KEY, "rank", "city", "brewery_count")
    )


def type_mix_by_country(records: DataFrame) -> DataFrame:
    """Per (country, brewery_type): count of rows with an id and share of the country."""
    per = records.groupBy("country", "brewery_type").agg(F.count("id").alias("brewery_count"))
    total = F.sum("brewery_count").over(Window.partitionBy("country"))
    return per.select(
        "country",
        "brewery_type",
        "brewery_count",
        F.when(total != 0, F.col("brewery_count") / total).cast("double").alias("share"),
    )


def summary_diff(entries: DataFrame, older: int | None, newer: int | None) -> DataFrame:
    """Groups whose count differs between two runs (absent counts as 0)."""
    both = entries.where(F.col("run_id").isin([r for r in (older, newer) if r is not None]))
    keyed = both.withColumn(PARTITION_KEY, fill_state(F.col(PARTITION_KEY)))
    is_a = F.col("run_id") == F.lit(older) if older is not None else F.lit(False)
    is_b = F.col("run_id") == F.lit(newer) if newer is not None else F.lit(False)
    per = keyed.groupBy(*GROUP_KEYS).agg(
        F.count(F.when(is_a, F.col("id"))).alias("count_a"),
        F.count(F.when(is_b, F.col("id"))).alias("count_b"),
    )
    return per.where(F.col("count_a") != F.col("count_b")).withColumn(
        "delta", F.col("count_b") - F.col("count_a")
    )


def state_growth(entries: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Per state: distinct ids in the first and in the last run, their change and ratio."""
    runs = [r for r in (first, last) if r is not None]
    rows = entries.where(F.col("run_id").isin(runs) & F.col("id").isNotNull())
    state = fill_state(F.col(PARTITION_KEY)).alias(PARTITION_KEY)
    # Distinct (state, run, id) first, then plain counts: two hash aggregations.
    distinct_ids = rows.select(state, "run_id", "id").distinct()
    per = distinct_ids.groupBy(PARTITION_KEY).agg(
        F.count(F.when(F.col("run_id") == F.lit(first), 1)).alias("first_ids"),
        F.count(F.when(F.col("run_id") == F.lit(last), 1)).alias("last_ids"),
    )
    return per.select(
        PARTITION_KEY,
        "first_ids",
        "last_ids",
        (F.col("last_ids") - F.col("first_ids")).alias("change"),
        F.when(F.col("first_ids") != 0, F.col("last_ids") / F.col("first_ids"))
        .cast("double")
        .alias("ratio"),
    )


# ---- entry points over the input tables -------------------------------------------------


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_run(load_table(spark, tables_dir, "directory_entries"))


def run_count_by_type_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary counts over the latest run's raw records."""
    return count_by_type_location(_latest(spark, tables_dir))


def run_order_by_count_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest summary groups of the latest run, ranked in a total order."""
    return order_by_count_desc(count_by_type_location(_latest(spark, tables_dir)), top=20)


def run_layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: records, records with an id, and summary groups."""
    return layer_row_counts(load_table(spark, tables_dir, "directory_entries"))


def run_state_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's counts at total, country, state and city level."""
    return state_rollup(_latest(spark, tables_dir))


def run_state_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's per-state count, share and rank."""
    return state_share_of_total(_latest(spark, tables_dir))


def run_top_cities_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's three largest cities per state."""
    return top_cities_per_state(_latest(spark, tables_dir))


def run_type_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's brewery-type counts and shares per country."""
    return type_mix_by_country(_latest(spark, tables_dir))


def run_gold_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary groups whose count changed between the two most recent runs."""
    entries = load_table(spark, tables_dir, "directory_entries")
    older, newer = two_latest_run_ids(entries)
    return summary_diff(entries, older, newer)


def run_state_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per state in the first and the latest run."""
    entries = load_table(spark, tables_dir, "directory_entries")
    first, last = first_and_last_run_ids(entries)
    return state_growth(entries, first, last)


# ---- DuckDB SQL stating the same results over the input tables, for tests----------------------------

_LATEST = "(SELECT * FROM directory_entries WHERE run_id = (SELECT max(run_id) FROM directory_entries))"

COUNT_BY_TYPE_LOCATION_SQL = f"""
SELECT brewery_type, city, coalesce(state_province, 'UNKNOWN') AS state_province, country,
       count(id) AS brewery_count
FROM {_LATEST}
GROUP BY 1, 2, 3, 4
"""

ORDER_BY_COUNT_DESC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY brewery_count DESC, brewery_type ASC NULLS LAST,
       city ASC NULLS LAST, state_province ASC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS rank,
       brewery_type, city, state_province, country, brewery_count
FROM ({COUNT_BY_TYPE_LOCATION_SQL})
ORDER BY rank
LIMIT 20
"""

LAYER_ROW_COUNTS_SQL = """
SELECT run_id, count(*) AS records, count(id) AS ids,
       count(DISTINCT (brewery_type, city, coalesce(state_province, 'UNKNOWN'), country)) AS groups
FROM directory_entries
GROUP BY run_id
"""

STATE_ROLLUP_SQL = f"""
SELECT CASE grouping(country, s, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, s AS state_province, city, count(id) AS brewery_count
FROM (SELECT *, coalesce(state_province, 'UNKNOWN') AS s FROM {_LATEST})
GROUP BY ROLLUP (country, s, city)
"""

STATE_SHARE_OF_TOTAL_SQL = f"""
WITH per AS (
  SELECT coalesce(state_province, 'UNKNOWN') AS state_province, count(id) AS brewery_count
  FROM {_LATEST} GROUP BY 1)
SELECT state_province, brewery_count,
       CASE WHEN sum(brewery_count) OVER () = 0 THEN NULL
            ELSE CAST(brewery_count AS DOUBLE) / sum(brewery_count) OVER () END AS share,
       CAST(dense_rank() OVER (ORDER BY brewery_count DESC) AS INTEGER) AS rank
FROM per
"""

TOP_CITIES_PER_STATE_SQL = f"""
WITH per AS (
  SELECT coalesce(state_province, 'UNKNOWN') AS state_province, city, count(id) AS brewery_count
  FROM {_LATEST} GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY state_province
         ORDER BY brewery_count DESC, city ASC NULLS LAST) AS INTEGER) AS rank FROM per)
SELECT state_province, rank, city, brewery_count FROM ranked WHERE rank <= 3
"""

TYPE_MIX_BY_COUNTRY_SQL = f"""
WITH per AS (SELECT country, brewery_type, count(id) AS brewery_count FROM {_LATEST} GROUP BY 1, 2)
SELECT country, brewery_type, brewery_count,
       CASE WHEN sum(brewery_count) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE CAST(brewery_count AS DOUBLE) / sum(brewery_count) OVER (PARTITION BY country) END AS share
FROM per
"""

GOLD_SNAPSHOT_DIFF_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM directory_entries ORDER BY run_id DESC LIMIT 2),
b AS (SELECT max(run_id) AS r FROM runs),
a AS (SELECT min(run_id) AS r FROM runs WHERE run_id < (SELECT r FROM b)),
per AS (
  SELECT brewery_type, city, coalesce(state_province, 'UNKNOWN') AS state_province, country,
         count(CASE WHEN run_id = (SELECT r FROM a) THEN id END) AS count_a,
         count(CASE WHEN run_id = (SELECT r FROM b) THEN id END) AS count_b
  FROM directory_entries WHERE run_id IN (SELECT run_id FROM runs)
  GROUP BY 1, 2, 3, 4)
SELECT *, count_b - count_a AS delta FROM per WHERE count_a <> count_b
"""

STATE_GROWTH_SQL = """
WITH r AS (SELECT min(run_id) AS f, max(run_id) AS l FROM directory_entries),
d AS (
  SELECT DISTINCT coalesce(state_province, 'UNKNOWN') AS state_province, run_id, id
  FROM directory_entries WHERE id IS NOT NULL AND run_id IN ((SELECT f FROM r), (SELECT l FROM r))),
per AS (
  SELECT state_province,
         count(CASE WHEN run_id = (SELECT f FROM r) THEN 1 END) AS first_ids,
         count(CASE WHEN run_id = (SELECT l FROM r) THEN 1 END) AS last_ids
  FROM d GROUP BY 1)
SELECT state_province, first_ids, last_ids, last_ids - first_ids AS change,
       CASE WHEN first_ids = 0 THEN NULL ELSE CAST(last_ids AS DOUBLE) / first_ids END AS ratio
FROM per
"""
