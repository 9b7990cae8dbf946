"""Data-quality reports over the raw history: completeness, formats, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.coordinates import parse_coordinate, strip_space
from strata.functions.text import canonical_type, fill_state, phone_digits
from strata.schemas import CONTENT_FIELDS, PARTITION_KEY, RECORD_FIELDS
from strata.tables import latest_run, load_table

LATE_AFTER_SECONDS = 6 * 3600


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (strip_space(F.col(c)) != "")


def address_completeness(records: DataFrame) -> DataFrame:
    """Per state: rows and the share with a usable address, postal code, phone and website."""
    shares = {
        "address_share": "address_1",
        "postal_share": "postal_code",
        "phone_share": "phone",
        "website_share": "website_url",
    }
    return records.groupBy(fill_state().alias(PARTITION_KEY)).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(_present(c).cast("double")).alias(name) for name, c in shares.items()],
    )


def coordinate_quality(entries: DataFrame) -> DataFrame:
    """Per run and state: rows with usable, missing, unparseable and out-of-range coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    plat, plon = parse_coordinate(lat), parse_coordinate(lon)
    lat_missing, lon_missing = lat.isNull(), lon.isNull()
    lat_bad, lon_bad = lat.isNotNull() & plat.isNull(), lon.isNotNull() & plon.isNull()
    lat_out = plat.isNotNull() & ((plat < -90) | (plat > 90))
    lon_out = plon.isNotNull() & ((plon < -180) | (plon > 180))
    usable = plat.isNotNull() & plon.isNotNull() & ~lat_out & ~lon_out
    return entries.groupBy("run_id", fill_state().alias(PARTITION_KEY)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(lat_missing | lon_missing, 1)).alias("missing"),
        F.count(F.when(lat_bad | lon_bad, 1)).alias("bad"),
        F.count(F.when(lat_out | lon_out, 1)).alias("out_of_range"),
    )


def phone_format(records: DataFrame) -> DataFrame:
    """Per country: phones missing, of ten digits, or of another length once formatting is
    removed."""
    d = phone_digits()
    missing = F.col("phone").isNull() | (d == "")
    ten = ~missing & (F.length(d) == 10)
    return records.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(ten, 1)).alias("ten_digits"),
        F.count(F.when(~missing & ~ten, 1)).alias("other"),
    )


def long_values(entries: DataFrame, limit: int = 1000) -> DataFrame:
    """One row per record field longer than `limit` characters (code points)."""
    too_long = None
    for f in RECORD_FIELDS:
        cond = F.length(f) > limit
        too_long = cond if too_long is None else (too_long | cond)
    cells = F.array(
        *[F.struct(F.lit(f).alias("field"), F.length(f).cast("int").alias("length")) for f in RECORD_FIELDS]
    )
    return (
        entries.where(too_long)
        .select("run_id", "page", "position", "id", F.explode(cells).alias("c"))
        .where(F.col("c.length") > limit)
        .select("run_id", "page", "position", "id", "c.field", "c.length")
    )


def type_spelling_variants(entries: DataFrame) -> DataFrame:
    """Distinct raw brewery_type values with their canonical form and counts."""
    per = (
        entries.where(F.col("brewery_type").isNotNull())
        .groupBy(F.col("brewery_type").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_type(F.col("variant")))
    )
    # One row per distinct spelling: a small table, counted per canonical form.
    return per.select(
        "canonical",
        "variant",
        "rows",
        F.count(F.lit(1)).over(Window.partitionBy("canonical")).alias("variants_in_group"),
    )


def country_state_conflicts(entries: DataFrame) -> DataFrame:
    """state_province values seen with two or more countries, and their rows."""
    rows = entries.where(F.col(PARTITION_KEY).isNotNull() & F.col("country").isNotNull())
    per = rows.groupBy(PARTITION_KEY).agg(
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.where(F.size("countries") >= 2)


def duplicate_ids(entries: DataFrame) -> DataFrame:
    """Per (run_id, id) served more than once: rows, pages, exact repeats and variants.

    Identical rows are first folded into one counted row, so a record repeated many times
    costs one shuffled row per map task.
    """
    all_cols = [c for c in entries.columns]
    folded = (
        entries.where(F.col("id").isNotNull())
        .groupBy(*all_cols)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per = folded.groupBy("run_id", "id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sort_array(F.collect_set("page")).alias("pages"),
        F.countDistinct(F.struct(*CONTENT_FIELDS)).alias("variants"),
    )
    return per.where(F.col("rows") >= 2).select(
        "run_id",
        "id",
        "rows",
        "pages",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "variants",
    )


def late_records(entries: DataFrame, runs: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows received more than `after_seconds` after their run started.

    The run table holds one row per daily run, so it is broadcast to every task.
    """
    starts = F.broadcast(runs.select("run_id", "started_at"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    return (
        entries.join(starts, "run_id")
        .where(F.unix_micros("fetched_at") > F.unix_micros("started_at") + F.lit(after_seconds * 1_000_000))
        .select(
            "run_id",
            "id",
            "page",
            "position",
            "fetched_at",
            F.floor(delay).cast("bigint").alias("delay_seconds"),
        )
    )


# ---- entry points over the input tables ---------------------------------------------------


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "directory_entries")


def run_address_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of usable address fields per state in the latest run."""
    return address_completeness(latest_run(_entries(spark, tables_dir)))


def run_coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, missing, unparseable and out-of-range coordinates per run and state."""
    return coordinate_quality(_entries(spark, tables_dir))


def run_phone_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone number formats per country in the latest run."""
    return phone_format(latest_run(_entries(spark, tables_dir)))


def run_long_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields longer than 1,000 characters."""
    return long_values(_entries(spark, tables_dir))


def run_type_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """brewery_type spellings grouped by their canonical form."""
    return type_spelling_variants(_entries(spark, tables_dir))


def run_country_state_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """state_province values seen under more than one country."""
    return country_state_conflicts(_entries(spark, tables_dir))


def run_duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids served more than once within a run."""
    return duplicate_ids(_entries(spark, tables_dir))


def run_late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received more than six hours after their run started."""
    return late_records(_entries(spark, tables_dir), load_table(spark, tables_dir, "refresh_runs"))


# ---- DuckDB SQL stating the same results over the input tables, for tests----------------------------

_LATEST = "(SELECT * FROM directory_entries WHERE run_id = (SELECT max(run_id) FROM directory_entries))"


def _present_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '' THEN 1.0 ELSE 0.0 END"


ADDRESS_COMPLETENESS_SQL = f"""
SELECT coalesce(state_province, 'UNKNOWN') AS state_province, count(*) AS rows,
       avg({_present_sql('address_1')}) AS address_share,
       avg({_present_sql('postal_code')}) AS postal_share,
       avg({_present_sql('phone')}) AS phone_share,
       avg({_present_sql('website_url')}) AS website_share
FROM {_LATEST} GROUP BY 1
"""

PHONE_FORMAT_CHECK_SQL = f"""
WITH d AS (SELECT country, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM {_LATEST})
SELECT country, count(*) AS rows,
       count(CASE WHEN phone IS NULL OR digits = '' THEN 1 END) AS missing,
       count(CASE WHEN phone IS NOT NULL AND length(digits) = 10 THEN 1 END) AS ten_digits,
       count(CASE WHEN phone IS NOT NULL AND digits <> '' AND length(digits) <> 10 THEN 1 END) AS other
FROM d GROUP BY 1
"""

TYPE_SPELLING_VARIANTS_SQL = """
WITH per AS (
  SELECT brewery_type AS variant, count(*) AS rows,
         lower(regexp_replace(brewery_type, '^\\s+|\\s+$', '', 'g')) AS canonical
  FROM directory_entries WHERE brewery_type IS NOT NULL GROUP BY 1)
SELECT canonical, variant, rows, count(*) OVER (PARTITION BY canonical) AS variants_in_group FROM per
"""

LATE_RECORD_REPORT_SQL = """
SELECT e.run_id, e.id, e.page, e.position, e.fetched_at,
       CAST(floor((epoch_us(e.fetched_at) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM directory_entries e JOIN refresh_runs r USING (run_id)
WHERE epoch_us(e.fetched_at) > epoch_us(r.started_at) + CAST(21600000000 AS BIGINT)
"""

FILL_PARTITION_KEY_SQL = """
SELECT run_id, page, position, id, coalesce(state_province, 'UNKNOWN') AS state_province, state
FROM directory_entries
"""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parsed_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN CAST({t} AS DOUBLE) END"


COORDINATE_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT run_id, coalesce(state_province, 'UNKNOWN') AS state_province, latitude, longitude,
         {_parsed_sql('latitude')} AS plat, {_parsed_sql('longitude')} AS plon
  FROM directory_entries)
SELECT run_id, state_province, count(*) AS rows,
       count(CASE WHEN plat IS NOT NULL AND plon IS NOT NULL AND plat BETWEEN -90 AND 90 AND plon BETWEEN -180 AND 180 THEN 1 END) AS usable,
       count(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 END) AS missing,
       count(CASE WHEN (latitude IS NOT NULL AND plat IS NULL) OR (longitude IS NOT NULL AND plon IS NULL) THEN 1 END) AS bad,
       count(CASE WHEN (plat IS NOT NULL AND (plat < -90 OR plat > 90)) OR (plon IS NOT NULL AND (plon < -180 OR plon > 180)) THEN 1 END) AS out_of_range
FROM p GROUP BY 1, 2
"""

COUNTRY_STATE_CONFLICTS_SQL = """
SELECT state_province, list_sort(list(DISTINCT country)) AS countries, count(*) AS rows
FROM directory_entries WHERE state_province IS NOT NULL AND country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""

LONG_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT run_id, page, position, id, '{f}' AS field, CAST(length({f}) AS INTEGER) AS length "
    f"FROM directory_entries WHERE length({f}) > 1000"
    for f in RECORD_FIELDS
)

DUPLICATE_ID_REPORT_SQL = """
SELECT run_id, id, count(*) AS rows, list_sort(list(DISTINCT page)) AS pages,
       count(*) - count(DISTINCT (id, run_id, fetched_at, page, position, name, brewery_type, address_1, address_2,
             address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street)) AS exact_repeats,
       count(DISTINCT (name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
             longitude, latitude, phone, website_url, state, street)) AS variants
FROM directory_entries WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def page_overlap(entries: DataFrame) -> DataFrame:
    """Per run and page: distinct ids that are served again on the next page of the same run,
    the mark of a listing that shifted while it was being paged through."""
    ids = entries.where(F.col("id").isNotNull()).select("run_id", "page", "id").distinct()
    following = ids.select("run_id", (F.col("page") - 1).alias("page"), "id")
    return (
        ids.join(following, ["run_id", "page", "id"], "left_semi")
        .groupBy("run_id", "page")
        .agg(F.count(F.lit(1)).alias("repeated_on_next_page"))
    )


def run_page_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated on the following page, per run and page."""
    return page_overlap(_entries(spark, tables_dir))


PAGE_OVERLAP_REPORT_SQL = """
WITH ids AS (SELECT DISTINCT run_id, page, id FROM directory_entries WHERE id IS NOT NULL)
SELECT a.run_id, a.page, count(*) AS repeated_on_next_page
FROM ids a WHERE EXISTS (SELECT 1 FROM ids b WHERE b.run_id = a.run_id AND b.page = a.page + 1 AND b.id = a.id)
GROUP BY 1, 2
"""
