"""Positions of records: city centroids, grid density, imputation and nearby pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.coordinates import parse_coordinate
from strata.functions.text import fill_state
from strata.operators.history import representative_rows
from strata.schemas import PARTITION_KEY
from strata.tables import latest_run, load_table

EARTH_RADIUS_M = 6_371_008.8
CITY_KEY = ("country", PARTITION_KEY, "city")


def with_position(records: DataFrame) -> DataFrame:
    """Adds lat and lon (parsed doubles, NULL when the text does not parse)."""
    return records.withColumn("lat", parse_coordinate(F.col("latitude"))).withColumn(
        "lon", parse_coordinate(F.col("longitude"))
    )


def city_centroids(records: DataFrame) -> DataFrame:
    """Per (country, state, city): rows with usable coordinates and their mean position."""
    pos = with_position(records).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pos.groupBy("country", fill_state().alias(PARTITION_KEY), "city").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("lat").alias("latitude"),
        F.avg("lon").alias("longitude"),
    )


def grid_density(records: DataFrame) -> DataFrame:
    """Rows and distinct ids per one-degree cell (latitude and longitude rounded down)."""
    pos = with_position(records).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pos.groupBy(
        F.floor("lat").cast("int").alias("lat_cell"), F.floor("lon").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))


def coordinate_imputation(records: DataFrame) -> DataFrame:
    """Rows without usable coordinates, given the mean position of usable rows of their city.

    The city means are one row per city, joined back with NULL-safe keys (a NULL country or city
    is a place of its own).
    """
    pos = with_position(records).withColumn(PARTITION_KEY, fill_state())
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    means = pos.where(usable).groupBy(*CITY_KEY).agg(
        F.avg("lat").alias("m_lat"), F.avg("lon").alias("m_lon"), F.count(F.lit(1)).alias("source_rows")
    )
    todo = pos.where(~usable)
    cond = [todo[k].eqNullSafe(means[k]) for k in CITY_KEY]
    return todo.join(means, cond, "left").select(
        todo["run_id"],
        todo["page"],
        todo["position"],
        todo["id"],
        F.col("m_lat").alias("latitude"),
        F.col("m_lon").alias("longitude"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
    )


def haversine_m(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def nearby_pairs(points: DataFrame, within_m: float = 100.0) -> DataFrame:
    """Unordered pairs of distinct ids at most `within_m` metres apart.

    Points are placed on the unit sphere in 3-D and bucketed into cubes of side twice the
    chord of `within_m`. Two points that close differ by at most one cube per axis, on the
    side each is nearer to, so each point is sent to the 8 cubes around its nearest corner
    and compared only with points whose home cube is one of those: a shuffle join on the cube,
    with no pole or date-line special cases and candidates bounded by the local density.
    Input columns: id, lat, lon (degrees).
    """
    chord = 2 * math.sin(within_m / (2 * EARTH_RADIUS_M)) * (1 + 1e-6)
    side = 2 * chord
    phi, lmb = F.radians("lat"), F.radians("lon")
    p = points.select(
        "id",
        "lat",
        "lon",
        (F.cos(phi) * F.cos(lmb) / side).alias("x"),
        (F.cos(phi) * F.sin(lmb) / side).alias("y"),
        (F.sin(phi) / side).alias("z"),
    )
    cell = {a: F.floor(a).cast("bigint") for a in "xyz"}
    near = {a: F.when(F.col(a) - F.floor(a) < 0.5, cell[a] - 1).otherwise(cell[a] + 1) for a in "xyz"}
    home = p.select(
        F.col("id").alias("id_b"),
        F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"),
        cell["x"].alias("cx"),
        cell["y"].alias("cy"),
        cell["z"].alias("cz"),
    )
    spread = p.select(
        F.col("id").alias("id_a"),
        F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"),
        F.explode(F.array(cell["x"], near["x"])).alias("cx"),
        F.array(cell["y"], near["y"]).alias("ys"),
        F.array(cell["z"], near["z"]).alias("zs"),
    ).select("*", F.explode("ys").alias("cy")).select("*", F.explode("zs").alias("cz"))
    cand = spread.join(home, ["cx", "cy", "cz"]).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return cand.select("id_a", "id_b", dist.alias("distance_m")).where(
        F.col("distance_m") <= F.lit(within_m)
    )


def id_positions(records: DataFrame) -> DataFrame:
    """Each id's position from its representative row, for ids whose coordinates parse."""
    rep = representative_rows(records)
    return (
        with_position(rep)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("id", "lat", "lon")
    )


# ---- entry points over the input tables ---------------------------------------------------


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_run(load_table(spark, tables_dir, "directory_entries"))


def run_city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean position per city of the latest run."""
    return city_centroids(_latest(spark, tables_dir))


def run_geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's rows per one-degree cell."""
    return grid_density(_latest(spark, tables_dir))


def run_coordinate_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run's rows without usable coordinates, filled with their city's mean."""
    return coordinate_imputation(_latest(spark, tables_dir))


def run_nearby_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of latest-run ids within 100 metres."""
    return nearby_pairs(id_positions(_latest(spark, tables_dir)))


# ---- DuckDB SQL stating the same results over the input tables, for tests----------------------------

_PARSED = r"""(SELECT *,
   CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
   CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
 FROM directory_entries WHERE run_id = (SELECT max(run_id) FROM directory_entries))"""

CITY_CENTROIDS_SQL = f"""
SELECT country, coalesce(state_province, 'UNKNOWN') AS state_province, city, count(*) AS points,
       avg(lat) AS latitude, avg(lon) AS longitude
FROM {_PARSED} WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3
"""

GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM {_PARSED} WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

COORDINATE_IMPUTATION_SQL = f"""
WITH p AS (SELECT *, coalesce(state_province, 'UNKNOWN') AS s FROM {_PARSED}),
m AS (SELECT country, s, city, avg(lat) AS la, avg(lon) AS lo, count(*) AS n FROM p
      WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.run_id, p.page, p.position, p.id, m.la AS latitude, m.lo AS longitude, coalesce(m.n, 0) AS source_rows
FROM p LEFT JOIN m ON p.country IS NOT DISTINCT FROM m.country AND p.s = m.s AND p.city IS NOT DISTINCT FROM m.city
WHERE p.lat IS NULL OR p.lon IS NULL
"""

NEARBY_PAIRS_SQL = f"""
WITH rep AS (
  SELECT id, arg_min(struct_pack(la := latitude, lo := longitude), struct_pack(f := fetched_at, p := page, q := position)) AS v
  FROM directory_entries WHERE id IS NOT NULL AND run_id = (SELECT max(run_id) FROM directory_entries) GROUP BY id),
pts AS (
  SELECT id,
    CASE WHEN regexp_matches(regexp_replace(v.la, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(v.la, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(regexp_replace(v.lo, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(v.lo, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS lon
  FROM rep),
ok AS (SELECT * FROM pts WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT a.id AS id_a, b.id AS id_b,
         2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM ok a JOIN ok b ON a.id < b.id)
SELECT * FROM d WHERE distance_m <= 100.0
"""


# Company-form words treated as equal when names are compared: "Co" and "Co." mean "Company".
COMPANY_WORDS = r"\bco\b"


def comparable_name(c: F.Column) -> F.Column:
    """A name for matching: Unicode-normalised, case-folded, '.' and ',' removed, 'co' read
    as 'company', white space collapsed."""
    from strata.functions.text import normalize_text

    n = F.regexp_replace(normalize_text(c), r"[.,]", " ")
    n = F.regexp_replace(n, COMPANY_WORDS, "company")
    return F.trim(F.regexp_replace(n, r"\s+", " "))


def listing_twins(records: DataFrame, within_m: float = 100.0) -> DataFrame:
    """Pairs of distinct ids in one run that are likely one brewery listed twice: positions
    within `within_m` metres, the same phone digits (7 or more) and the same name once case,
    spacing, punctuation and 'Co.'/'Company' are set aside.

    Candidates come from the nearby-pairs cube join, so only close points are ever paired.
    """
    from strata.functions.text import phone_digits

    rep = representative_rows(records)
    attrs = rep.select(
        "id",
        phone_digits().alias("digits"),
        comparable_name(F.col("name")).alias("cname"),
    ).where((F.length("digits") >= 7) & F.col("cname").isNotNull())
    pairs = nearby_pairs(id_positions(records), within_m)
    a = attrs.select(F.col("id").alias("id_a"), F.col("digits").alias("da"), F.col("cname").alias("na"))
    b = attrs.select(F.col("id").alias("id_b"), F.col("digits").alias("db"), F.col("cname").alias("nb"))
    return (
        pairs.join(a, "id_a")
        .join(b, "id_b")
        .where((F.col("da") == F.col("db")) & (F.col("na") == F.col("nb")))
        .select("id_a", "id_b", "distance_m", F.col("da").alias("phone_digits"), F.col("na").alias("name"))
    )


def run_listing_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely double listings in the latest run."""
    return listing_twins(_latest(spark, tables_dir))
