"""Nearest neighbours on the globe, found in cubes that widen until no closer point can be missed.

Positions are points on the unit sphere, sorted into cubes. The eight cubes around the corner nearest to a
point hold everything within half a cube's side of it. If that is farther than its k-th neighbour so
far, the point is done; otherwise it looks again in cubes four times as wide. A point that has to
look in wide cubes has few others around it, so each cube serves few such points, however many
positions it holds. Poles and the 180th meridian are no special cases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.geo import EARTH_RADIUS_M, haversine_m, id_positions
from strata.session import ensure_checkpoint_dir
from strata.tables import latest_run, load_table

#: Cube sides are powers of a half: from under a metre to one that holds the whole sphere.
_FINEST, _WIDEST, _STEP = 24, -2, 2
#: The search starts with the widest cubes that hold no more positions than this.
_CROWD = 64


def _axes(side: float) -> dict[str, Column]:
    """Coordinates on the unit sphere, counted in cube sides."""
    phi, lmb = F.radians("lat"), F.radians("lon")
    return {"x": F.cos(phi) * F.cos(lmb) / side, "y": F.cos(phi) * F.sin(lmb) / side, "z": F.sin(phi) / side}


def _home(places: DataFrame, side: float) -> DataFrame:
    return places.select("*", *[F.floor(v).alias(f"c{a}") for a, v in _axes(side).items()])


def _around(places: DataFrame, side: float) -> DataFrame:
    """Each place once for each of the eight cubes around its nearest corner."""
    for a, v in _axes(side).items():
        beside = F.floor(v) + F.when(v - F.floor(v) < 0.5, -1).otherwise(1)
        places = places.select("*", F.explode(F.array(F.floor(v), beside)).alias(f"c{a}"))
    return places


def _first_level(places: DataFrame) -> int:
    """The widest cubes without a crowd, from one count over all levels at once."""
    levels = range(_FINEST, _WIDEST - 1, -_STEP)
    cube = lambda n: F.struct(F.lit(n).alias("level"), *[F.floor(v).alias(a) for a, v in _axes(2.0**-n).items()])
    counts = places.select(F.explode(F.array(*[cube(n) for n in levels])).alias("cube")).groupBy("cube").count()
    crowded = {r["level"]: r["most"] for r in counts.groupBy("cube.level").agg(F.max("count").alias("most")).collect()}
    return min((n for n in levels if crowded.get(n, 0) <= _CROWD), default=_FINEST)


def nearest(points: DataFrame, k: int = 3) -> DataFrame:
    """The k nearest others of each point: id, rank (from 1), neighbor_id, distance_m.

    points: id (unique), lat, lon in degrees. Equal distances rank by id. With fewer than k others, all are given.
    """
    ensure_checkpoint_dir(points.sparkSession)
    # Of the points at one position, the first k + 1 are all that anyone can need.
    first = Window.partitionBy("lat", "lon").orderBy("id")
    ranked = points.select("id", "lat", "lon").withColumn("place_rank", F.row_number().over(first)).where(F.col("place_rank") <= k + 1)
    places = ranked.groupBy("lat", "lon").agg(F.array_sort(F.collect_list("id")).alias("ids")).checkpoint()
    waiting, done = places.select("lat", "lon"), []
    closest = Window.partitionBy("lat", "lon").orderBy("distance_m", "neighbor_id")
    for level in range(_first_level(places), _WIDEST - 1, -_STEP):
        side = 2.0**-level
        others = _home(places, side).select("cx", "cy", "cz", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "ids")
        distance = haversine_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        met = _around(waiting, side).join(others, ["cx", "cy", "cz"]).select("lat", "lon", distance.alias("distance_m"), F.explode("ids").alias("neighbor_id"))
        best = met.withColumn("r", F.row_number().over(closest)).where(F.col("r") <= k + 1)
        found = best.groupBy("lat", "lon").agg(F.array_sort(F.collect_list(F.struct("distance_m", "neighbor_id"))).alias("found")).checkpoint()
        sure = F.lit(level <= _WIDEST) | ((F.size("found") > k) & (F.element_at("found", -1)["distance_m"] < EARTH_RADIUS_M * side / 2 * (1 - 1e-9)))
        done.append(found.where(sure))
        waiting = found.where(~sure).select("lat", "lon")
        if waiting.isEmpty():
            break
    each = points.select("id", "lat", "lon").join(reduce(DataFrame.union, done), ["lat", "lon"])
    others = F.slice(F.filter("found", lambda x: x["neighbor_id"] != F.col("id")), 1, k)
    rows = each.select("id", F.posexplode(others).alias("place", "other"))
    return rows.select("id", (F.col("place") + 1).alias("rank"), "other.neighbor_id", "other.distance_m")


def run_nearest_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest others of each brewery in the latest run."""
    return nearest(id_positions(latest_run(load_table(spark, tables_dir, "directory_entries"))))
