"""Businesses in each other's surroundings.

Places are points on a sphere in space, in kilometres, so neither the poles nor the 180th meridian is a border. Space
is cut into small cubes. Two cubes can be so near that everything in one is in reach of everything in the
other; of such a cube only the best few businesses can matter. They set a bar for each cube, and from cubes
that are only partly in reach, only businesses above the bar are looked at. So a crowded city is never
compared business by business.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.ranking import top_k_per_group

EARTH_RADIUS_KM = 6371.0088
#: Edge of a cube as a part of the radius searched.
_CUBES = 8


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude`` in degrees."""
    lat, lon = (F.radians(a[name] - b[name]) / 2 for name in ("latitude", "longitude"))
    half_chord = F.pow(F.sin(lat), 2) + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * F.pow(F.sin(lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cube(edge: float) -> Column:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    in_space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*(F.floor(EARTH_RADIUS_KM * value / edge).cast("int").alias(name) for name, value in in_space.items()))


def _cubes_in_reach(cubes: DataFrame, others: DataFrame, edge: float, reach: float) -> DataFrame:
    """(cube, other, inside): pairs that may hold points within ``reach``, and whether all of their points are."""
    large = lambda name, step="0": F.expr(f"cast(floor(({name} + {step}) / {_CUBES}.0) as int)")
    steps = F.sequence(F.lit(-_CUBES), F.lit(_CUBES), F.lit(_CUBES))
    around = cubes
    for axis in "xyz":
        around = around.withColumn(f"d{axis}", F.explode(steps))
    around = around.select("cube", *(large(f"cube.{axis}", f"d{axis}").alias(axis) for axis in "xyz"))
    pairs = around.join(others.select(F.col("cube").alias("other"), *(large(f"cube.{axis}").alias(axis) for axis in "xyz")), ["x", "y", "z"])
    apart = edge * F.sqrt(sum(F.pow(F.col("cube")[axis] - F.col("other")[axis], F.lit(2)) for axis in "xyz"))
    diagonal = edge * math.sqrt(3)
    return pairs.where(apart <= reach + diagonal + 1e-6).select("cube", "other", (apart + diagonal <= reach - 1e-6).alias("inside"))


def nearby_businesses(reviews: DataFrame, businesses: DataFrame, radius_km: float = 50.0, k: int = 10) -> DataFrame:
    """(business_id, position, other_business_id, avg_stars, distance_km): the ``k`` best-rated others within ``radius_km``.

    A business may have several locations; the nearest two count. Rows without an id, a latitude from -90 to 90 and a
    longitude from -180 to 180 give no location. Businesses without a rating have neighbours but are nobody's.
    """
    located = businesses.where("business_id is not null and latitude between -90 and 90 and longitude between -180 and 180").select(
        "business_id", "latitude", "longitude").distinct()
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    edge = reach / _CUBES
    rated = reviews.where("stars is not null").groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))
    placed = located.withColumn("cube", _cube(edge)).select("business_id", "cube").distinct()
    offered = placed.join(rated, "business_id").select(F.col("business_id").alias("other_business_id"), "avg_stars", F.col("cube").alias("other"))
    order = [F.desc("avg_stars"), F.col("other_business_id")]
    pairs = _cubes_in_reach(placed.select("cube").distinct(), offered.select(F.col("other").alias("cube")).distinct(), edge, reach)

    # One more than asked for, as a business may find itself among them.
    best = top_k_per_group(offered, ["other"], order, k + 1).drop("position")
    inside = pairs.where("inside").join(best, "other").select("cube", "other_business_id", "avg_stars").distinct()
    inside = top_k_per_group(inside, ["cube"], order, k + 1)
    bars = inside.where(F.col("position") == k + 1).select("cube", F.col("avg_stars").alias("bar"), F.col("other_business_id").alias("bar_id"))
    above = F.col("bar").isNull() | (F.col("avg_stars") > F.col("bar")) | ((F.col("avg_stars") == F.col("bar")) & (F.col("other_business_id") < F.col("bar_id")))
    partly = pairs.where("not inside").join(bars, "cube", "left").join(offered, "other").where(above)
    found = inside.select("cube", "other_business_id").unionByName(partly.select("cube", "other_business_id"))

    places = located.groupBy("business_id").agg(F.collect_list(F.struct("latitude", "longitude")).alias("places"))
    candidates = placed.join(found, "cube").where("business_id <> other_business_id").select("business_id", "other_business_id").distinct()
    others = places.join(rated, "business_id").select(F.col("business_id").alias("other_business_id"), "avg_stars", F.col("places").alias("their_places"))
    nearest = F.array_min(F.flatten(F.transform("places", lambda a: F.transform("their_places", lambda b: distance_km(a, b)))))
    measured = candidates.join(places, "business_id").join(others, "other_business_id").withColumn("distance_km", nearest).where(F.col("distance_km") <= radius_km)
    return top_k_per_group(measured, ["business_id"], order, k).select("business_id", "position", "other_business_id", "avg_stars", "distance_km")
