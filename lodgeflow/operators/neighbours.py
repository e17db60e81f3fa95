"""The nearest other hotels of every hotel, exact at any density.

Places are points on the unit sphere, dealt to the cells of cubic grids whose sides halve from level to level.  The
smallest cell around a place that holds enough hotels bounds the distance to its nearest ones; only cells within that
distance are searched.  A cell is searched for few places at most, since places in crowded parts use smaller cells.
Hotels that share a place are searched for once, so one set of coordinates may stand on any number of hotels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cells of the finest grid have a side of 2 / 2**22 earth radii, three metres.
FINEST_LEVEL = 22
AXES = ("x", "y", "z")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula; 0 for equal coordinates."""
    across = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = across[0] * across[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across[1] * across[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def cell(axis: Column | str, level: Column) -> Column:
    """Number of the cell that holds a coordinate between -1 and 1, on one axis."""
    return F.floor((F.col(axis) if isinstance(axis, str) else axis) / side(level)).cast("int")


def side(level: Column) -> Column:
    return 2 / F.pow(F.lit(2.0), level)


def with_search_area(places: DataFrame, wanted: int) -> DataFrame:
    """Places with ``reach``, a chord within which at least ``wanted`` hotels lie, and the grid ``level`` to search.

    places have a position (x, y, z) and the number of hotels there (n).  If there are fewer hotels in all, everything is in reach.
    """
    levels = places.select("latitude", "longitude", "n", *AXES, F.explode(F.sequence(F.lit(1), F.lit(FINEST_LEVEL))).alias("level")).select(
        "latitude", "longitude", "n", "level", *[cell(axis, F.col("level")).alias(f"c{axis}") for axis in AXES])
    keys = ["level", *[f"c{axis}" for axis in AXES]]
    full = levels.groupBy(*keys).agg(F.sum("n").alias("hotels")).where(F.col("hotels") >= wanted).drop("hotels")
    finest = levels.join(full, keys, "left_semi").groupBy("latitude", "longitude").agg(F.max("level").alias("finest"))
    # A cell's diagonal is its side times the root of 3; a little more makes up for rounding.
    reach = F.coalesce(side(F.col("finest")) * (math.sqrt(3) * 1.001), F.lit(2.001))
    return places.join(finest, ["latitude", "longitude"], "left").select(
        *places.columns, reach.alias("reach"), F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)).alias("level"))


def nearest_hotels(hotels: DataFrame, count: int = 5) -> DataFrame:
    """One row per hotel and neighbour: the ``count`` nearest other hotels, fewer only if there are no more.

    hotels have name_key, city, latitude, longitude and rate_usd, one row each, and are read several times: pass a stored
    table.  Those without valid coordinates are left out.  Equal distances go by name_key, then city.
    """
    c, place = F.col, ["latitude", "longitude"]
    located = hotels.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(
        "name_key", "city", "rate_usd", *[(c(axis) + F.lit(0.0)).alias(axis) for axis in place])
    lat, lon = F.radians("latitude"), F.radians("longitude")
    position = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    # Of the hotels at one place, only the first few by name can be anyone's neighbours; one more, as each leaves itself out.
    by_name = Window.partitionBy(*place).orderBy("name_key", "city")
    eligible = located.withColumn("_rank", F.row_number().over(by_name)).where(c("_rank") <= count + 1).drop("_rank").withColumns(position)
    places = with_search_area(eligible.groupBy(*place, *AXES).agg(F.count("*").alias("n")), count + 1)

    near = places.select(*place, *[c(axis).alias(f"p{axis}") for axis in AXES], "reach", "level")
    for axis in AXES:
        cells = F.sequence(cell(c(f"p{axis}") - c("reach"), c("level")), cell(c(f"p{axis}") + c("reach"), c("level")))
        near = near.withColumn(f"c{axis}", F.explode(cells))
    offered = eligible.select(
        c("name_key").alias("neighbour_name_key"), c("city").alias("neighbour_city"), c("rate_usd").alias("neighbour_rate_usd"),
        c("latitude").alias("_lat"), c("longitude").alias("_lon"), *AXES, F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL - 1))).alias("level"),
    ).withColumns({f"c{axis}": cell(axis, c("level")) for axis in AXES})
    apart = sum(((c(axis) - c(f"p{axis}")) * (c(axis) - c(f"p{axis}")) for axis in AXES), F.lit(0.0))
    pairs = near.join(offered, ["level", *[f"c{axis}" for axis in AXES]]).where(apart <= c("reach") * c("reach")).select(
        *place, distance_km(c("latitude"), c("longitude"), c("_lat"), c("_lon")).alias("distance_km"),
        "neighbour_name_key", "neighbour_city", "neighbour_rate_usd")
    order = ["distance_km", "neighbour_name_key", "neighbour_city"]
    closest = pairs.withColumn("_rank", F.row_number().over(Window.partitionBy(*place).orderBy(*order))).where(c("_rank") <= count + 1)
    lists = closest.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct(*order, "neighbour_rate_usd"))).alias("near"))

    def is_other(n: Column) -> Column:
        return (n["neighbour_name_key"] != c("name_key")) | (n["neighbour_city"] != c("city"))

    return located.join(lists, place).select(
        "name_key", "city", "rate_usd", F.posexplode(F.slice(F.filter("near", is_other), 1, count)).alias("_pos", "n")).select(
        "name_key", "city", (c("_pos") + 1).alias("position"), "n.neighbour_name_key", "n.neighbour_city", "n.distance_km", "rate_usd",
        "n.neighbour_rate_usd")
