"""Nearest neighbours on the globe by an index of cells of many sizes.

Points are placed on the unit sphere, inside a cube that is halved again and
again. A point looks around in cells of the smallest size at which its own cell
holds enough others: none of its nearest can then be farther away than that
cell's diagonal, so only cells within that distance are searched. A lonely point
gets large cells and a point in a town small ones, and each is searched once.

Listings at one place share a point, which carries only as many of them as
can be among the nearest, so a place with very many listings costs no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.session import materialize

EARTH_RADIUS_KM = 6371.0
# Halvings of the cube; the smallest cells are some 12 m wide.
LEVELS = 20
# A point meets some hundred others, so a task compares about a million pairs.
POINTS_PER_TASK = 5_000
_AXES = ("x", "y", "z")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    arc = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(arc, F.lit(1.0))))


def _cell(axis: Column, level: Column) -> Column:
    """Number of the cell on one axis of the cube from -1 to 1."""
    cells = F.pow(F.lit(2.0), level)
    return F.least(F.floor((axis + 1) / 2 * cells), cells - 1).cast("int")


def _cell_of_point(level: Column) -> list[Column]:
    return [_cell(F.col(a), level).alias(f"c{a}") for a in _AXES]


def nearest_on_globe(places: DataFrame, k: int, id_col: str, group_col: str, lat_col: str, lon_col: str) -> DataFrame:
    """(id, rank, neighbour, distance_km): the ``k`` nearest other rows of the same
    group, fewer if there are fewer, ties to the least id.

    Ids are unique; no column may be null.
    """
    wanted = k + 1
    rows = materialize(places.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon")))
    first = Window.partitionBy("group", "lat", "lon").orderBy("id")
    held = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= wanted)
    lat, lon = F.radians("lat"), F.radians("lon")
    points = materialize(
        held.groupBy("group", "lat", "lon").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    )

    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cell = ["group", "level", "cx", "cy", "cz"]
    indexed = points.select("*", levels).select("*", *_cell_of_point(F.col("level")))
    full = indexed.groupBy(*cell).agg(F.sum(F.size("ids")).alias("n")).where((F.col("n") >= wanted) | (F.col("level") == 0))
    at_point = ["group", "lat", "lon"]
    own = indexed.select(*at_point, *cell[1:]).join(full, cell, "left_semi").groupBy(*at_point).agg(F.max("level").alias("level"))
    asking = points.drop("ids").join(own, at_point)

    # The whole cube is one cell, which holds everything there is to find.
    width = F.lit(2.0) / F.pow(F.lit(2.0), "level")
    reach = F.when(F.col("level") == 0, 4.0).otherwise(width * (3 ** 0.5) * (1 + 1e-9) + 1e-12)
    span = lambda a: F.explode(F.sequence(_cell(F.greatest(F.col(a) - reach, F.lit(-1.0)), F.col("level")), _cell(F.least(F.col(a) + reach, F.lit(1.0)), F.col("level"))))
    around = asking
    for a in _AXES:
        around = around.select("*", span(a).alias(f"c{a}"))
    gap = lambda a: F.greatest(F.col(f"c{a}") * width - 1 - F.col(a), F.col(a) - (F.col(f"c{a}") + 1) * width + 1, F.lit(0.0))
    inside = sum((gap(a) * gap(a) for a in _AXES[1:]), gap("x") * gap("x")) <= reach * reach
    # A cell that the sphere does not cross is empty; the join drops it.
    around = around.where(inside).select(F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"), *cell)

    # The tables are small before they meet; dealt by size, one task would hold all pairs.
    tasks = points.count() // POINTS_PER_TASK + 1
    there = indexed.select(*cell, "lat", "lon", "ids").repartition(tasks, *cell)
    found = around.repartition(tasks, *cell).join(there, cell).select(
        "group", "from_lat", "from_lon", F.explode("ids").alias("neighbour"),
        distance_km(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon")).alias("distance_km"),
    )
    nearest = Window.partitionBy("group", "from_lat", "from_lon").orderBy("distance_km", "neighbour")
    found = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= wanted)
    lists = found.groupBy("group", F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon")).agg(
        F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda p: p["neighbour"] != F.col("id")), 1, k)
    ranked = rows.join(lists, at_point).select("id", F.posexplode(others).alias("place", "hit"))
    return ranked.select("id", (F.col("place") + 1).alias("rank"), "hit.neighbour", "hit.distance_km")
