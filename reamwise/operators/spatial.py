"""Exact k nearest neighbours on the sphere with a multi-resolution grid.

Points are bucketed into latitude/longitude cells.  Each unresolved point
looks at the points in its 3 x 3 block of cells and keeps its k nearest;
the answer is final when the k-th distance is below the distance from the
point to the edge of the block, since every point outside the block is at
least that far.  The first cell size gives about k points per cell on
average.  Points not yet resolved try again with cells ``growth`` times
larger.  Dense areas are resolved with small cells, so only the few isolated
points that no grid resolves are compared with all others, in blocks.

A whole number of cells goes around the globe, so blocks reach across
longitude 180.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reamwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from reamwise.session import checkpoint_root

OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _block_radius_km(lat: Column, lon: Column, cell: float) -> Column:
    """Distance from a point to the edge of the 3 x 3 cell block around its cell."""
    def to_edge(degrees: Column) -> Column:
        inside = degrees / cell - F.floor(degrees / cell)
        return cell * (1 + F.least(inside, 1 - inside))

    north_south = F.radians(to_edge(lat))
    sideways = F.radians(F.least(to_edge(lon + 180.0), F.lit(90.0)))
    return EARTH_RADIUS_KM * F.least(north_south, F.asin(F.sin(sideways) * F.cos(F.radians(lat))))


def _in_cells(pending: DataFrame, candidates: DataFrame, around: int) -> tuple[DataFrame, DataFrame]:
    """Both sides keyed by cell (cx, cy), with ``around`` cells around the globe; candidates go to the cells next to theirs too."""
    cell = 360.0 / around

    def keys(lat: str, lon: str, dx: Column | int = 0, dy: Column | int = 0) -> list[Column]:
        return [F.pmod(F.floor((F.col(lon) + 180.0) / cell) + dx, F.lit(around)).alias("cx"),
                (F.floor(F.col(lat) / cell) + dy).alias("cy")]

    shifts = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in OFFSETS]))
    near = candidates.select("*", shifts.alias("s")).select(
        "nid", "nlat", "nlon", *keys("nlat", "nlon", F.col("s.dx"), F.col("s.dy")))
    return pending.select("*", *keys("lat", "lon")), near


def _in_blocks(pending: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides keyed so that every pending point meets every candidate, spread over all tasks."""
    blocks = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pending.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("cx"), F.lit(0).alias("cy")),
            candidates.select("*", F.pmod(F.xxhash64("nid"), F.lit(blocks)).alias("cx"), F.lit(0).alias("cy")))


def starting_cell(pts: DataFrame, k: int, smallest: float = 0.001) -> float:
    """Cell size (degrees) holding about k points on average over the points' bounding box.

    Dense data starts with small cells, so a crowded area is resolved with
    few candidates per point; sparse points move on to larger cells.
    """
    box = pts.agg(F.count("*").alias("n"), (F.max("lat") - F.min("lat")).alias("h"),
                  (F.max("lon") - F.min("lon")).alias("w")).first()
    if not box["n"]:
        return 360.0
    area = max(box["h"] or 0.0, smallest) * max(box["w"] or 0.0, smallest)
    return min(360.0, max(smallest, math.sqrt(area * k / box["n"])))


def nearest_neighbours(points: DataFrame, key: str, lat: str, lon: str, k: int,
                       start_cell: float | None = None, growth: float = 4.0) -> DataFrame:
    """For each point, its k nearest other points: (key, rank, neighbor, distance_km).

    Ties in distance go to the smaller neighbour key.  Each level's
    unresolved points are checkpointed, so later levels do not recompute
    earlier ones.  Both sides of every join grow with the points, so they are
    shuffled and never broadcast.  Without ``start_cell`` the first cell size comes
    from the data's density (:func:`starting_cell`).
    """
    checkpoint_root(points.sparkSession)
    pts = points.select(F.col(key).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon")).checkpoint()
    candidates = pts.select(F.col("id").alias("nid"), F.col("lat").alias("nlat"), F.col("lon").alias("nlon"))
    pending = pts
    found: list[DataFrame] = []
    cell = start_cell if start_cell is not None else starting_cell(pts, k)
    while True:
        around = int(360.0 / cell)
        final = around < 3
        q, cand = _in_blocks(pending, candidates) if final else _in_cells(pending, candidates, around)
        pairs = (q.join(cand.hint("merge"), ["cx", "cy"]).filter(F.col("nid") != F.col("id"))
                 .withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon"))))
        w = Window.partitionBy("id").orderBy("distance_km", "nid")
        top = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        if final:
            found.append(top.select("id", "rank", "nid", "distance_km").checkpoint())
            break
        stats = top.groupBy("id").agg(F.count("*").alias("n"), F.max("distance_km").alias("kth"), F.first(
            _block_radius_km(F.col("lat"), F.col("lon"), 360.0 / around)).alias("radius"))
        resolved = stats.filter((F.col("n") == k) & (F.col("kth") < F.col("radius"))).select("id").checkpoint()
        found.append(top.join(resolved.hint("merge"), "id", "left_semi")
                     .select("id", "rank", "nid", "distance_km").checkpoint())
        pending = pending.join(resolved.hint("merge"), "id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        cell *= growth
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(F.col("id").alias(key), F.col("rank").cast("int"), F.col("nid").alias("neighbor_id"),
                      "distance_km")
