"""Outlines of groups of points: exact convex hulls, built in parallel.

The hull of a group is the hull of its parts' hulls.  Points are dealt into parts
of bounded size by a hash of their coordinates, whatever group they belong to; each
part is reduced to its own corners, and the corners are dealt into fewer parts,
until one is left.  So a region with most of the points is worked on by as many
tasks as it needs, and no task ever holds a whole one.

Coordinates are whole centimetres, and all comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: metres as text, precise to a centimetre, with either decimal mark
METRES_PATTERN = r"^-?[0-9]{1,7}([.,][0-9]{1,2})?\z"
#: points of a part, about
PART_POINTS = 20_000
#: how many parts' corners make up a part of the next turn
PARTS_JOINED = 256


def centimetres(text: str) -> Column:
    """The value of a text in metres as whole centimetres, outer spaces ignored;
    null when it is no such text."""
    t = F.trim(text)
    value = F.replace(t, F.lit(","), F.lit(".")).cast("decimal(10,2)")
    return F.when(t.rlike(METRES_PATTERN), (value * 100).cast("long"))


def _chain(points: Column) -> Column:
    """The corners that one meets when walking below ``points`` from the first to
    the last; they are sorted by x, then y.

    Of the corners so far, those stay from which the next point lies to the left
    of the side that leads to them.  They always are the first ones.
    """

    def left_of(a: Column, b: Column, p: Column) -> Column:
        return (b["x"] - a["x"]) * (p["y"] - a["y"]) > (b["y"] - a["y"]) * (p["x"] - a["x"])

    def step(corners: Column, p: Column) -> Column:
        stays = lambda c, i: F.when(i == 0, F.lit(True)).otherwise(left_of(F.get(corners, i - 1), c, p))
        return F.concat(F.filter(corners, stays), F.array(p))

    return F.aggregate(points, F.slice(points, 1, 0), step)


def hull(points: Column) -> Column:
    """The corners of the convex hull of an array of distinct ``struct<x, y>``,
    anticlockwise from the one with the least x, then the least y."""
    ordered = F.sort_array(points)
    but_last = lambda chain: F.slice(chain, 1, F.size(chain) - 1)
    around = F.concat(but_last(_chain(ordered)), but_last(_chain(F.reverse(ordered))))
    return F.when(F.size(points) < 2, points).otherwise(around)


def outlines(points: DataFrame, *groups: str) -> DataFrame:
    """The outline of each group of ``points`` (x, y as long): ``corners``, an
    array of ``struct<x, y>``.  Null is a group value of its own."""
    parts, left = -(-points.count() // PART_POINTS), points.select(*groups, F.struct("x", "y").alias("point"))
    while True:
        part = F.pmod(F.xxhash64("point"), F.lit(max(1, parts))).alias("_part")
        found = left.groupBy(*groups, part).agg(F.collect_set("point").alias("_points"))
        found = found.select(*groups, hull(F.col("_points")).alias("corners"))
        if parts <= 1:
            return found
        left, parts = found.select(*groups, F.explode("corners").alias("point")), -(-parts // PARTS_JOINED) if parts > PARTS_JOINED else 1


def carrier_outlines(sites: DataFrame) -> DataFrame:
    """The outline of each carrier's sites per region, a row per corner: corners
    are numbered from 1 anticlockwise, with ``x`` and ``y`` in metres.

    Sites without readable planar coordinates are left out.  A single place gives
    one corner, places on one line give two.
    """
    placed = sites.select(
        F.col("nom_op").alias("operateur"), F.col("nom_reg").alias("region"), centimetres("x_lambert_93").alias("x"), centimetres("y_lambert_93").alias("y")
    ).where("x IS NOT NULL AND y IS NOT NULL")
    corners = outlines(placed, "operateur", "region").select("operateur", "region", F.posexplode("corners").alias("at", "point"))
    return corners.select(
        "operateur", "region", (F.col("at") + 1).alias("corner"), (F.col("point.x") / 100).alias("x"), (F.col("point.y") / 100).alias("y")
    )
