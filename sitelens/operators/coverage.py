"""4G coverage on the map: areas that sites cover without a gap, and which sites
to upgrade so that the most places gain coverage.

Areas are found on a grid whose cells are so small that any two sites in one
cell are linked.  Only cells have to be connected then, and their number is
bounded by the area of the map, however many sites stand in it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens import workspace
from sitelens.functions.flags import flag_is_set
from sitelens.functions.geo import degrees, number
from sitelens.operators.positions import COVERAGE_M, nearest, sites_with_4g, within

#: outermost sites of a cell that are compared first, by direction
DIRECTIONS = 8


def components(links: DataFrame, by: str) -> DataFrame:
    """The connected components of ``links`` (``by``, a, b), for each value of
    ``by`` apart: a row (``by``, node, component) for each node but the least of
    its component, which gives the component its name.

    Each round hangs the neighbours of every node on the least of them, first the
    greater ones, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the component's size.
    """

    def falling(a: Column, b: Column) -> list[Column]:
        return [F.col(by), F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64(by, "a", "b").cast("decimal(38,0)"))).first())

    edges = workspace.stored(links.select(*falling(F.col("a"), F.col("b"))).where("a != b").distinct(), "links")
    before = mark(edges)
    while True:
        both = edges.union(edges.select(by, "b", "a"))
        least = both.groupBy(by, "a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        greater = both.where("b > a").join(least, [by, "a"]).select(by, F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = greater.groupBy(by, "a").agg(F.min("b").alias("m"))
        smaller = greater.join(lowest, [by, "a"]).select(by, F.col("b").alias("a"), F.col("m").alias("b"))
        edges = workspace.stored(smaller.union(lowest.select(by, "a", "m")).where("a != b").distinct(), "links")
        after = mark(edges)
        if after == before:
            return edges.select(by, F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def _near(ax: Column, ay: Column, bx: Column, by: Column, reach_m: float) -> Column:
    # squares of whole metres are exact
    return (ax - bx) * (ax - bx) + (ay - by) * (ay - by) <= reach_m * reach_m


def _occupied_cells(sites: DataFrame) -> DataFrame:
    """A row per extract and occupied cell: its least site, named ``node``, the
    box around its sites and the outermost ones in each direction."""
    turns = [2 * math.pi * i / DIRECTIONS for i in range(DIRECTIONS)]
    outermost = [F.max_by(F.struct("x", "y"), F.col("x") * math.cos(t) + F.col("y") * math.sin(t)) for t in turns]
    box = [F.min("x").alias("west"), F.max("x").alias("east"), F.min("y").alias("south"), F.max("y").alias("north")]
    return sites.groupBy("extract_date", "column", "row").agg(F.min("site_id").alias("node"), *box, F.array_distinct(F.array(*outermost)).alias("outer"))


def _neighbouring_cells(cells: DataFrame, reach_m: float) -> DataFrame:
    """Pairs of cells (``a``, ``b``) whose boxes are at most ``reach_m`` apart,
    each pair once."""
    ahead = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ahead]))
    whole = F.struct("column", "row", "node", "west", "east", "south", "north", "outer")
    left = cells.select("extract_date", whole.alias("a"), steps.alias("step"))
    left = left.select("extract_date", "a", (F.col("a.column") + F.col("step.i")).alias("column"), (F.col("a.row") + F.col("step.j")).alias("row"))
    pairs = left.join(cells.select("extract_date", "column", "row", whole.alias("b")), ["extract_date", "column", "row"])
    apart = lambda low, high: F.greatest(F.col(f"a.{low}") - F.col(f"b.{high}"), F.col(f"b.{low}") - F.col(f"a.{high}"), F.lit(0.0))
    zero = F.lit(0.0)
    return pairs.where(_near(apart("west", "east"), apart("south", "north"), zero, zero, reach_m)).select("extract_date", "a", "b")


def coverage_islands(extracts: DataFrame, radius_m: float = COVERAGE_M) -> DataFrame:
    """The area of continuous 4G coverage that each 4G site of each extract
    belongs to: extract_date, site_id, ``island`` (the area's least site_id) and
    ``sites``, how many it has.

    A site covers ``radius_m`` metres around it, so sites at most twice as far
    apart are linked.  Sites without 4G or without readable planar coordinates
    are left out; rows equal in site and extract are copies.

    Neighbouring cells are first linked through their outermost sites.  All sites
    are compared only between cells that are still in different areas, which in
    dense regions are hardly any.
    """
    reach = 2 * radius_m
    # the diagonal of a cell is just under the reach
    side = reach / math.sqrt(2) * (1 - 1e-6)
    placed = extracts.where(flag_is_set("site_4g")).select(
        "extract_date", "site_id", number("x_lambert_93").alias("x"), number("y_lambert_93").alias("y")
    )
    placed = placed.where("x IS NOT NULL AND y IS NOT NULL").dropDuplicates(["extract_date", "site_id"])
    cell = {"column": F.floor(F.col("x") / side), "row": F.floor(F.col("y") / side)}
    sites = workspace.stored(placed.withColumns(cell), "sites-4g")
    cells = workspace.stored(_occupied_cells(sites), "cells-4g")
    pairs = workspace.stored(_neighbouring_cells(cells, reach), "cell-pairs")

    near = lambda p, q: _near(p["x"], p["y"], q["x"], q["y"], reach)
    linked = F.exists("a.outer", lambda p: F.exists("b.outer", lambda q: near(p, q)))
    first = pairs.where(linked).select("extract_date", F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    areas = components(first, "extract_date")

    area_of = lambda side: areas.select("extract_date", F.col("node").alias(f"{side}_node"), F.col("component").alias(f"{side}_area"))
    apart = pairs.where(~linked).withColumns({"a_node": F.col("a.node"), "b_node": F.col("b.node")})
    apart = apart.join(area_of("a"), ["extract_date", "a_node"], "left").join(area_of("b"), ["extract_date", "b_node"], "left")
    apart = apart.where(F.coalesce("a_area", "a_node") != F.coalesce("b_area", "b_node"))

    def inside(side: str, other: str) -> Column:
        """Whether a site of one cell is near enough to the other one's box."""
        x, y = F.col(f"{side}_x"), F.col(f"{side}_y")
        to_x = F.greatest(F.least(x, F.col(f"{other}.east")), F.col(f"{other}.west"))
        to_y = F.greatest(F.least(y, F.col(f"{other}.north")), F.col(f"{other}.south"))
        return _near(x, y, to_x, to_y, reach)

    for one, other in (("a", "b"), ("b", "a")):
        members = sites.select("extract_date", F.col("column").alias("c"), F.col("row").alias("r"), F.col("x").alias(f"{one}_x"), F.col("y").alias(f"{one}_y"))
        apart = apart.withColumns({"c": F.col(f"{one}.column"), "r": F.col(f"{one}.row")}).join(members, ["extract_date", "c", "r"]).drop("c", "r")
        apart = apart.where(inside(one, other))
    second = apart.where(_near(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y"), reach))
    second = second.select("extract_date", F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    areas = components(areas.toDF("extract_date", "a", "b").union(second), "extract_date")

    island = F.coalesce("component", "node").alias("island")
    of_cell = cells.select("extract_date", "column", "row", "node").join(areas, ["extract_date", "node"], "left")
    found = sites.join(of_cell.select("extract_date", "column", "row", island), ["extract_date", "column", "row"])
    # counted by cell first, so that no area's sites meet in one task
    sizes = found.groupBy("extract_date", "island").agg(F.count("*").alias("sites"))
    return found.join(sizes, ["extract_date", "island"]).select("extract_date", "site_id", "island", "sites")


def upgrade_plan(pois: DataFrame, sites: DataFrame, upgrades: int = 20, radius_m: float = COVERAGE_M) -> DataFrame:
    """Which sites to upgrade to 4G, one after the other, so that each covers the
    most places that are still without: ``rank``, ``id_site`` and ``places``, the
    number of places it adds.

    A place is a distinct point of interest and position; one within
    ``radius_m`` metres of a 4G site is covered.  Sites that offer 4G in any row
    are no candidates.  At equal numbers the least id is chosen.  The plan ends
    early when no candidate reaches an uncovered place.
    """
    spark = pois.sparkSession
    texts = pois.select("URI_ID_du_POI", "Latitude", "Longitude").distinct()
    placed = texts.select(degrees("Latitude", 90).alias("lat"), degrees("Longitude", 180).alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    # places at one position are covered together
    positions = workspace.stored(placed.groupBy("lat", "lon").agg(F.count("*").alias("n")), "places")
    covered = nearest(positions, sites_with_4g(sites), radius_m)
    left = positions.join(covered, ["lat", "lon"], "left_anti")

    offers = sites.where(flag_is_set("site_4g")).select("id_site")
    spots = sites.join(offers, "id_site", "left_anti").select(
        "id_site", degrees("latitude", 90).alias("site_lat"), degrees("longitude", 180).alias("site_lon")
    )
    spots = spots.where("site_lat IS NOT NULL AND site_lon IS NOT NULL").distinct()
    reached = workspace.stored(within(left, spots, radius_m).select("id_site", "lat", "lon", "n").distinct(), "reached-places")

    chosen = []
    while len(chosen) < upgrades:
        best = reached.groupBy("id_site").agg(F.sum("n").alias("places")).orderBy(F.desc("places"), "id_site").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, best["id_site"], best["places"]))
        gained = reached.where(F.col("id_site") == best["id_site"]).select("lat", "lon")
        reached = workspace.stored(reached.join(gained, ["lat", "lon"], "left_anti"), "reached-places")
    return spark.createDataFrame(chosen, "rank int, id_site string, places long")
