"""Where sites and places are: positions that contradict each other, and the
nearest site of each place.

The search for near points is an equi-join on cells of a grid on the sphere.  A
site lies in one cell; a place looks into every cell that its circle touches.
The circle grows in steps, and only places that found nothing go on to the next:
where sites are dense, a place meets the few within a small circle, not all of
its surroundings.  Points at the same position are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens import workspace
from sitelens.functions.flags import flag_is_set
from sitelens.functions.geo import EARTH_RADIUS_M, LAMBERT_93, degrees, great_circle_m, number

#: metres between a site's planar and geographic position that are still
#: rounding or surveying differences
POSITION_TOLERANCE_M = 100.0
#: how far a place may be from a site that covers it
COVERAGE_M = 2000.0
#: circles searched one after the other, as shares of the whole radius
CIRCLES = (1 / 16, 1 / 4, 1.0)


def position_conflicts(extracts: DataFrame, tolerance_m: float = POSITION_TOLERANCE_M) -> DataFrame:
    """Sites of each extract whose planar (Lambert-93) position is more than
    ``tolerance_m`` metres from their latitude and longitude, with the ``gap_m``.

    Rows without two readable positions are left out, as are latitudes beyond
    89 and longitudes beyond 177 degrees, where the projection is of no use.
    Only conflicting rows are shuffled, to drop re-exported copies.
    """
    read = extracts.select(
        "site_id",
        "extract_date",
        number("x_lambert_93").alias("x"),
        number("y_lambert_93").alias("y"),
        number("latitude").alias("lat"),
        number("longitude").alias("lon"),
    ).where("x IS NOT NULL AND y IS NOT NULL AND abs(lat) <= 89 AND abs(lon) <= 177")
    east, north = LAMBERT_93.project(F.col("lat"), F.col("lon"))
    gap = F.hypot(east - F.col("x"), north - F.col("y"))
    return read.select("site_id", "extract_date", gap.alias("gap_m")).where(F.col("gap_m") > tolerance_m).distinct()


def _rows(radius_m: float) -> float:
    """Height in degrees of the grid's rows for circles of ``radius_m``."""
    return math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9)


def _cells_in_row(row: Column, height: float) -> Column:
    """How many cells a row of the grid has: each is at least as wide as it is
    high, also at the end of the row that is nearer to a pole."""
    farthest = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * height, F.lit(90.0))
    return F.greatest(F.floor(360 / height * F.cos(F.radians(farthest))), F.lit(1)).cast("long")


def with_cell(points: DataFrame, radius_m: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """``points`` (``lat``, ``lon`` in degrees) with the grid cell (``row``,
    ``cell``) that each lies in."""
    height = _rows(radius_m)
    cells = _cells_in_row(F.col("row"), height)
    at = F.floor((F.col(lon) + 180) / 360 * cells)
    return points.withColumn("row", F.floor(F.col(lat) / height)).withColumn("cell", F.pmod(at, cells))


def with_cells_around(points: DataFrame, radius_m: float) -> DataFrame:
    """``points`` once for each grid cell that the circle of ``radius_m``
    around them touches: four to nine cells, and all of a row at the poles."""
    height = _rows(radius_m)
    lat, lon = F.col("lat"), F.col("lon")
    rows = F.sequence(F.floor((lat - height) / height), F.floor((lat + height) / height))
    # half the circle's width in degrees; around a pole it is all the way round
    reach = math.sin(math.radians(height)) / F.cos(F.radians(lat))
    half = F.when((F.abs(lat) + height < 90) & (reach < 1), F.degrees(F.asin(reach)) * (1 + 1e-9)).otherwise(F.lit(180.0))
    cells = _cells_in_row(F.col("row"), height)
    start, end = (F.floor((lon + 180 + side * half) / 360 * cells) for side in (-1, 1))
    # a circle that spans the whole row looks into each cell once
    around = F.sequence(start, F.least(end, start + cells - 1))
    spread = points.withColumn("row", F.explode(rows))
    return spread.withColumn("cell", F.explode(F.transform(around, lambda c: F.pmod(c, cells))))


def within(places: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Each of ``places`` (lat, lon) with each of ``sites`` (site_lat, site_lon) at
    most ``radius_m`` metres from it, and their ``distance_m``.

    Both sides are shuffled by cell.  The places stand in several cells each, which
    Spark's estimate of their size leaves out: it would send all of them to every
    task.
    """
    pairs = with_cells_around(places, radius_m).hint("merge").join(with_cell(sites, radius_m, "site_lat", "site_lon"), ["row", "cell"])
    distance = great_circle_m(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    return pairs.drop("row", "cell").withColumn("distance_m", distance).where(F.col("distance_m") <= radius_m)


def nearest(places: DataFrame, sites: DataFrame, radius_m: float, circles: Sequence[float] = CIRCLES) -> DataFrame:
    """The nearest of ``sites`` (id, lat, lon) within ``radius_m`` metres of each
    distinct position of ``places`` (lat, lon): lat, lon, id, ``distance_m``.

    At equal distance the least id wins.  Positions without a site that near
    have no row.
    """
    of_position = sites.groupBy(F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")).agg(F.min("id").alias("id"))
    of_position = workspace.stored(of_position, "site-positions")
    left, found = places.select("lat", "lon").distinct(), None
    for share in circles:
        close = within(left, of_position, share * radius_m).select("lat", "lon", F.struct("distance_m", "id").alias("site"))
        best = workspace.stored(close.groupBy("lat", "lon").agg(F.min("site").alias("site")), "nearest-sites")
        found = best if found is None else found.union(best)
        left = left.join(best, ["lat", "lon"], "left_anti")
    return found.select("lat", "lon", "site.id", "site.distance_m")


def sites_with_4g(sites: DataFrame) -> DataFrame:
    """Id and position of the site rows that offer 4G and have a position."""
    return sites.where(flag_is_set("site_4g")).select(
        F.col("id_site").alias("id"), degrees("latitude", 90).alias("lat"), degrees("longitude", 180).alias("lon")
    ).where("lat IS NOT NULL AND lon IS NOT NULL")


def nearest_4g_sites(pois: DataFrame, sites: DataFrame, radius_m: float = COVERAGE_M) -> DataFrame:
    """For every row of ``pois`` the nearest 4G site of any carrier within
    ``radius_m`` metres and its distance; both null where there is none or the
    point has no position."""
    placed = pois.select("URI_ID_du_POI", degrees("Latitude", 90).alias("lat"), degrees("Longitude", 180).alias("lon"))
    # half a position is none
    whole = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    found = nearest(placed.where(whole), sites_with_4g(sites), radius_m)
    return placed.join(found, ["lat", "lon"], "left").select("URI_ID_du_POI", F.col("id").alias("id_site"), "distance_m")
