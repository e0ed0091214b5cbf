"""Positions: the map projection, conflicting positions, and nearest sites
against comparing all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions.geo import LAMBERT_93, degrees, number
from sitelens.operators import positions


def test_projection_constants():
    """The constants that the national mapping agency publishes for Lambert-93."""
    assert abs(LAMBERT_93.cone - 0.7256077650) < 1e-10
    assert abs(LAMBERT_93.equator_m - 11754255.426) < 1e-3
    assert abs(LAMBERT_93.apex_northing - 12655612.050) < 1e-3


def test_projected_points(spark):
    # the false origin, and a point west of it on the first standard parallel
    points = spark.createDataFrame([(46.5, 3.0), (44.0, 3.0)], "lat double, lon double")
    east, north = LAMBERT_93.project(F.col("lat"), F.col("lon"))
    origin, south = points.select(east, north).collect()
    assert origin[0] == pytest.approx(700_000, abs=1e-6) and origin[1] == pytest.approx(6_600_000, abs=1e-6)
    assert south[0] == pytest.approx(700_000, abs=1e-6)
    # a degree of longitude on a standard parallel is as long on the map as on the ellipsoid
    e2 = LAMBERT_93.eccentricity**2
    phi = math.radians(44)
    arc = 6_378_137 * math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2) * math.radians(1)
    moved = spark.createDataFrame([(44.0, 3.5), (44.0, 2.5)], "lat double, lon double").select(east, north).collect()
    radius = LAMBERT_93.apex_northing - south[1]
    turn = 2 * math.asin((moved[0][0] - moved[1][0]) / 2 / radius)
    assert turn * radius == pytest.approx(arc, abs=0.01)


@pytest.mark.parametrize("text, planar, angle", [
    ("12", 12, 12), (" 12 ", 12, None), ("-1,5", -1.5, None), ("-1.5", -1.5, -1.5), ("1.", None, None), ("+1", None, None),
    ("1e3", None, None), ("", None, None), (None, None, None), (" 12", None, None), ("12\n", None, None), ("91", 91, None), ("٣", None, None),
])
def test_coordinate_texts(spark, text, planar, angle):
    row = spark.createDataFrame([(text,)], "t string").select(number("t"), degrees("t", 90)).first()
    assert tuple(row) == (planar, angle)


def test_conflicting_positions(spark):
    schema = "site_id long, extract_date date, x_lambert_93 string, y_lambert_93 string, latitude string, longitude string"
    rows = [
        (1, "700000", "6600000", "46.5", "3"), (2, "700099", "6600000", "46.5", "3"), (3, "700101", "6600000", " 46,5", "3"),
        (3, "700101", "6600000", " 46,5", "3"), (4, "700000", "6600000", "3", "46.5"), (5, "700000", None, "46.5", "3"), (6, "1", "1", "89.5", "3"),
    ]
    table = spark.createDataFrame([(i, *r) for i, *r in rows], schema.replace("extract_date date, ", "")).withColumn("extract_date", F.lit("2026-01-01").cast("date"))
    found = {r["site_id"]: r["gap_m"] for r in positions.position_conflicts(table).collect()}
    assert sorted(found) == [3, 4] and found[3] == pytest.approx(101, abs=1e-5)
    assert positions.position_conflicts(table).count() == 2


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("circles", [positions.CIRCLES, (1.0,)])
def test_nearest_equals_comparing_all_pairs(spark, circles):
    r = random.Random(4)
    # dense spots on borders of cells, at both poles and on both sides of the date line
    centres = [(0, 0), (46.5, 3), (89.99, 10), (-89.995, -170), (12, 179.995), (12, -179.995), (-33, 0.018), (60, 25)]
    near = lambda: (lambda c: (max(-90.0, min(90.0, c[0] + r.gauss(0, 0.01))), (c[1] + r.gauss(0, 0.02) + 180) % 360 - 180))(r.choice(centres))
    sites = [(f"s{i:04}", *near()) for i in range(1500)] + [("twin-b", 46.5, 3.0), ("twin-a", 46.5, 3.0), ("pole", 90.0, 0.0)]
    places = [near() for _ in range(400)] + [(46.5, 3.0), (90.0, 77.0), (0.0, 90.0)]
    expected = {}
    for p in places:
        d, i = min((distance(p, s[1:]), s[0]) for s in sites)
        if d <= 2000:
            expected[p] = (i, d)
    found = positions.nearest(
        spark.createDataFrame(places * 2, "lat double, lon double"), spark.createDataFrame(sites * 2, "id string, lat double, lon double"), 2000, circles
    ).collect()
    assert len(found) == len(expected) > 200
    for row in found:
        i, d = expected[row["lat"], row["lon"]]
        assert row["distance_m"] == pytest.approx(d, abs=1e-4) and row["id"] == i
    assert expected[46.5, 3.0] == ("twin-a", 0)


def test_no_sites_and_no_places(spark):
    pois = spark.createDataFrame([("u", "46.5", "3"), ("u", "46.5", "3"), ("v", None, "3")], "URI_ID_du_POI string, Latitude string, Longitude string")
    sites = spark.createDataFrame([("s", "46.5", "3", "0")], "id_site string, latitude string, longitude string, site_4g string")
    assert sorted(map(tuple, positions.nearest_4g_sites(pois, sites).collect())) == [("u", None, None), ("u", None, None), ("v", None, None)]
    assert positions.nearest_4g_sites(pois.limit(0), sites).count() == 0


def test_places_in_their_cells_are_not_sent_to_every_task(spark):
    # made-up points on a line, about 111 m apart
    at = lambda lat, lon: spark.range(100).select((F.col("id") / 1000).alias(lat), F.lit(0.0).alias(lon))
    found = positions.within(at("lat", "lon"), at("site_lat", "site_lon"), 150.0)
    assert found.count() == 100 + 2 * 99
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
