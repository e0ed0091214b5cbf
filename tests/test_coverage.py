"""Areas of continuous coverage and upgrade plans against comparing all pairs."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators import coverage
from tests.test_positions import distance

DAYS = [datetime.date(2025, 6, 30), datetime.date(2025, 9, 30)]


def areas_by_all_pairs(sites):
    """Island and size of each of ``sites`` {id: (x, y)}."""
    found, fresh = {}, set(sites)
    for root in sorted(sites):
        if root not in fresh:
            continue
        fresh.discard(root)
        area, ahead = [root], [root]
        while ahead:
            x, y = sites[ahead.pop()]
            near = [s for s in fresh if (sites[s][0] - x) ** 2 + (sites[s][1] - y) ** 2 <= 4000**2]
            fresh.difference_update(near)
            area += near
            ahead += near
        found |= {s: (root, len(area)) for s in area}
    return found


def test_areas_equal_following_all_links(spark):
    r = random.Random(7)
    rows, expected = [], {}
    for day, spread in zip(DAYS, (60_000, 45_000)):
        sites = {i: (r.randint(-spread, spread), r.randint(-spread, spread)) for i in r.sample(range(10_000), 300)}
        # two dense blocks exactly 4 km apart, linked by one inner pair only
        sites |= {20_000 + i: (200_000 - r.randint(1, 900), r.randint(0, 900)) for i in range(60)}
        sites |= {30_000 + i: (204_000 + r.randint(1, 900), r.randint(0, 900)) for i in range(60)}
        sites |= {40_000: (200_000, 450), 40_001: (204_000, 450)}
        # a row of sites 4 km apart, and one that is a metre too far
        sites |= {50_000 - i: (500_000 + 4000 * i, 0) for i in range(40)} | {60_000: (500_000, 4001)}
        rows += [(day, i, str(x), f" {y},0", "1") for i, (x, y) in sites.items()]
        expected |= {(day, i): v for i, v in areas_by_all_pairs(sites).items()}
    rows += rows[:50] + [(DAYS[0], 1_000_000, "0", "0", "0"), (DAYS[0], 1_000_001, None, "0", "1"), (DAYS[0], 1_000_002, "n/a", "0", "1")]
    table = spark.createDataFrame(rows, "extract_date date, site_id long, x_lambert_93 string, y_lambert_93 string, site_4g string")
    found = coverage.coverage_islands(table).collect()
    assert len(found) == len(expected)
    assert {(row["extract_date"], row["site_id"]): (row["island"], row["sites"]) for row in found} == expected
    assert coverage.coverage_islands(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([("k", a, b) for a, b in zip(order, order[1:])] + [("other", 5, 5), ("other", 7, 9)], "k string, a long, b long")
    found = sorted(map(tuple, coverage.components(links, "k").collect()))
    assert found == [("k", i, 0) for i in range(1, 200)] + [("other", 9, 7)]


@pytest.mark.parametrize("upgrades", [3, 50])
def test_plan_equals_choosing_by_all_pairs(spark, upgrades):
    r = random.Random(11)
    spot = lambda: (round(46 + r.random() / 8, 4), round(3 + r.random() / 8, 4))
    pois = [(f"p{i}", *spot()) for i in range(150)]
    sites = [(f"s{i % 35:02}", *spot(), "1" if i % 35 < 4 else r.choice(["0", None, " 1"])) for i in range(45)]
    with_4g = {s[0] for s in sites if s[3] == "1"}
    near = lambda p, s: distance(p[1:], s[1:3]) <= 2000
    left = {p for p in pois if not any(near(p, s) for s in sites if s[3] == "1")}
    expected = []
    while len(expected) < upgrades:
        gains = {i: {p for p in left for s in sites if s[0] == i and near(p, s)} for i in {s[0] for s in sites} - with_4g}
        best = min(gains, key=lambda i: (-len(gains[i]), i))
        if not gains[best]:
            break
        expected.append((len(expected) + 1, best, len(gains[best])))
        left -= gains[best]
    text = lambda rows, schema: spark.createDataFrame([tuple(None if v is None else str(v) for v in row) for row in rows], schema)
    places = text(pois + pois[:9] + [("nowhere", None, 3)], "URI_ID_du_POI string, Latitude string, Longitude string")
    table = text(sites * 2, "id_site string, latitude string, longitude string, site_4g string")
    assert [tuple(row) for row in coverage.upgrade_plan(places, table, upgrades).orderBy("rank").collect()] == expected
    assert coverage.upgrade_plan(places, table.where(F.lit(False)), upgrades).count() == 0
