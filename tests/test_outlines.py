"""Outlines against hulls made in one process, and overlap estimates against
exact counts."""

import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators import outlines, overlaps
from sitelens.plans import over_tables as q


def one_process_hull(points):
    """Every point that is not inside or on a line between others, anticlockwise."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def turn(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    # walk around the points, always to the one with all others on the left
    found = [points[0]]
    while True:
        a, best = found[-1], None
        for p in points:
            if p == a:
                continue
            t = turn(a, best, p) if best else -1
            farther = best and t == 0 and (p[0] - a[0]) ** 2 + (p[1] - a[1]) ** 2 > (best[0] - a[0]) ** 2 + (best[1] - a[1]) ** 2
            if best is None or t < 0 or farther:
                best = p
        if best == found[0]:
            return found
        found.append(best)


def found_outlines(spark, groups):
    rows = [(name, *p) for name, points in groups.items() for p in points]
    points = spark.createDataFrame(rows, "name string, x long, y long").repartition(5)
    return {r["name"]: [tuple(c) for c in r["corners"]] for r in outlines.outlines(points, "name").collect()}


@pytest.mark.parametrize("part_points", [outlines.PART_POINTS, 7])
def test_outlines_equal_one_process(spark, monkeypatch, part_points):
    monkeypatch.setattr(outlines, "PART_POINTS", part_points)
    monkeypatch.setattr(outlines, "PARTS_JOINED", 5)
    r = random.Random(2)
    groups = {
        "small numbers": [(r.randrange(12), r.randrange(12)) for _ in range(300)],
        None: [(int(r.gauss(0, 1e8)), int(r.gauss(0, 1e8))) for _ in range(600)],
        "line": [(i, 2 * i) for i in range(-20, 20)],
        "upright": [(3, i) for i in range(9)],
        "flat": [(i, 3) for i in range(9)],
        "place": [(5, 5)] * 4,
        "farthest": [(s * 999_999_999, t * 999_999_999) for s in (-1, 1) for t in (-1, 1)] * 2,
        "rectangle": [(x, y) for x in range(4) for y in range(5)],
    }
    assert found_outlines(spark, groups) == {name: one_process_hull(points) for name, points in groups.items()}


def test_carrier_outlines(spark):
    texts = [("0", "0"), ("10,5", " 0 "), ("10.5", "0"), ("0", "7.25"), ("1", "1"), ("x", "1"), ("12345678", "1"), ("1.234", "1"), (None, "5")]
    sites = spark.createDataFrame([(None, "R", *t) for t in texts], "nom_op string, nom_reg string, x_lambert_93 string, y_lambert_93 string")
    found = sorted(map(tuple, outlines.carrier_outlines(sites).collect()), key=lambda r: r[2])
    assert found == [(None, "R", 1, 0.0, 0.0), (None, "R", 2, 10.5, 0.0), (None, "R", 3, 0.0, 7.25)]
    assert outlines.carrier_outlines(sites.limit(0)).count() == 0


def test_overlap_estimates_are_near_the_exact_counts(spark):
    # three extracts of 60,000 sites; each one replaces a tenth of those before
    days = spark.createDataFrame([(i, f"2026-0{i + 1}-01") for i in range(3)], "n int, day string")
    sites = spark.range(60_000).crossJoin(days).select(
        (F.col("id") + 6000 * F.col("n")).alias("site_id"), F.to_date("day").alias("extract_date"), F.when(F.col("id") % 3 > 0, "Azur").alias("nom_op")
    )
    summaries = overlaps.site_summaries(sites.union(sites))
    assert summaries.agg(F.max(F.octet_length("sites"))).first()[0] <= 8 * 2**overlaps.LG_ENTRIES + 100
    found = overlaps.overlap_estimates(summaries).collect()
    assert len(found) == 6
    for r in found:
        share, months = (40_000 if r["nom_op"] else 20_000) / 60_000, r["later"].month - r["earlier"].month
        both, either = share * (60_000 - 6000 * months), share * (60_000 + 6000 * months)
        assert abs(r["sites_both"] - both) < 0.05 * either and abs(r["sites_either"] - either) < 0.05 * either


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlaps_of_the_stored_extracts(spark, data_dir, scale):
    extracts = spark.read.parquet(f"{data_dir}/{scale}/site_extracts.parquet").select("site_id", "extract_date", "nom_op").distinct().collect()
    sites = {}
    for r in extracts:
        sites.setdefault((r["nom_op"], r["extract_date"]), set()).add(r["site_id"])
    found = q.site_overlaps(spark, f"{data_dir}/{scale}").collect()
    assert {(r["nom_op"], r["earlier"], r["later"]) for r in found} == {(a, d, e) for a, d in sites for b, e in sites if a == b and d < e}
    for r in found:
        a, b = sites[r["nom_op"], r["earlier"]], sites[r["nom_op"], r["later"]]
        assert abs(r["sites_both"] - len(a & b)) <= 0.05 * len(a | b) and abs(r["sites_either"] - len(a | b)) <= 0.05 * len(a | b)
