"""Successive extracts: changes between them, and counts valid at a time."""

import datetime as dt

from pyspark.sql import functions as F

from sitelens.operators.extracts import extract_changes, messages_with_site_counts
from tests.test_plans import count_exchanges

D = [dt.date(2026, 1, 1), dt.date(2026, 4, 1), dt.date(2026, 7, 1)]


def changes(spark, rows, schema="site_id long, extract_date date, nom_op string, `x.y` double"):
    found = extract_changes(spark.createDataFrame(rows, schema)).collect()
    return sorted((D.index(r["extract_date"]), r["site_id"], r["change"], r["changed_columns"]) for r in found)


def test_added_removed_and_changed(spark):
    rows = [
        # always there and never changed, re-exported twice
        *[(1, d, "Orange", None) for d in D for _ in range(2)],
        # misses one extract
        (2, D[0], "Orange", 1.0), (2, D[2], "Orange", 1.0),
        # changes: case, then null
        (3, D[0], "Orange", 1.0), (3, D[1], "ORANGE", 1.0), (3, D[2], None, None),
        # only in the last one, only in the first one
        (4, D[2], "Free", 1.0), (5, D[0], "Free", 1.0),
    ]
    assert changes(spark, rows) == [
        (1, 2, "removed", []), (1, 3, "changed", ["nom_op"]), (1, 5, "removed", []),
        (2, 2, "added", []), (2, 3, "changed", ["nom_op", "x.y"]), (2, 4, "added", []),
    ]


def test_one_extract_or_none_has_no_changes(spark):
    assert changes(spark, [(1, D[0], "Orange", 1.0)]) == [] == changes(spark, [])


def test_extracts_are_compared_in_one_shuffle(spark, data_dir):
    assert count_exchanges(extract_changes(spark.read.parquet(f"{data_dir}/sf0.001/site_extracts.parquet"))) == 1


def test_messages_find_the_extract_valid_at_their_time(spark):
    schema = "extract_date date, nom_op string, nom_reg string, site_2g string, site_3g string, site_4g string"
    extracts = spark.createDataFrame(
        [(D[0], "A", "R", "1", "0", "1"), (D[0], "A", "R", "1", "0", "1"), (D[1], "A", "R", "1", "1", "0"), (D[1], None, "R", "1", "1", "1")], schema
    )
    # made-up messages: before the first extract, within the first, on the second's day, after it
    times = ["2025-12-31 23:59:59", "2026-03-31 23:59:59", "2026-04-01 00:00:00", "2027-01-01 00:00:00"]
    values = [b"7;A;d;R;1"] * 4 + [b"7;B;d;R;1", b"7", b"x;A;d;R;1"]
    log = spark.createDataFrame(
        [(v, "t", 0, i, (times + times)[i]) for i, v in enumerate(values)], "value binary, topic string, partition int, offset long, at string"
    ).withColumn("timestamp", F.to_timestamp("at"))
    found = sorted(tuple(r)[2:] for r in messages_with_site_counts(log.union(log), extracts).collect())
    assert found == [
        (0, 7, "A", "R", None, None, None, None),
        (1, 7, "A", "R", D[0], 2, None, 2),
        (2, 7, "A", "R", D[1], 1, 1, None),
        (3, 7, "A", "R", D[1], 1, 1, None),
        (4, 7, "B", "R", None, None, None, None),
        (5, 7, None, None, D[0], None, None, None),
    ]
    assert messages_with_site_counts(log, extracts.limit(0)).where("extract_date IS NULL AND nb_sites_2g IS NULL").count() == 6
