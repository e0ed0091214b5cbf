"""Message parsing on hand-written values, including malformed ones."""

import datetime as dt

import pytest

from sitelens.operators import messages as msg
from sitelens.sources.kafka import LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def log_rows(spark, values, topic="operator-info"):
    """A made-up message log: one record per value, offsets 0, 1, 2, ..."""
    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, 0, i, T0 + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


CASES = [
    ("20801;Orange;Finistère;Bretagne;29", (20801, "Orange", "Finistère", "Bretagne", 29), True),
    ("+8;;;;01", (8, "", "", "", 1), True),
    ("9;Indigo;Corse-du-Sud;Corse;2A", (9, "Indigo", "Corse-du-Sud", "Corse", None), False),
    (";Azur;Ain;Rhône;1", (None, "Azur", "Ain", "Rhône", 1), False),
    ("8;a;b;c;7;extra", (8, "a", "b", "c", None), False),
    ("8;a", (8, "a", None, None, None), False),
    (" 8;a;b;c;7", (None, "a", "b", "c", 7), False),
    ("2147483648;a;b;c;7", (None, "a", "b", "c", 7), False),
    ("-2147483648;a;b;c;7", (-2147483648, "a", "b", "c", 7), True),
    ('8;"a;b";c;d;7', (8, '"a', 'b"', "c", None), False),
    ("8;a;b;c;7\r", (8, "a", "b", "c", None), False),
    ("﻿8;a;b;c;7", (None, "a", "b", "c", 7), False),
    ("007;a;b;c;7.0", (7, "a", "b", "c", None), False),
    ("٣;a;b;c;7", (None, "a", "b", "c", 7), False),
    ("", (None, None, None, None, None), False),
    (None, (None, None, None, None, None), False),
]


def test_lenient_parse_and_validity(spark):
    values = [c[0] for c in CASES]
    log = log_rows(spark, values)
    parsed = [tuple(r) for r in msg.parse_records(log, keep=("offset",)).orderBy("offset").drop("offset").collect()]
    assert parsed == [c[1] for c in CASES]
    valid = [r["well_formed"] for r in msg.message_validation(log).orderBy("offset").collect()]
    assert valid == [c[2] for c in CASES]


def test_split_fields_keeps_rest_in_fifth(spark):
    log = log_rows(spark, ["a;b", "", "a;;b;c;d;e", None])
    got = [r[0] for r in msg.message_fields(log).collect()]
    assert got == [["a", "b"], [""], ["a", "", "b", "c", "d;e"], None]


def test_message_codes(spark):
    log = log_rows(spark, ["007;x", "+7", " 7;x", "7.0", "2A;b", None])
    got = [tuple(r) for r in msg.message_codes(log).collect()]
    assert got == [("007", 7), ("+7", 7), (" 7", None), ("7.0", None), ("2A", None), (None, None)]


def test_strict_parse_fails_on_malformed(spark):
    good = log_rows(spark, ["1;a;b;c;2", "3;d;e;f;4"])
    assert msg.parse_records_strict(good).count() == 2
    bad = log_rows(spark, ["1;a;b;c;2", "x;a;b;c;2"])
    with pytest.raises(Exception, match="malformed carrier message"):
        msg.parse_records_strict(bad).count()


def test_strict_failure_writes_nothing(spark, scratch):
    bad = log_rows(spark, ["1;a;b;c;2", "x;a;b;c;2"])
    target = f"{scratch}/strict"
    with pytest.raises(Exception):
        msg.parse_records_strict(bad).write.parquet(target)
    import os

    assert not os.path.exists(f"{target}/_SUCCESS")
    leftovers = [f for f in os.listdir(target) if f.endswith(".parquet")] if os.path.exists(target) else []
    assert leftovers == []


def test_parse_same_under_ansi_modes(spark):
    log = log_rows(spark, [c[0] for c in CASES])
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        out = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            out.append([tuple(r) for r in msg.parse_records(log).collect()])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert out[0] == out[1]


def test_redeliveries_and_latest(spark):
    rows = [
        (None, b"5;A;d1;r;1", "operator-info", 0, 0, T0, 0),
        (None, b"5;A;d1;r;1", "operator-info", 0, 0, T0, 0),  # redelivered copy
        (None, b"5;B;d2;r;1", "operator-info", 0, 1, T0 + dt.timedelta(hours=1), 0),
        (None, b"5;LATE;d3;r;1", "operator-info", 0, 2, T0 - dt.timedelta(days=1), 0),  # late record
        (None, b"6;C;d;r;2", "operator-info-backfill", 3, 0, T0, 0),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    assert msg.drop_redeliveries(log).count() == 4
    latest = {(r["code_op"], r["insee_dep"]): r["nom_op"] for r in msg.latest_per_carrier_department(log).collect()}
    assert latest == {(5, 1): "B", (6, 2): "C"}
    counts = {r["code_op"]: (r["messages"], r["first_seen"], r["last_seen"]) for r in msg.counts_per_carrier(log).collect()}
    assert counts[5] == (3, T0 - dt.timedelta(days=1), T0 + dt.timedelta(hours=1))
    assert counts[6][0] == 1


def test_quarantine_rows(spark):
    log = log_rows(spark, ["1;a;b;c;2", "bad", None])
    got = [(r["offset"], r["value"]) for r in msg.quarantine_rows(log).orderBy("offset").collect()]
    assert got == [(1, "bad"), (2, None)]


def test_quarantine_does_not_split_messages(spark):
    plan = msg.quarantine_rows(log_rows(spark, ["bad"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "split(" not in plan


def test_topic_subscription(spark):
    a = log_rows(spark, ["1;a;b;c;2"], topic="operator-info")
    b = log_rows(spark, ["3;a;b;c;4"], topic="other")
    got = [r[0] for r in msg.message_values(a.union(b), ["operator-info"]).collect()]
    assert got == ["1;a;b;c;2"]


def test_key_conflicts(spark):
    # made-up messages: key, value, headers
    relay = [("producer", b"relay-1"), ("format", b"csv"), ("producer", b"shop-2"), ("Producer", b"x")]
    cases = [
        (b"007", b"7;A", relay),
        (b"8", b"7;A", relay),
        (b"Orange", b"7", None),
        (b" 7", b"7;A", []),
        (b"7", None, [("producer", b"relay-1"), ("producer", None)]),
        (None, b"7;A", relay),
    ]
    rows = [(k, v, "keyed", 0, i, h) for i, (k, v, h) in enumerate(cases)]
    schema = "key binary, value binary, topic string, partition int, offset long, headers array<struct<key string, value binary>>"
    found = msg.key_conflicts(spark.createDataFrame(rows + rows, schema)).orderBy("offset").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 8, 7, "shop-2"), (2, None, 7, None), (3, None, 7, None), (4, 7, None, None)]


def test_key_conflicts_over_a_log(spark, data_dir):
    from sitelens.plans.over_tables import message_key_conflicts

    found = message_key_conflicts(spark, f"{data_dir}/odd")
    assert found.count() == found.select("topic", "partition", "offset").distinct().count()
