"""Site transforms on hand-written rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from sitelens.functions import coordinate_text, flag_indicator, flag_is_set
from sitelens.operators import sites
from sitelens.schemas import text_schema

COLS = ["nom_op", "nom_reg", "x_lambert_93", "y_lambert_93", "site_2g", "site_3g", "site_4g"]

# made-up extract rows: repeats, case variants, null keys, null and dirty flags
ROWS = [
    ("Orange", "Bretagne", "350000", "6790000", "1", "1", "0"),
    ("Orange", "Bretagne", "350000", "6790000", "1", "1", "0"),
    ("ORANGE", "Bretagne", "351000", None, "0", "1", "1"),
    ("Orange", "Île-de-France", None, None, "01", "n/a", "1.0"),
    ("Orange", "Corse", "1180000", "6110000", "1", None, "1"),
    ("Orange", None, "600000", "6500000", "0", "0", "0"),
    ("Indigo", "Bretagne", "352000", "6791000", " 1", "2", "1.9"),
    (None, "Bretagne", "353000", "6792000", "1", "0", "0"),
]


@pytest.fixture()
def extract(spark):
    return spark.createDataFrame(ROWS, text_schema(COLS))


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_site_counts_edge_rows(extract):
    got = as_set(sites.site_counts(extract))
    assert got == sorted(
        [
            ("Orange", "Bretagne", 2, 2, None),
            ("ORANGE", "Bretagne", None, 1, 1),
            ("Orange", "Île-de-France", 1, None, 1),
            ("Orange", None, None, None, None),
            ("Indigo", "Bretagne", None, None, 1),
            (None, "Bretagne", 1, None, None),
        ],
        key=repr,
    )
    schema = sites.site_counts(extract).schema
    assert [f.dataType.simpleString() for f in schema.fields] == ["string", "string", "bigint", "bigint", "bigint"]


def test_site_coordinates_edge_rows(extract):
    got = {r["nom_reg"]: r["coordinates"] for r in sites.site_coordinates(extract, "orange").collect()}
    assert got == {
        "Bretagne": ["350000, 6790000", "350000, 6790000", "351000"],
        "Corse": ["1180000, 6110000"],
        "Île-de-France": [""],
        None: ["600000, 6500000"],
    }


def test_carrier_filter_ignores_case_only(spark):
    df = spark.createDataFrame(
        [("Orange",), ("ORANGE",), ("orange",), (" Orange",), ("Orange ",), (None,), ("Orangé",)], "nom_op string"
    )
    kept = sorted(r[0] for r in sites.filter_carrier(df, "orange").collect())
    assert kept == ["ORANGE", "Orange", "orange"]
    assert as_set(sites.filter_carrier(df, "ORANGE")) == as_set(sites.filter_carrier(df, "orange"))
    with pytest.raises(ValueError):
        sites.filter_carrier(df, None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1", True), ("01", True), ("+1", True), ("1.0", True), ("1.9", True), ("1.", True), ("001.25", True),
        (" 1", False), ("1 ", False), ("1,0", False), ("0", False), ("2", False), ("-1", False), ("11", False),
        ("n/a", False), ("true", False), ("1e0", False), ("0.0", False), ("1\n", False), (None, None),
    ],
)
def test_flag_set_rule(spark, text, expected):
    row = spark.createDataFrame([(text,)], "f string").select(flag_is_set("f"), flag_indicator("f")).first()
    assert row[0] == expected
    assert row[1] == (1 if expected else None)


def test_flag_rule_does_not_depend_on_ansi(spark):
    df = spark.createDataFrame([("1.0",), ("n/a",), ("1",)], "f string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([r[0] for r in df.select(flag_is_set("f")).collect()])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1] == [True, False, True]


def test_coordinate_text_nulls(spark):
    df = spark.createDataFrame([("1", "2"), ("1", None), (None, "2"), (None, None)], "x string, y string")
    assert [r[0] for r in df.select(coordinate_text("x", "y")).collect()] == ["1, 2", "1", "2", ""]


def test_tuples_and_pairs(extract):
    tuples = {r["nom_reg"]: r["coordinates"] for r in sites.site_coordinate_tuples(extract, "orange").collect()}
    assert tuples["Bretagne"] == ["(350000, 6790000)", "(350000, 6790000)", "(351000, null)"]
    assert tuples["Île-de-France"] == ["(null, null)"]
    pairs = {r["nom_reg"]: [tuple(p) for p in r["coordinates"]] for r in sites.site_coordinate_pairs(extract, "orange").collect()}
    assert pairs["Bretagne"] == [("350000", "6790000"), ("350000", "6790000"), ("351000", None)]


def test_filters_split_the_table(extract):
    complete = sites.filter_complete_flags(extract).count()
    incomplete = sites.incomplete_site_rows(extract).count()
    assert (complete, incomplete) == (7, 1)


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,), (None,), (" a",)], "c string")
    assert sites.distinct_count(df, "c").first()[0] == 4
    empty = spark.createDataFrame([], "c string")
    assert sites.distinct_count(empty, "c").first()[0] == 0


def test_drop_duplicates_whole_rows(extract):
    assert sites.drop_duplicates(extract).count() == 7


def test_drop_duplicates_by_key_and_order(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("j", 2, "only")], "k string, n int, v string")
    got = as_set(sites.drop_duplicates(df, ["k"], [F.col("n")]))
    assert got == sorted([("k", 3, "new"), ("j", 2, "only")], key=repr)


def test_preview_is_ordered_nulls_first(spark):
    df = spark.createDataFrame([("b", "1"), ("a", None), ("a", "0"), (None, "z")], "id string, v string")
    assert [tuple(r) for r in sites.preview_rows(df, 3).collect()] == [(None, "z"), ("a", None), ("a", "0")]


def test_row_count_includes_null_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("a", "b")], "a string, b string")
    assert sites.row_count(df).first()[0] == 3


def test_approx_distinct_within_bound(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).cast("string").alias("c"))
    df = df.union(spark.createDataFrame([(None,)], "c string"))
    est = sites.approx_distinct_count(df, "c", "n").first()[0]
    assert abs(est - 5001) / 5001 <= 0.05


def test_results_do_not_depend_on_partitioning(extract):
    a = as_set(sites.site_counts(extract))
    b = as_set(sites.site_counts(extract.repartition(7)))
    c = as_set(sites.site_counts(extract.coalesce(1)))
    assert a == b == c


def test_update_dates_in_three_forms(spark):
    from sitelens.functions.dates import update_month

    df = spark.createDataFrame(
        [("2024-02-29",), ("31/12/2025",), ("2025-01-05T00:00:00Z",), ("2024-02-30",), ("5/1/2024",), ("",), (None,)],
        "date_maj string",
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            got = [r[0] for r in df.select(update_month("date_maj")).collect()]
            assert got == ["2024-02", "2025-12", "2025-01", None, None, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_updates_per_month(spark):
    df = spark.createDataFrame(
        [("Orange", "2024-01-02"), ("Orange", "03/01/2024"), ("Orange", None), ("Azur", "2024-01-02T00:00:00Z")],
        "nom_op string, date_maj string",
    )
    got = as_set(sites.updates_per_month(df))
    assert got == sorted([("Orange", "2024-01", 2), ("Orange", None, 1), ("Azur", "2024-01", 1)], key=repr)
