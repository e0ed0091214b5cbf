"""Delimited files and named tables: round trips and sink laws."""

import os

import pytest

from sitelens.operators.records import conform_to_record
from sitelens.schemas import POI_SCHEMA, text_schema
from sitelens.sinks.files import write_delimited, write_extract
from sitelens.sinks.tables import append_table, replace_table
from sitelens.sources.files import read_csv_or_empty, read_delimited
from sitelens.sources.tables import table_scan
from sitelens.workspace import fresh_name

RECORDS = [("k1", "orange", "val-perdu", 1, 2, 1), ("k2", "ardoise", "val-perdu", 1, 2, 1)]
RECORD_SCHEMA = "key string, operateur string, region string, nb_sites_2g int, nb_sites_3g int, nb_sites_4g int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_extract_round_trip_keeps_values(spark, scratch):
    # made-up values: outer spaces, separators, quotes and accents
    data = [(" Orange", "a;b", 'say "hi"', "Île", None), ("Orange ", "", "x", "é", "1")]
    df = spark.createDataFrame(data, text_schema(["a", "b", "c", "d", "e"]))
    write_extract(df, f"{scratch}/extract", ";")
    back = read_delimited(spark, f"{scratch}/extract", ";")
    assert back.columns == ["a", "b", "c", "d", "e"]
    got = rows(back)
    # an empty text comes back as null, as CSV cannot tell them apart
    assert got == rows(df.na.replace("", None)) or got == rows(df)


def test_delimited_missing_path_is_error(spark, scratch):
    with pytest.raises(Exception):
        read_delimited(spark, f"{scratch}/nothing-here", ";").collect()


def test_csv_or_empty(spark, scratch):
    empty = read_csv_or_empty(spark, f"{scratch}/absent", POI_SCHEMA)
    assert empty.count() == 0 and empty.columns == list(POI_SCHEMA.names)
    assert read_csv_or_empty(spark, f"{scratch}/absent/*.csv").count() == 0
    df = spark.createDataFrame([("a,b", 'q"x', "line1\nline2")], text_schema(["n", "q", "d"]))
    write_extract(df, f"{scratch}/poi", ",")
    back = read_csv_or_empty(spark, f"{scratch}/poi")
    assert rows(back) == [("a,b", 'q"x', "line1\nline2")]
    assert read_csv_or_empty(spark, f"{scratch}/po*").count() == 1


def test_csv_sink_replaces_and_counts(spark, scratch):
    target = f"{scratch}/out"
    df = spark.createDataFrame([(" x ", 1), ("y", None)], "name string, n bigint")
    report = write_delimited(df, target)
    assert report.rows == 2 and len(report.preview) == 2
    report = write_delimited(df.limit(1), target)
    back = spark.read.option("header", True).csv(target)
    assert report.rows == 1 and back.count() == 1
    assert all(t == "string" for _, t in back.dtypes)


def test_table_append_replace_scan(spark, scratch):
    db = fresh_name("t")
    location = f"{scratch}/{db}"
    df = spark.createDataFrame(RECORDS, RECORD_SCHEMA)
    append_table(df, f"{db}.counts", location)
    append_table(df.select(*reversed(df.columns)), f"{db}.counts", location)
    # columns are matched by name: the reversed append doubles every row
    assert rows(table_scan(spark, f"{db}.counts")) == sorted(rows(df) * 2, key=repr)
    replace_table(df, f"{db}.sibling", location)
    replace_table(df.limit(1), f"{db}.counts", location)
    assert table_scan(spark, f"{db}.counts").count() == 1
    assert rows(table_scan(spark, f"{db}.sibling")) == rows(df)
    assert os.path.isdir(f"{location}/{db}.db")


def test_conform_refuses_missing_field(spark):
    df = spark.createDataFrame([("k", "o", "r", 1, 2)], "key string, operateur string, region string, nb_sites_2g int, nb_sites_3g int")
    with pytest.raises(ValueError):
        conform_to_record(df)
    wide = spark.createDataFrame([(9, "k", "o", "r", 1, 2, 3)], "extra int, key string, operateur string, region string, nb_sites_2g bigint, nb_sites_3g int, nb_sites_4g int")
    out = conform_to_record(wide)
    assert out.columns == ["key", "operateur", "region", "nb_sites_2g", "nb_sites_3g", "nb_sites_4g"]
    assert out.schema["nb_sites_2g"].dataType.simpleString() == "int"


def test_cli_site_counts_report(spark, scratch):
    from sitelens import cli

    cols = ["nom_op", "nom_reg", "x_lambert_93", "y_lambert_93", "site_2g", "site_3g", "site_4g"]
    # made-up extract rows
    df = spark.createDataFrame(
        [(" Orange", "Bretagne", "1", "2", "1", "1", "0"), ("Orange", "Bretagne", None, "3", "1", "0", "0")], text_schema(cols)
    )
    write_extract(df, f"{scratch}/extract", ";")
    cli.main(["site-counts", "--extract", f"{scratch}/extract", "--output", f"{scratch}/report"])
    back = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/report_ds2")
    assert rows(back) == sorted([(" Orange", "Bretagne", "1", "1", None), ("Orange", "Bretagne", "1", None, None)], key=repr)
    cli.main(["coordinates", "--extract", f"{scratch}/extract", "--output", f"{scratch}/report"])
    coords = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/report_ds1")
    assert rows(coords) == [("Bretagne", '["3"]')]


def test_delimited_single_file_and_other_errors(spark, scratch):
    import glob

    df = spark.createDataFrame([("a", "1"), ("b", None)], text_schema(["k", "v"]))
    write_extract(df.coalesce(1), f"{scratch}/one", ";")
    (single,) = glob.glob(f"{scratch}/one/*.csv")
    assert rows(read_delimited(spark, single, ";")) == rows(df)
    # an unknown file system is an error, not an empty table
    with pytest.raises(Exception):
        read_csv_or_empty(spark, "nosuchfs://bucket/poi.csv").collect()


def test_csv_sink_empty_input(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "name string, n bigint").where("n > 1")
    report = write_delimited(df, f"{scratch}/empty")
    assert (report.rows, report.preview) == (0, [])


def test_csv_or_empty_on_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/no-files")
    got = read_csv_or_empty(spark, f"{scratch}/no-files", POI_SCHEMA)
    assert got.count() == 0 and got.columns == list(POI_SCHEMA.names)


def test_a_failed_replace_leaves_the_table_readable(spark, scratch):
    from sitelens import workspace
    from sitelens.sinks.tables import replace_table

    table = f"{workspace.fresh_name('safe')}.numbers"
    replace_table(spark.range(3), table, scratch)
    failing = spark.range(2).selectExpr("if(id < 2, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        replace_table(failing, table, scratch)
    assert spark.table(table).count() == 3
    replace_table(spark.range(5), table, scratch)
    assert spark.table(table).count() == 5


def test_preview_of_long_values_is_short(spark, scratch):
    from sitelens.sinks.files import write_delimited

    report = write_delimited(spark.createDataFrame([("x" * 50_000,)], "v string"), f"{scratch}/long")
    assert len(report.preview[0]["v"]) == 200
    assert len(spark.read.option("header", True).csv(f"{scratch}/long").first()["v"]) == 50_000


def test_extracts_with_another_header_order_are_refused(spark, scratch):
    from sitelens.sources.files import read_delimited

    os.makedirs(f"{scratch}/mixed")
    for name, lines in (("a", "x;y\n1;2\n" * 1), ("b", "y;x\n2;1\n")):
        with open(f"{scratch}/mixed/{name}.csv", "w") as f:
            f.write(lines)
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, f"{scratch}/mixed", ";").collect()
