"""Keyed tables: cell-wise upserts, replays, scans by catalog, snapshots."""

import json

import pytest
from pyspark.sql import functions as F

from sitelens.operators.keyed import Catalog, latest_row_per_key, latest_value_per_key, project_by_catalog
from sitelens.plans.jobs import SITECOUNT_CATALOG, compact_keyed_table, sitecount_table
from sitelens.sinks.snapshot import SnapshotTable

PUT_SCHEMA = (
    "key string, operateur string, region string, nb_sites_2g int, nb_sites_3g int, nb_sites_4g int,"
    " batch_id bigint, write_id bigint"
)

# made-up puts, named for what happens to their row
FIRST = [
    ("overwritten", "Azur", "Vallon", 40, 31, 12, 0, 10),
    ("kept", "Cobalt", "Haute-Lande", 8, None, 3, 0, 11),
    ("completed", "Azur", None, None, 15, None, 0, 12),
]
SECOND = [
    ("overwritten", None, None, 44, None, None, 1, 20),
    ("completed", None, "Marais", 6, None, 2, 1, 21),
    ("fresh", "Cobalt", "Vallon", 1, 1, None, 1, 22),
    (None, "Cobalt", "Vallon", 9, 9, 9, 1, 23),
]
CURRENT = {
    "overwritten": ("overwritten", "Azur", "Vallon", 44, 31, 12),
    "kept": ("kept", "Cobalt", "Haute-Lande", 8, None, 3),
    "completed": ("completed", "Azur", "Marais", 6, 15, 2),
    "fresh": ("fresh", "Cobalt", "Vallon", 1, 1, None),
}


def current(*keys):
    return sorted((CURRENT[k] for k in keys or CURRENT), key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_only_written_cells(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    report = table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    assert (report.puts, report.rejected) == (4, 1)
    expected = current()
    assert rows(table.current()) == expected
    # applying batch 1 again changes nothing
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    assert rows(table.current()) == expected


def test_upsert_matches_direct_merge_in_any_batch_order(spark, scratch):
    puts = spark.createDataFrame(FIRST + SECOND, PUT_SCHEMA)
    direct = rows(latest_value_per_key(puts, "key", [c.name for c in SITECOUNT_CATALOG.value_columns], ["batch_id", "write_id"]))
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    assert rows(table.current()) == direct


def test_scan_with_narrower_catalog(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST + SECOND, PUT_SCHEMA))
    catalog = Catalog.from_json(
        json.dumps(
            {
                "table": {"namespace": "operator", "name": "sitecount"},
                "rowkey": "key",
                "columns": {
                    "key": {"cf": "rowkey", "col": "key", "type": "string"},
                    "operateur": {"cf": "primary", "col": "operateur", "type": "string"},
                    "nb_sites_4g": {"cf": "cf1", "col": "nb_sites_4g", "type": "int"},
                },
            }
        )
    )
    got = table.current(catalog)
    assert got.columns == ["key", "operateur", "nb_sites_4g"]
    assert rows(got) == sorted([(r[0], r[1], r[5]) for r in current()], key=repr)


def test_empty_table_reads_empty(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/never-written")
    assert table.current().count() == 0
    assert table.current().columns == [c.name for c in SITECOUNT_CATALOG.columns]


def test_latest_whole_put(spark):
    puts = spark.createDataFrame(FIRST + SECOND, PUT_SCHEMA)
    got = {r["key"]: tuple(r) for r in latest_row_per_key(puts, "key", ["batch_id", "write_id"]).collect()}
    assert got["overwritten"] == SECOND[0] and got["kept"] == FIRST[1]
    assert None not in got


def test_project_by_catalog_types_and_metadata(spark):
    catalog = Catalog.from_json(
        json.dumps(
            {
                "table": {"namespace": "operator", "name": "info"},
                "rowkey": "code_op",
                "columns": {
                    "code_op": {"cf": "rowkey", "col": "code_op", "type": "string"},
                    "insee_dep": {"cf": "info", "col": "insee_dep", "type": "int"},
                },
            }
        )
    )
    df = spark.createDataFrame([(-5, 1, "x"), (7, None, "y")], "code_op int, insee_dep int, extra string")
    out = project_by_catalog(df, catalog)
    assert out.columns == ["code_op", "insee_dep"]
    assert [tuple(r) for r in out.collect()] == [("-5", 1), ("7", None)]
    assert out.schema["insee_dep"].metadata == {"cf": "info", "col": "insee_dep"}
    with pytest.raises(ValueError):
        project_by_catalog(df.drop("insee_dep"), catalog)


def test_snapshot_versions(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    snap_path = f"{scratch}/snapshot"
    first = rows(compact_keyed_table(table, snap_path))
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    second = rows(compact_keyed_table(table, snap_path))
    assert first != second
    assert second == rows(table.current())
    assert SnapshotTable(spark, snap_path).versions() == [0, 1]


def test_hot_key_merges_partially(spark, scratch):
    """A key written by every put still ends as one row with the newest cells."""
    n = 5000
    puts = spark.range(n).select(
        F.lit("sc-national").alias("key"),
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("op"), F.col("id").cast("string"))).alias("operateur"),
        F.lit(None).cast("string").alias("region"),
        F.col("id").cast("int").alias("nb_sites_2g"),
        F.lit(None).cast("int").alias("nb_sites_3g"),
        F.lit(None).cast("int").alias("nb_sites_4g"),
        (F.col("id") % 10).alias("batch_id"),
        F.col("id").alias("write_id"),
    ).repartition(16)
    table = sitecount_table(spark, f"{scratch}/hot")
    table.write_batches(puts)
    (row,) = table.current().collect()
    assert tuple(row) == ("sc-national", "op4998", None, 4999, None, None)


def test_compaction_keeps_rows_and_prunes_reads(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    before = rows(table.current())
    assert table.compact() == 0
    assert table.compact() is None  # nothing new to fold
    assert rows(table.current()) == before
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    after = rows(table.current())
    assert after == rows(
        latest_value_per_key(
            spark.createDataFrame(FIRST + SECOND, PUT_SCHEMA), "key",
            [c.name for c in SITECOUNT_CATALOG.value_columns], ["batch_id", "write_id"],
        )
    )
    plan = table.current()._jdf.queryExecution().executedPlan().toString()
    assert "batch_id=0" not in plan  # the folded batch is not even listed
    assert table.compact() == 1
    assert table.merged_upto() == 1
    assert rows(table.current()) == after
    # a replay of a folded batch changes nothing
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    assert rows(table.current()) == after


def test_catalog_file_and_text(spark, scratch):
    from sitelens.operators.keyed import SITECOUNT_CATALOG_JSON
    from sitelens.sinks.keyed import KeyedTable
    from sitelens.sources.keyed import keyed_table_scan

    catalog_path = f"{scratch}/catalog.json"
    with open(catalog_path, "w") as f:
        f.write(SITECOUNT_CATALOG_JSON)
    table = KeyedTable.from_catalog_file(spark, f"{scratch}/keyed", catalog_path, ["batch_id", "write_id"])
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    got = keyed_table_scan(spark, f"{scratch}/keyed", SITECOUNT_CATALOG_JSON, ["batch_id", "write_id"])
    assert rows(got) == sorted([r[:6] for r in FIRST], key=repr)


def test_cli_backfill_and_compact(spark, scratch):
    import datetime as dt

    from sitelens import cli
    from sitelens.sources.kafka import LOG_SCHEMA
    from sitelens.streaming.carrier_info import carrier_info_table

    t0 = dt.datetime(2026, 3, 2)
    # a made-up message log
    log = spark.createDataFrame(
        [
            (None, b"5;A;d;r;1", "operator-info", 0, 0, t0, 0),
            (None, b"5;B;;r;2", "operator-info", 0, 1, t0 + dt.timedelta(minutes=1), 0),
            (None, b"bad", "operator-info", 0, 2, t0, 0),
        ],
        LOG_SCHEMA,
    )
    log.write.parquet(f"{scratch}/log")
    cli.main(["backfill", "--log", f"{scratch}/log", "--table", f"{scratch}/info"])
    assert rows(carrier_info_table(spark, f"{scratch}/info").current()) == [("5", "B", "", "r", 2)]

    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    cli.main(["compact", "--table", f"{scratch}/keyed", "--snapshot", f"{scratch}/snap"])
    assert rows(SnapshotTable(spark, f"{scratch}/snap").read()) == rows(table.current())


def test_snapshot_readers_skip_unfinished_versions(spark, scratch):
    import os

    snap = SnapshotTable(spark, f"{scratch}/snap")
    snap.publish(spark.createDataFrame([("old", 1)], "key string, n int"))
    # a publish that died half-way: its folder exists without the completion marker
    os.makedirs(f"{scratch}/snap/version=1")
    spark.createDataFrame([("half", 9)], "key string, n int").write.parquet(f"{scratch}/snap/version=1/data")
    assert rows(snap.read()) == [("old", 1)]
    assert snap.publish(spark.createDataFrame([("new", 2)], "key string, n int")) == 2
    assert rows(snap.read()) == [("new", 2)]


def test_lookup_reads_only_given_keys(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    table.compact()
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    got = table.lookup(["overwritten", "fresh", "missing"])
    assert rows(got) == current("overwritten", "fresh")
    plan = got._jdf.queryExecution().executedPlan().toString()
    # the key filter reaches both scans, the compacted base and the newer batch
    assert plan.count("DataFilters: [key#") >= 2 and "IN (overwritten,fresh,missing)" in plan


def test_empty_puts(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    empty = spark.createDataFrame([], PUT_SCHEMA)
    report = table.write_batches(empty)
    assert (report.puts, report.rejected) == (0, 0)
    assert table.current().count() == 0
    assert table.write_batch(empty.where("1 = 0"), 7).puts == 0


@pytest.mark.parametrize("limit", [10, 0])
def test_lookup_by_frame_broadcasts_only_small_key_sets(spark, scratch, limit):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST + SECOND, PUT_SCHEMA))
    keys = spark.createDataFrame([("overwritten",), ("fresh",), ("fresh",), (None,), ("missing",)], "wanted string")
    got = table.lookup_frame(keys, broadcast_limit=limit)
    assert rows(got) == current("overwritten", "fresh")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan or "BroadcastExchange" in plan) == (limit > 0)


def test_compaction_leaves_an_unfinished_snapshot_alone(spark, scratch):
    import os

    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    # a compaction that died half-way: its folder exists without the completion marker
    unfinished = f"{scratch}/keyed/_merged/upto=0/version=0"
    os.makedirs(unfinished)
    assert table.merged_upto() is None
    assert table.compact() == 0
    assert os.listdir(unfinished) == []
    assert rows(table.current()) == sorted([r[:6] for r in FIRST], key=repr)
    table.write_batches(spark.createDataFrame(SECOND, PUT_SCHEMA))
    assert table.compact() == 1


def test_site_count_row_keys_keep_null_and_empty_apart(spark):
    from sitelens.plans.jobs import site_counts_records

    counts = spark.createDataFrame(
        [(None, "r", 1, 2, 3), ("", "r", 1, 2, 3), ("Île", None, 4, None, 6)],
        "operateur string, region string, nb_sites_2g bigint, nb_sites_3g bigint, nb_sites_4g bigint",
    )
    keys = [r["key"] for r in site_counts_records(counts).collect()]
    assert keys == ['[null,"r"]', '["","r"]', '["Île",null]']
    assert site_counts_records(counts).schema["nb_sites_2g"].dataType.simpleString() == "int"


def put(key, count, batch):
    return (key, "Azur", "Marais", count, None, None, batch, 0)


def keys(table):
    return sorted(r["key"] for r in table.current().collect())


def test_a_late_batch_survives_a_compaction(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batch(spark.createDataFrame([put("five", 5, 5)], PUT_SCHEMA), 5)
    table.compact()
    table.write_batch(spark.createDataFrame([put("three", 3, 3)], PUT_SCHEMA), 3)
    assert keys(table) == ["five", "three"]
    # it was merged at once: one snapshot holds both
    assert table.compact() is None
    assert table.merged_upto() == 5
    assert "batch_id=" not in table.current()._jdf.queryExecution().executedPlan().toString()


def test_a_rewritten_batch_replaces_its_compacted_rows(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batch(spark.createDataFrame([put("old", 1, 0)], PUT_SCHEMA), 0)
    table.compact()
    table.write_batch(spark.createDataFrame([put("new", 2, 0)], PUT_SCHEMA), 0)
    assert keys(table) == ["new"]


def test_pruning_keeps_the_newest_versions(spark, scratch):
    import os

    from sitelens.sinks.keyed import PrunedBatchError

    puts = [put("a", 1, 1), put("b", 2, 2), put("a", 3, 4), put("c", None, 7), put("b", 5, 9)]
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(puts, PUT_SCHEMA))
    table.compact()
    versions = {b: rows(table.as_of(b)) for b in (4, 7, 9)}
    assert [(r[0], r[3]) for r in versions[4]] == [("a", 3), ("b", 2)]
    for _ in range(2):  # pruning again changes nothing
        assert table.prune(3) == []
        assert table.written_batches() == [4, 7, 9]
        assert {b: rows(table.as_of(b)) for b in (4, 7, 9)} == versions
        assert rows(table.current()) == versions[9]
        assert sorted(d for d in os.listdir(f"{scratch}/keyed") if d.startswith("batch")) == ["batch_id=4", "batch_id=7", "batch_id=9"]
    # neither a pruned batch nor a new one among them can be written
    for late in (2, 3):
        with pytest.raises(PrunedBatchError):
            table.write_batch(spark.createDataFrame([put("late", 1, late)], PUT_SCHEMA), late)
        with pytest.raises(PrunedBatchError):
            table.write_batches(spark.createDataFrame([put("late", 1, late), put("new", 1, 12)], PUT_SCHEMA))
    with pytest.raises(ValueError, match="not kept"):
        table.as_of(2)
    # a kept batch can be corrected, which shows in its own and later versions
    table.write_batch(spark.createDataFrame([put("a", 30, 4)], PUT_SCHEMA), 4)
    assert [[r[3] for r in rows(table.as_of(b))][0] for b in (4, 7, 9)] == [30, 30, 30]
    assert [(r[0], r[3]) for r in rows(table.current())] == [("a", 30), ("b", 5), ("c", None)]


def test_pruning_names_folders_of_earlier_runs(spark, scratch):
    import os

    sitecount_table(spark, f"{scratch}/keyed").write_batches(spark.createDataFrame(FIRST + SECOND, PUT_SCHEMA))
    table = sitecount_table(spark, f"{scratch}/keyed")  # as a later run sees it
    assert table.prune(1) == [f"{scratch}/keyed/batch_id=0"]
    assert os.path.isdir(f"{scratch}/keyed/batch_id=0")
    assert table.written_batches() == [1]
    assert rows(table.current()) == current()
    with pytest.raises(ValueError):
        table.prune(0)


def test_a_failing_replacement_leaves_the_old_history(spark, scratch):
    table = sitecount_table(spark, f"{scratch}/keyed")
    table.write_batches(spark.createDataFrame(FIRST, PUT_SCHEMA))
    before = rows(table.current())
    # made to fail while its rows are written
    broken = spark.createDataFrame(SECOND, PUT_SCHEMA).withColumn("region", F.raise_error(F.lit("broken puts")).cast("string"))
    with pytest.raises(Exception, match="broken puts"):
        table.write_batches(broken, replace_all=True)
    assert rows(table.current()) == before
    table.write_batches(spark.createDataFrame([put("only", 1, 0)], PUT_SCHEMA), replace_all=True)
    assert keys(table) == ["only"]
    # later batches add to the new history
    table.write_batch(spark.createDataFrame([put("next", 1, 1)], PUT_SCHEMA), 1)
    assert keys(table) == ["next", "only"]


def test_an_ingest_keeps_an_earlier_backfill(spark, scratch):
    from sitelens.streaming.carrier_info import backfill_carrier_info, carrier_info_table

    # made-up messages
    log = spark.createDataFrame(
        [(b"1;A;d;r;1", "t", 0, 0), (b"2;B;d;r;2", "t", 0, 1)], "value binary, topic string, partition int, offset bigint"
    ).withColumn("timestamp", F.lit("2026-03-02").cast("timestamp"))
    backfill_carrier_info(spark, log, f"{scratch}/info")
    table = carrier_info_table(spark, f"{scratch}/info")
    assert min(table.written_batches()) < 0
    one = spark.createDataFrame([("3", "C")], [table.key, "nom_op"])
    names = {c.name: F.lit(None).cast("string") for c in table.catalog.value_columns if c.name != "nom_op"}
    order = {"timestamp": F.lit("2026-03-03").cast("timestamp"), "topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(2).cast("bigint")}
    table.write_batch(one.withColumns(names | order), 0)
    assert table.current().count() == 3


def test_stored_site_counts_follow_the_latest_extract(spark, scratch):
    from sitelens.plans.jobs import store_site_counts

    schema = "nom_op string, nom_reg string, site_2g string, site_3g string, site_4g string"
    first = spark.createDataFrame([("Orange", "A", "1", "1", "1"), ("Free", "B", "1", "1", "1")], schema)
    second = spark.createDataFrame([("Orange", "A", "0", "1", "1")], schema)
    store_site_counts(spark, first, f"{scratch}/counts")
    stored = store_site_counts(spark, second, f"{scratch}/counts").collect()
    assert [(r["operateur"], r["nb_sites_2g"], r["nb_sites_3g"]) for r in stored] == [("Orange", None, 1)]


def test_a_failing_refresh_leaves_the_old_counts(spark, scratch):
    from sitelens.plans.jobs import store_site_counts

    schema = "nom_op string, nom_reg string, site_2g string, site_3g string, site_4g string"
    stored = store_site_counts(spark, spark.createDataFrame([("Azur", "A", "1", "1", "1")], schema), f"{scratch}/counts")
    before = rows(stored)
    # made to fail in its last stage, after others have written files
    broken = spark.createDataFrame([("Azur", "B", "1", "1", "1")], schema).withColumn(
        "nom_reg", F.when(F.col("nom_reg") == "B", F.raise_error(F.lit("broken extract")).cast("string"))
    )
    with pytest.raises(Exception, match="broken extract"):
        store_site_counts(spark, broken, f"{scratch}/counts")
    assert rows(SnapshotTable(spark, f"{scratch}/counts").read()) == before != []


def scanned_rows(df):
    """Rows that the Parquet scans of ``df`` hand on, after it has run."""
    df.collect()

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(walk(children.apply(i)) for i in range(children.size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_lookup_reads_only_what_the_keys_need(spark, scratch):
    n = 200_000
    table = spark.range(n).select(F.format_string("site-%07d", "id").alias("key"), "id")
    snap = SnapshotTable(spark, f"{scratch}/snap")
    spark.conf.set("parquet.block.size", 1 << 16)
    try:
        snap.publish(table, "key", buckets=4)
    finally:
        spark.conf.unset("parquet.block.size")
    look = lambda keys: snap.lookup(spark.createDataFrame([(k,) for k in keys], "asked string"), "key")
    assert snap.read().columns == ["key", "id"] and snap.read().count() == n
    # one key reads a part of one of the four folders, a key that isn't there next to nothing
    one = look(["site-0123456", "site-0123456", None, "SITE-0000001", "site-0000001 "])
    assert rows(one) == [("site-0123456", 123456)]
    assert scanned_rows(look(["site-0123456"])) < n / 8
    # more keys than are compared with statistics
    many = [f"site-{i:07d}" for i in range(0, n, 1000)]
    assert sorted(r["id"] for r in look(many).collect()) == list(range(0, n, 1000))
    assert look([None]).count() == 0


def test_lookup_in_a_snapshot_without_folders(spark, scratch):
    snap = SnapshotTable(spark, f"{scratch}/snap")
    snap.publish(spark.createDataFrame([("a", 1), ("b", 2)], "key string, n int"))
    assert rows(snap.lookup(spark.createDataFrame([("b",), ("c",)], "key string"), "key")) == [("b", 2)]


def test_registry_keeps_sites_and_values_that_later_extracts_lack(spark, scratch):
    import datetime as dt

    from sitelens.operators.keyed import SITE_REGISTRY_CATALOG_JSON
    from sitelens.plans.jobs import publish_registry
    from sitelens.sinks.keyed import KeyedTable

    first, second = dt.date(2026, 1, 1), dt.date(2026, 4, 1)
    columns = [c for c in Catalog.from_json(SITE_REGISTRY_CATALOG_JSON).schema().names if c not in ("site_id", "last_listed")]
    made = spark.createDataFrame([(1, first, "Azur", "A"), (1, second, "Cobalt", None), (2, first, None, "B")], "site_id long, extract_date date, nom_op string, nom_reg string")
    extracts = made.withColumns({c: F.lit(None).cast("string") for c in columns if c not in made.columns})
    table = KeyedTable(spark, f"{scratch}/registry", Catalog.from_json(SITE_REGISTRY_CATALOG_JSON), ["extract_date"])
    snap = SnapshotTable(spark, f"{scratch}/snap")
    for _ in range(2):  # writing and publishing again changes nothing
        found = publish_registry(spark, extracts, table, snap).select("site_id", "last_listed", "nom_op", "nom_reg")
        assert rows(found) == [("1", second, "Cobalt", "A"), ("2", first, None, "B")]
