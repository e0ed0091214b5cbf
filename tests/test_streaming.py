"""Streaming jobs on made-up message logs cut into files."""

import datetime as dt
import threading

import pytest

from sitelens.operators.messages import accepted_records
from sitelens.operators.sites import site_counts
from sitelens.schemas import text_schema
from sitelens.sinks.files import write_extract
from sitelens.sinks.snapshot import SnapshotTable
from sitelens.sources.kafka import LOG_SCHEMA, log_file_stream
from sitelens.streaming.batch_log import logged, read_batch_log
from sitelens.streaming.carrier_info import CarrierInfoIngest, backfill_carrier_info
from sitelens.streaming.micro_batches import at_once, start_stream
from sitelens.streaming.site_counts import extract_file_stream, start_site_counts_stream

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
NOW = {"availableNow": True}


def made_up_log():
    """Three pieces of a made-up log: copies, a late record, malformed values."""
    def rec(value, offset, minutes, topic="operator-info", partition=0):
        return (None, None if value is None else value.encode(), topic, partition, offset, T0 + dt.timedelta(minutes=minutes), 0)

    return [
        [rec("10;Azur;Ain;Est;1", 0, 0), rec("11;Indigo;Aude;Sud;11", 1, 1), rec("bad", 2, 2)],
        [rec("10;AZUR;;Est;1", 3, 5), rec("10;Old;Old;Old;9", 4, -600), rec("11;Indigo;Aude;Sud;11", 1, 1),
         rec("12;X;Y;Z;2A", 0, 3, topic="operator-info-backfill", partition=2)],
        [rec(None, 5, 6), rec("10;Azur;Doubs;;25", 6, 7), rec("+12;X2;Y2;Z2;3", 1, 8, topic="operator-info-backfill", partition=2)],
    ]


def write_log(spark, path, pieces, empty_last=False):
    for piece in pieces:
        spark.createDataFrame(piece, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    if empty_last:
        spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def job(spark, base, quarantine=False):
    return CarrierInfoIngest(
        spark, f"{base}/table", f"{base}/audit", f"{base}/ckpt", quarantine_path=f"{base}/q" if quarantine else None
    )


def run(spark, ingest, log_path):
    ingest.start(log_file_stream(spark, log_path, max_files_per_trigger=1), NOW).awaitTermination()


def test_stream_equals_batch_backfill(spark, scratch):
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log())
    ingest = job(spark, f"{scratch}/s")
    run(spark, ingest, log_path)
    streamed = rows(ingest.current())
    whole = spark.read.parquet(log_path)
    assert streamed == rows(backfill_carrier_info(spark, whole, f"{scratch}/b"))
    assert streamed == sorted(
        [("10", "Azur", "Doubs", "", 25), ("11", "Indigo", "Aude", "Sud", 11), ("12", "X2", "Y2", "Z2", 3)], key=repr
    )
    # one audit row per accepted delivery, copies included
    assert rows(ingest.audit()) == rows(accepted_records(whole))


def test_restart_after_crash_mid_batch(spark, scratch):
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log())
    base = f"{scratch}/r"

    class Crash(CarrierInfoIngest):
        def upsert(self, records, batch_id):
            if batch_id == 1:
                raise RuntimeError("made-up crash after the audit of batch 1")
            super().upsert(records, batch_id)

    crashing = Crash(spark, f"{base}/table", f"{base}/audit", f"{base}/ckpt")
    with pytest.raises(Exception):
        run(spark, crashing, log_path)
    resumed = job(spark, base)
    run(spark, resumed, log_path)
    ref = job(spark, f"{scratch}/ref")
    run(spark, ref, log_path)
    assert rows(resumed.current()) == rows(ref.current())
    assert rows(resumed.audit()) == rows(ref.audit())


def test_checkpoint_bound_to_one_table(spark, scratch):
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log()[:1])
    run(spark, job(spark, f"{scratch}/a"), log_path)
    other = CarrierInfoIngest(spark, f"{scratch}/other-table", f"{scratch}/other-audit", f"{scratch}/a/ckpt")
    with pytest.raises(ValueError, match="belongs to table"):
        other.start(log_file_stream(spark, log_path), NOW)


def test_quarantine_sets_aside_malformed(spark, scratch):
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log())
    ingest = job(spark, f"{scratch}/q", quarantine=True)
    run(spark, ingest, log_path)
    got = sorted((r["topic"], r["partition"], r["offset"], r["value"]) for r in ingest.quarantine().collect())
    assert got == sorted(
        [("operator-info", 0, 2, "bad"), ("operator-info", 0, 5, None), ("operator-info-backfill", 2, 0, "12;X;Y;Z;2A")]
    )
    # only well-formed records reach the keyed table: code 12 keeps its valid record alone
    current = {r["code_op"]: tuple(r) for r in ingest.current().collect()}
    assert current["12"] == ("12", "X2", "Y2", "Z2", 3)


def test_empty_batches_skip_the_sink(spark, scratch):
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log()[:2], empty_last=True)
    ingest = job(spark, f"{scratch}/m")
    sink = logged(spark, f"{scratch}/m/log", ingest.process_batch)
    start_stream(log_file_stream(spark, log_path, max_files_per_trigger=1), sink, f"{scratch}/m/ckpt", NOW).awaitTermination()
    log = sorted(tuple(r) for r in read_batch_log(spark, f"{scratch}/m/log").collect())
    assert log == [(0, 3, True), (1, 4, True), (2, 0, False)]
    import os

    # the empty batch wrote nothing: no audit and no keyed-table partition
    assert sorted(os.listdir(f"{scratch}/m/audit")) == ["batch_id=0", "batch_id=1"]
    assert ingest.table.written_batches() == [0, 1]


def test_writes_of_a_batch_run_side_by_side(spark):
    both, done = threading.Barrier(2, timeout=20), []

    def write():
        both.wait()  # breaks unless the other write runs too
        done.append(True)

    def fail():
        raise ValueError("made up")

    at_once(spark, write, write)
    with pytest.raises(ValueError):
        at_once(spark, fail, lambda: done.append(True))
    assert len(done) == 3


def test_site_counts_stream_equals_batch(spark, scratch):
    cols = ["nom_op", "nom_reg", "site_2g", "site_3g", "site_4g"]
    data = [("Orange", "B", "1", "1", "0"), ("Orange", "B", "0", "n/a", "1.0"), ("Azur", None, "1", None, "1"), ("Azur", "C", "0", "0", "0")]
    df = spark.createDataFrame(data, text_schema(cols))
    extract = f"{scratch}/extract"
    for i in range(len(data)):
        write_extract(df.limit(0).union(spark.createDataFrame([data[i]], text_schema(cols))).coalesce(1), f"{extract}/tmp{i}", ";")
    # gather the pieces as files of one folder, oldest first
    import os
    import shutil

    os.makedirs(f"{scratch}/stream-in")
    for i in range(len(data)):
        for f in sorted(os.listdir(f"{extract}/tmp{i}")):
            if f.endswith(".csv"):
                shutil.copy(f"{extract}/tmp{i}/{f}", f"{scratch}/stream-in/piece{i}.csv")
    source = extract_file_stream(spark, f"{scratch}/stream-in", cols, ";", max_files_per_trigger=1)
    start_site_counts_stream(source, f"{scratch}/snap", f"{scratch}/ckpt", NOW).awaitTermination()
    snap = SnapshotTable(spark, f"{scratch}/snap")
    assert rows(snap.read()) == rows(site_counts(df))
    assert len(snap.versions()) == len(data)


def test_stream_with_compaction_equals_without(spark, scratch):
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log())
    plain = job(spark, f"{scratch}/p")
    run(spark, plain, log_path)
    compacting = CarrierInfoIngest(
        spark, f"{scratch}/c/table", f"{scratch}/c/audit", f"{scratch}/c/ckpt", compact_every=2, audit_files_per_batch=1
    )
    run(spark, compacting, log_path)
    assert compacting.table.merged_upto() == 1
    assert rows(compacting.current()) == rows(plain.current())
    assert rows(compacting.audit()) == rows(plain.audit())
    import glob

    assert all(len(glob.glob(f"{d}/*.parquet")) == 1 for d in glob.glob(f"{scratch}/c/audit/batch_id=*"))


def test_processing_time_trigger(spark, scratch):
    from sitelens.streaming.micro_batches import DEFAULT_TRIGGER

    assert DEFAULT_TRIGGER == {"processingTime": "10 seconds"}
    log_path = f"{scratch}/log"
    write_log(spark, log_path, made_up_log())
    ingest = job(spark, f"{scratch}/t")
    query = ingest.start(log_file_stream(spark, log_path, max_files_per_trigger=1), {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    ref = job(spark, f"{scratch}/ref")
    run(spark, ref, log_path)
    assert rows(ingest.current()) == rows(ref.current())


def test_site_counts_stream_resumes_on_new_files(spark, scratch):
    import os
    import shutil

    cols = ["nom_op", "nom_reg", "site_2g", "site_3g", "site_4g"]
    # made-up extract rows, one file each
    data = [("Orange", "B", "1", "1", "0"), ("Orange", "B", "01", "0", "1"), ("Azur", "C", "1", "1", "1"), ("Orange", "B", "0", "1.0", "x")]
    staging = f"{scratch}/staging"
    for i, row in enumerate(data):
        write_extract(spark.createDataFrame([row], text_schema(cols)).coalesce(1), f"{staging}/{i}", ";")
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)

    def arrive(i):
        part = next(f for f in sorted(os.listdir(f"{staging}/{i}")) if f.endswith(".csv"))
        shutil.copy(f"{staging}/{i}/{part}", f"{incoming}/extract-{i}.csv")

    def run_once():
        source = extract_file_stream(spark, incoming, cols, ";", max_files_per_trigger=1)
        start_site_counts_stream(source, f"{scratch}/snap", f"{scratch}/ckpt", NOW).awaitTermination()

    arrive(0)
    arrive(1)
    run_once()
    snap = SnapshotTable(spark, f"{scratch}/snap")
    assert rows(snap.read()) == [("Orange", "B", 2, 1, 1)]
    arrive(2)
    arrive(3)
    run_once()  # resumes from the checkpoint: only the new files are read
    assert rows(snap.read()) == rows(site_counts(spark.createDataFrame(data, text_schema(cols))))


def test_kafka_source_names_the_missing_connector(spark):
    from sitelens.sources.kafka import kafka_stream

    try:
        kafka_stream(spark, "localhost:9092", ["operator-info"])
    except RuntimeError as err:
        assert "spark-sql-kafka" in str(err)
    # with the connector present the stream is only defined, nothing connects yet


def test_tables_read_empty_before_the_first_batch(spark, scratch):
    ingest = job(spark, f"{scratch}/new", quarantine=True)
    assert ingest.current().count() == 0
    assert ingest.audit().columns == ["code_op", "nom_op", "nom_dep", "nom_reg", "insee_dep"]
    assert ingest.audit().count() == 0
    assert ingest.quarantine().columns == ["topic", "partition", "offset", "value", "timestamp"]
    assert ingest.quarantine().count() == 0
