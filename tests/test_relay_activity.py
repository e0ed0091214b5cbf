"""Runs of relay activity from a stream, against putting all messages in order."""

import datetime as dt
import random

import pytest

from sitelens.sources.kafka import HEADERS_LOG_SCHEMA, log_file_stream
from sitelens.streaming.relay_activity import RelayActivity

START = dt.datetime(2026, 3, 2)


def made_up_log(n=300, seed=1):
    """Messages in order of arrival: some late by hours, some delivered again much
    later, from three relays that are silent at times."""
    r, log = random.Random(seed), []
    for offset in range(n):
        relay = r.choice([b"relay-1", b"relay-2", b"relay-2 ", None])
        at = START + dt.timedelta(minutes=20 * offset * (1 + (offset // 40) % 3)) - dt.timedelta(minutes=r.choice([0] * 9 + [400]))
        headers = r.choice([[("producer", b"relay-0"), ("producer", relay)], [("format", b"1"), ("producer", relay)], [("Producer", b"x")], [], None])
        log.append((None, b"1;A;d;r;1", "operator-info-keyed", offset % 3, offset // 3, at, 0, headers))
    for copy in r.sample(log, 60):
        log.insert(r.randrange(log.index(copy) + 1, len(log) + 1), copy)
    return log


def expected(log):
    times = {}
    for m in {m[2:5]: m for m in log}.values():
        senders = [value for key, value in m[7] or [] if key == "producer"]
        if senders and senders[-1] is not None:
            times.setdefault(senders[-1].decode(), []).append(m[5])
    runs = []
    for name, sent in times.items():
        last = None
        for at in sorted(sent):
            if last is None or at - last > dt.timedelta(hours=1):
                runs.append([name, at, at, 0])
            runs[-1][2:] = [at, runs[-1][3] + 1]
            last = at
    return sorted(map(tuple, runs))


def write(spark, log, path, size):
    for i in range(0, len(log), size):
        spark.createDataFrame(log[i : i + size], HEADERS_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("size", [25, 400])
def test_runs_do_not_depend_on_the_batches(spark, scratch, size):
    log = made_up_log()
    write(spark, log, f"{scratch}/log", size)
    job = RelayActivity(spark, f"{scratch}/state", f"{scratch}/ckpt")
    assert job.runs().count() == 0
    job.start(log_file_stream(spark, f"{scratch}/log", HEADERS_LOG_SCHEMA, 1), {"availableNow": True}).awaitTermination()
    found = sorted(map(tuple, job.runs().collect()))
    assert found == expected(log) and len(found) > 10


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    log = made_up_log(90)
    batches = [spark.createDataFrame(log[i : i + 30], HEADERS_LOG_SCHEMA) for i in range(0, len(log), 30)]
    job = RelayActivity(spark, f"{scratch}/state", f"{scratch}/ckpt")
    for n, batch in enumerate(batches):
        for _ in range(2):
            job.process_batch(batch, n)
    assert sorted(map(tuple, job.runs().collect())) == expected(log)
