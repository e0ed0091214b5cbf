"""Micro-batch plumbing shared by the streaming jobs.

A job's sink runs inside ``foreachBatch``: it receives each micro-batch as a
plain DataFrame and its batch id.  Sinks here are written so that running a
batch again (after a crash or a stop mid-batch, when Spark replays the batch
from its checkpoint with the same id and the same input) has no further
effect: every write replaces the output of its own batch id.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitelens import fs

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
_BINDING_FILE = "_sitelens_sink"


def bind_checkpoint(spark: SparkSession, checkpoint: str, sink_path: str) -> None:
    """Tie a checkpoint to one sink table, both ways.

    Batch ids restart at 0 with a new checkpoint, so reusing a checkpoint for
    another table, or a table with a new checkpoint, would mix two histories.
    Both are refused.
    """
    sink_q = fs.qualify(spark, sink_path)
    ckpt_q = fs.qualify(spark, checkpoint)
    fs.write_text_once(spark, f"{checkpoint}/{_BINDING_FILE}", sink_q)
    bound_sink = fs.read_text(spark, f"{checkpoint}/{_BINDING_FILE}")
    if bound_sink != sink_q:
        raise ValueError(f"checkpoint {checkpoint} belongs to table {bound_sink}, not {sink_q}")
    fs.write_text_once(spark, f"{sink_path}/{_BINDING_FILE}", ckpt_q)
    bound_ckpt = fs.read_text(spark, f"{sink_path}/{_BINDING_FILE}")
    if bound_ckpt != ckpt_q:
        raise ValueError(f"table {sink_path} is written by checkpoint {bound_ckpt}, not {ckpt_q}")


def skip_empty(sink: Callable[[DataFrame, int], None], persist: bool = True) -> Callable[[DataFrame, int], None]:
    """Wrap a batch sink so that it runs only for non-empty batches.

    With ``persist`` the batch is kept while the sink reads it more than once;
    a sink for which reading it again costs less passes ``persist=False``.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            log.info("batch %d is empty; sink skipped", batch_id)
            return
        if not persist:
            sink(batch, batch_id)
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def at_once(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes of a batch side by side, so that the last tasks of
    one leave no core idle.  All have ended when the first error is raised."""
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    for write in running:
        write.result()


def start_stream(
    source: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``source`` into a ``foreachBatch`` sink with a checkpoint."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def drained(query: StreamingQuery) -> None:
    """Let ``query`` process all that its source holds, on its own trigger, then
    stop it; a failed batch raises."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
