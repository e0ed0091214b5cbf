"""When each relay was sending carrier-info messages: runs of activity, kept
current as the log arrives.

A run is a series of a producer's messages, in order of their timestamps, with no
gap of more than an hour.  After each micro-batch the job stores its whole state
under the batch id, in one write: the runs so far, and the last offset of each
partition.  Both grow with time and with the number of relays, not with the number
of messages.

* New offsets arrive in ascending order within a partition, so a message at or
  below the last offset is a redelivered copy, however late it comes.
* A late message can extend a run or join two; messages of one batch count
  together, so the runs do not depend on how the log is cut into batches.
* A batch that runs again after a failure starts from the state before it and
  replaces its own.

States of earlier batches are kept; pruning them is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from sitelens import fs
from sitelens.operators.messages import POSITION, drop_redeliveries, producer
from sitelens.streaming.micro_batches import bind_checkpoint, skip_empty, start_stream

GAP = "INTERVAL 1 HOUR"
STATE_SCHEMA = "producer string, first_at timestamp, last_at timestamp, messages bigint, topic string, partition int, last_offset bigint"
RUN_COLUMNS = ("producer", "first_at", "last_at", "messages")
_BATCH = "batch_id="


def joined_runs(runs: DataFrame) -> DataFrame:
    """``runs`` with those of a producer joined that overlap or have no gap of
    more than an hour between them."""
    by_start = Window.partitionBy("producer").orderBy("first_at", "last_at")
    before = F.max("last_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_at") > before + F.expr(GAP), 1).otherwise(0)
    numbered = runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("producer", "_run").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("messages").alias("messages")
    ).select(*RUN_COLUMNS)


def hourly_activity(log: DataFrame) -> DataFrame:
    """The messages of ``log`` as short runs, one per producer and hour of the
    clock: counted on each task first, so a busy relay is no hot key."""
    sent = log.select(producer().alias("producer"), "timestamp").where("producer IS NOT NULL")
    return sent.groupBy("producer", F.floor(F.unix_seconds("timestamp") / 3600).alias("_hour")).agg(
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"), F.count(F.lit(1)).alias("messages")
    ).select(*RUN_COLUMNS)


class RelayActivity:
    """The job's state folder and checkpoint."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str):
        self.spark, self.path, self.checkpoint = spark, path.rstrip("/"), checkpoint

    def _state(self, before: int | None = None) -> DataFrame:
        """The state after the last complete batch, or the last one ``before``
        a given batch; empty at first."""
        ids = [int(d.removeprefix(_BATCH)) for d in fs.list_subdirs(self.spark, self.path) if d.startswith(_BATCH)]
        for n in sorted(ids, reverse=True):
            if (before is None or n < before) and fs.exists(self.spark, f"{self.path}/{_BATCH}{n}/_SUCCESS"):
                return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}/{_BATCH}{n}")
        return self.spark.createDataFrame([], STATE_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        state = self._state(before=batch_id)
        # a row per partition of the log
        last = state.where("topic IS NOT NULL").select("topic", "partition", "last_offset")
        seen = batch.join(F.broadcast(last), ["topic", "partition"], "left")
        fresh = drop_redeliveries(seen.where("last_offset IS NULL OR offset > last_offset").select(*POSITION, "headers", "timestamp"))
        runs = joined_runs(state.where("producer IS NOT NULL").select(*RUN_COLUMNS).union(hourly_activity(fresh)))
        reached = last.union(batch.select(*POSITION)).groupBy("topic", "partition").agg(F.max("last_offset").alias("last_offset"))
        both = runs.unionByName(reached, allowMissingColumns=True)
        both.write.mode("overwrite").parquet(f"{self.path}/{_BATCH}{batch_id}")

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Run the job over a stream of log records with headers (default
        trigger: every 10 seconds)."""
        bind_checkpoint(self.spark, self.checkpoint, self.path)
        return start_stream(source, skip_empty(self.process_batch), self.checkpoint, trigger)

    def runs(self) -> DataFrame:
        """One row per producer and run: ``first_at``, ``last_at`` and the number
        of messages."""
        return self._state().where("producer IS NOT NULL").select(*RUN_COLUMNS)
