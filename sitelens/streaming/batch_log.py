"""A record of the micro-batches a stream ran.

Wraps a batch sink so every micro-batch leaves one row in a batch-log table:
its id, its row count and whether the sink ran (it is skipped for an empty
batch).  The row of a batch is replaced when the batch runs again.
The sink reads the batch from its source again after the count: nothing is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("sink_ran", T.BooleanType(), False),
    ]
)


def logged(spark: SparkSession, log_path: str, sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``sink`` run for non-empty batches only, each batch noted in the log."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.count()
        if rows:
            sink(batch, batch_id)
        entry = spark.createDataFrame([(int(batch_id), int(rows), bool(rows))], BATCH_LOG_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(f"{log_path}/entry={batch_id}")

    return run


def read_batch_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(BATCH_LOG_SCHEMA).parquet(log_path).select("batch_id", "rows", "sink_ran")
