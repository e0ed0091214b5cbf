"""Site counts kept current while extract files arrive as a stream.

New ``;``-delimited extract files are read as they land (every column text),
counted with the same expressions as the batch job, and the aggregation state
(one row per carrier and region) lives in the query's checkpoint.  After
each micro-batch the complete current counts are published as a new version
of a snapshot table, so readers always see a whole, consistent set of counts.
The checkpoint records which files were read, so a restart neither loses nor
double-counts a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators.sites import site_counts
from sitelens.sinks.snapshot import SnapshotTable
from sitelens.streaming.micro_batches import bind_checkpoint


def extract_file_stream(
    spark: SparkSession,
    path: str,
    columns: list[str],
    sep: str = ";",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of extract files with a header, every column read as text; a
    file whose header has other columns or another order is an error."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def start_site_counts_stream(
    extracts: DataFrame,
    snapshot_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the counts of a stream of extract rows published at
    ``snapshot_path`` after every batch."""
    spark = extracts.sparkSession
    snapshot = SnapshotTable(spark, snapshot_path)
    bind_checkpoint(spark, checkpoint, snapshot_path)

    def publish(counts: DataFrame, batch_id: int) -> None:
        snapshot.publish(counts)

    return (
        site_counts(extracts)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
