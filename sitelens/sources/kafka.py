"""Sources for the carrier-info message log.

The log comes from Kafka in production.  Its rows have Kafka's record
columns (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``); everything downstream reads only those
columns, so a retained copy of the log in Parquet files with the same columns
feeds the same jobs, batch or stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_TOPICS = ("operator-info", "operator-info-backfill")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

#: the log of producers that set headers, as the source gives it on request
HEADERS_LOG_SCHEMA = T.StructType(
    [
        *LOG_SCHEMA.fields,
        T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])), True),
    ]
)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topics`` from ``starting_offsets``.

    Offsets are tracked in the query's checkpoint rather than committed to the
    broker, so a restart resumes exactly where the last committed batch
    stopped.  ``max_offsets_per_trigger`` bounds the size of a micro-batch.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    try:
        return reader.load()
    except AnalysisException as err:
        if "kafka" in str(err).lower() and "data source" in str(err).lower():
            raise RuntimeError(
                "the Kafka source needs Spark's Kafka connector on the classpath, e.g. "
                "spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>"
            ) from err
        raise


def log_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = LOG_SCHEMA,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of a retained log kept as Parquet files with Kafka's columns.

    New files are picked up as they arrive; ``max_files_per_trigger`` or, for files
    of any size, ``max_bytes_per_trigger`` bounds a micro-batch.
    ``glob`` restricts the files read inside ``path``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The retained log as a batch DataFrame."""
    return spark.read.parquet(path)
