"""Reading the stored tables and cutting lineage with written ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import workspace


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared working folder and read
    back: later jobs neither compute it again nor depend on the executors that
    made it."""
    path = workspace.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(random: Column, size: int, rows: int) -> Column:
    """Whether a row is in a random sample of about ``size`` of ``rows`` rows,
    or all if there are fewer.  ``random`` is the row's 64-bit hash.  Rows are
    drawn one by one, so a sample needs neither a sort nor a single task."""
    return F.pmod(random, F.lit(1 << 40)) < F.lit(int(min(1.0, size / max(1, rows)) * (1 << 40)))
