"""The stored site-count record and views that conform tables to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The stored site-count record: a row key, carrier and region, three counts.
SITECOUNT_RECORD = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("operateur", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("nb_sites_2g", T.IntegerType(), True),
        T.StructField("nb_sites_3g", T.IntegerType(), True),
        T.StructField("nb_sites_4g", T.IntegerType(), True),
    ]
)


def conform_to_record(df: DataFrame, record: T.StructType = SITECOUNT_RECORD) -> DataFrame:
    """View ``df`` as ``record``: its fields in order, matched by name, cast to
    the record's types; extra columns are dropped.

    A missing field is an error rather than a column of nulls.
    """
    missing = [f.name for f in record.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table lacks record fields {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in record.fields])


def as_int32(c: str) -> Column:
    """The column narrowed to a 32-bit integer; a value that does not fit is an
    error, never wrapped silently."""
    col = F.col(c)
    too_large = F.raise_error(F.lit(f"{c} exceeds the 32-bit range of the stored record"))
    return F.when(col > F.lit(2147483647), too_large).otherwise(col).cast("int").alias(c)
