"""End-to-end batch jobs: source, transforms, sink.

Each job takes its input and output locations as arguments and returns the
rows it wrote, read back from where they were written, so the caller sees the
stored result without recomputing the job.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.operators.extracts import extract_dates
from sitelens.operators.keyed import SITECOUNT_CATALOG_JSON, Catalog, project_by_catalog
from sitelens.operators.records import SITECOUNT_RECORD, as_int32
from sitelens.operators.sites import coordinates_as_json, site_coordinates, site_counts
from sitelens.sinks.files import WriteReport, write_delimited
from sitelens.sinks.keyed import KeyedTable
from sitelens.sinks.snapshot import SnapshotTable
from sitelens.sinks.tables import replace_table
from sitelens.sources.files import read_delimited

SITECOUNT_CATALOG = Catalog.from_json(SITECOUNT_CATALOG_JSON)
SITECOUNT_ORDER = ("batch_id", "write_id")
EPOCH = datetime.date(1970, 1, 1)

SITE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("operateur", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("nb_sites_2g", T.LongType(), True),
        T.StructField("nb_sites_3g", T.LongType(), True),
        T.StructField("nb_sites_4g", T.LongType(), True),
    ]
)
COORDINATES_REPORT_SCHEMA = T.StructType(
    [T.StructField("nom_reg", T.StringType(), True), T.StructField("coordinates", T.StringType(), True)]
)

# Files written by the reports keep text values byte for byte (outer spaces
# included), so the rows read back are exactly the rows written.
_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
    for k, v in _EXACT.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def site_counts_report(spark: SparkSession, extract_path: str, output_path: str) -> tuple[DataFrame, WriteReport]:
    """Sites extract (``;``-delimited) to per-carrier, per-region 2G/3G/4G
    counts, written as comma-delimited CSV at ``<output_path>_ds2``."""
    target = f"{output_path}_ds2"
    report = write_delimited(site_counts(read_delimited(spark, extract_path, ";")), target, ",", exact=True)
    return _read_back(spark, target, SITE_COUNTS_SCHEMA), report


def carrier_coordinates_report(
    spark: SparkSession, extract_path: str, output_path: str, carrier: str = "Orange"
) -> tuple[DataFrame, WriteReport]:
    """One carrier's coordinate texts per region, the list as compact JSON
    text, written as comma-delimited CSV at ``<output_path>_ds1``."""
    target = f"{output_path}_ds1"
    points = coordinates_as_json(site_coordinates(read_delimited(spark, extract_path, ";"), carrier))
    report = write_delimited(points, target, ",", exact=True)
    return _read_back(spark, target, COORDINATES_REPORT_SCHEMA), report


def sites_to_table(spark: SparkSession, extract_path: str, table: str, location: str | None = None) -> DataFrame:
    """Load the ``;``-delimited extract, every column text, into a named
    table, replacing its contents; returns the table."""
    replace_table(read_delimited(spark, extract_path, ";"), table, location)
    return spark.table(table)


def site_count_row_key() -> F.Column:
    """Row key of a carrier-and-region count: the pair as a JSON array, so a
    null and an empty name stay distinct, e.g. ``["Orange","Bretagne"]``."""
    return F.to_json(F.array(F.col("operateur"), F.col("region")))


def site_counts_records(counts: DataFrame) -> DataFrame:
    """Site counts as stored site-count records: a row key plus the counts
    narrowed to int."""
    return counts.select(
        site_count_row_key().alias("key"),
        "operateur",
        "region",
        *[as_int32(c) for c in ("nb_sites_2g", "nb_sites_3g", "nb_sites_4g")],
    )


def store_site_counts(spark: SparkSession, sites: DataFrame, path: str) -> DataFrame:
    """Make the site-count store at ``path`` hold the site counts of ``sites``
    under their row keys; returns the stored rows.

    The counts replace all earlier ones as a whole: a count without a match is
    null again, and a group that is no longer in the extract is gone.  Readers see
    the old counts until the new ones are complete, also when the job fails.
    """
    store = SnapshotTable(spark, path)
    store.publish(site_counts_records(site_counts(sites)))
    return store.read()


def refresh_site_counts(spark: SparkSession, extracts: DataFrame, path: str) -> DataFrame:
    """Store the site counts of each extract in ``extracts`` in turn, the earliest
    first; returns the rows read from the store after each, with its date."""
    read = []
    for date in extract_dates(extracts):
        rows = store_site_counts(spark, extracts.where(F.col("extract_date") == date), path)
        read.append(rows.select(F.lit(date).alias("extract_date"), *rows.columns))
    nothing = "extract_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SITECOUNT_RECORD.fields)
    return reduce(DataFrame.union, read, spark.createDataFrame([], nothing))


def publish_registry(spark: SparkSession, extracts: DataFrame, table: KeyedTable, snapshot: SnapshotTable) -> DataFrame:
    """Write each extract to the keyed ``table`` as one batch, the earliest first,
    and publish its current rows; returns the published table.

    The table's catalog names the row key and the columns.  Batches are numbered
    by date, so an extract that is written again replaces itself, and values that
    a later extract lacks stay.
    """
    for date in extract_dates(extracts):
        rows = extracts.where(F.col("extract_date") == date).withColumn("last_listed", F.col("extract_date"))
        table.write_batch(project_by_catalog(rows, table.catalog, keep=table.order), (date - EPOCH).days)
    table.compact_to(snapshot)
    return snapshot.read()


def sitecount_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed site-count table at ``path``: newest cell by (batch_id, write_id)."""
    return KeyedTable(spark, path, SITECOUNT_CATALOG, SITECOUNT_ORDER)


def compact_keyed_table(table: KeyedTable, snapshot_path: str) -> DataFrame:
    """Publish the keyed table's current rows as a new snapshot version and
    return the published snapshot."""
    snapshot = SnapshotTable(table.spark, snapshot_path)
    table.compact_to(snapshot)
    return snapshot.read()


def kept_versions(table: KeyedTable) -> DataFrame:
    """The rows of every version that the keyed table keeps, with the version."""
    read = [table.as_of(v).select(F.lit(v).cast("bigint").alias("version"), "*") for v in table.written_batches()]
    nothing = table.current().limit(0).select(F.lit(None).cast("bigint").alias("version"), "*")
    return reduce(DataFrame.union, read) if read else nothing


__all__ = [
    "COORDINATES_REPORT_SCHEMA",
    "SITECOUNT_CATALOG",
    "SITECOUNT_ORDER",
    "SITECOUNT_RECORD",
    "SITE_COUNTS_SCHEMA",
    "carrier_coordinates_report",
    "compact_keyed_table",
    "kept_versions",
    "publish_registry",
    "refresh_site_counts",
    "site_counts_records",
    "site_counts_report",
    "sitecount_table",
    "sites_to_table",
    "store_site_counts",
]
