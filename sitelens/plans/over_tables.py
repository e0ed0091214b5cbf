"""Ready-made queries over a folder of tables stored as ``<name>.parquet``.

Each function takes a session and the folder and returns a DataFrame.  They
read the mobile-network tables:

* ``site_records``: the antenna-site extract, every column text;
* ``carrier_messages``: the retained carrier-info message log with Kafka's
  record columns;
* ``poi_records``: tourism points of interest, every column text;
* ``sitecount_writes``: puts to the keyed site-count table, numbered by write
  batch;
* ``sitecount_lookups``: row keys asked for in that table;
* ``site_extracts``: successive extracts of the site list, one date each.

Queries that write (sinks, tables, keyed tables) put their output in a new
folder under the session's shared working folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import workspace
from sitelens.operators import coverage, extracts, outlines, overlaps, positions, sites
from sitelens.operators import messages as msg
from sitelens.operators.keyed import (
    CARRIER_INFO_CATALOG_JSON,
    SITE_REGISTRY_CATALOG_JSON,
    Catalog,
    latest_row_per_key,
    project_by_catalog,
)
from sitelens.operators.records import SITECOUNT_RECORD, conform_to_record
from sitelens.plans.jobs import (
    SITECOUNT_ORDER,
    compact_keyed_table,
    kept_versions,
    publish_registry,
    refresh_site_counts,
    sitecount_table,
    store_site_counts,
)
from sitelens.sinks.files import write_delimited
from sitelens.sinks.keyed import KeyedTable
from sitelens.sinks.snapshot import SnapshotTable
from sitelens.sinks.tables import append_table, replace_table
from sitelens.sources.tables import table_scan
from sitelens.streaming.carrier_info import backfill_carrier_info, carrier_info_table

CARRIER = "orange"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "site_records")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "carrier_messages")


def _puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "sitecount_writes")


# -- sites ---------------------------------------------------------------------


def site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """2G/3G/4G site counts per carrier and region."""
    return sites.site_counts(_sites(spark, base_dir))


def site_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange's coordinate texts per region."""
    return sites.site_coordinates(_sites(spark, base_dir), CARRIER)


def site_coordinate_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange's coordinate texts per region as sorted chunks, one row each."""
    return sites.site_coordinate_chunks(_sites(spark, base_dir), CARRIER)


def carrier_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange's 2G/3G/4G counts per region."""
    return sites.carrier_site_counts(_sites(spark, base_dir), CARRIER)


def site_coordinates_all_carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every carrier's coordinate texts per region."""
    return sites.site_coordinates_all_carriers(_sites(spark, base_dir))


def site_coordinate_tuples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange's points per region as ``(x, y)`` texts."""
    return sites.site_coordinate_tuples(_sites(spark, base_dir), CARRIER)


def site_coordinate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange's points per region as ``struct<x, y>`` pairs."""
    return sites.site_coordinate_pairs(_sites(spark, base_dir), CARRIER)


def site_counts_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site counts after dropping exactly repeated extract rows."""
    return sites.site_counts_deduplicated(_sites(spark, base_dir))


def site_counts_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """2G/3G/4G site counts per carrier and department code."""
    return sites.site_counts_by(_sites(spark, base_dir))


def flag_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier: rows, rows with a missing flag, flags with non-plain text."""
    return sites.flag_quality(_sites(spark, base_dir))


def site_updates_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site rows per carrier and month of their last update."""
    return sites.updates_per_month(_sites(spark, base_dir))


def complete_site_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site rows with all three flags present."""
    return sites.filter_complete_flags(_sites(spark, base_dir))


def incomplete_site_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site rows with a missing flag."""
    return sites.incomplete_site_rows(_sites(spark, base_dir))


def carrier_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orange's site rows, any letter case."""
    return sites.filter_carrier(_sites(spark, base_dir), CARRIER)


def renamed_count_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five columns the site counts need, renamed."""
    return sites.project_rename(_sites(spark, base_dir))


def flag_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each site's flags are set."""
    return sites.flag_states(_sites(spark, base_dir))


def flag_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's flags as 1-or-null indicators."""
    return sites.flag_indicators(_sites(spark, base_dir))


def coordinate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's ``x, y`` text."""
    return sites.coordinate_texts(_sites(spark, base_dir))


def site_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the sites extract."""
    return sites.row_count(_sites(spark, base_dir))


def carrier_name_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct carrier names, null counting as one."""
    return sites.distinct_count(_sites(spark, base_dir), "nom_op")


def distinct_site_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sites extract without exactly repeated rows."""
    return sites.drop_duplicates(_sites(spark, base_dir))


def site_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five site rows by id_site, then the other columns."""
    return sites.preview_rows(_sites(spark, base_dir), 5)


def site_counts_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the site counts as comma-delimited CSV (replacing the folder) and
    read them back, every column text."""
    target = workspace.fresh_dir(spark, "site-counts-csv")
    write_delimited(sites.site_counts(_sites(spark, base_dir)), target, ",")
    return spark.read.option("header", True).option("escape", '"').csv(target)


def stored_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site counts stored in a new keyed site-count table, read back."""
    return store_site_counts(spark, _sites(spark, base_dir), workspace.fresh_dir(spark, "site-counts-keyed"))


def carrier_outlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corners of the outline of each carrier's sites per region."""
    return outlines.carrier_outlines(_sites(spark, base_dir))


def carrier_name_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each spelling of a carrier's name in the extract against the current
    carrier-info record."""
    return sites.carrier_name_check(_sites(spark, base_dir), carrier_info_backfill(spark, base_dir))


# -- successive extracts ---------------------------------------------------------


def _extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "site_extracts")


def extract_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sites that each extract adds, removes or changes."""
    return extracts.extract_changes(_extracts(spark, base_dir))


def position_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites whose planar and geographic positions are over 100 m apart."""
    return positions.position_conflicts(_extracts(spark, base_dir))


def coverage_islands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The area of continuous 4G coverage of each 4G site, per extract."""
    return coverage.coverage_islands(_extracts(spark, base_dir))


def messages_with_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted message with the site counts valid when it was sent."""
    return extracts.messages_with_site_counts(_log(spark, base_dir), _extracts(spark, base_dir))


def site_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sites each carrier kept between any two extracts, estimated from
    stored summaries."""
    return overlaps.overlap_estimates(workspace.stored(overlaps.site_summaries(_extracts(spark, base_dir)), "site-summaries"))


def refreshed_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site-count store as read after each extract replaced its contents."""
    return refresh_site_counts(spark, _extracts(spark, base_dir), workspace.fresh_dir(spark, "site-count-store"))


def site_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site ever listed with its last known values, as published from a
    keyed table that each extract is written to."""
    catalog = Catalog.from_json(SITE_REGISTRY_CATALOG_JSON)
    table = KeyedTable(spark, workspace.fresh_dir(spark, "site-registry"), catalog, ["extract_date"])
    snapshot = SnapshotTable(spark, workspace.fresh_dir(spark, "site-registry-snapshot"))
    return publish_registry(spark, _extracts(spark, base_dir), table, snapshot)


# -- carrier messages ------------------------------------------------------------


def message_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message split into at most five fields."""
    return msg.message_fields(_log(spark, base_dir))


def message_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's leading field and its 32-bit integer value."""
    return msg.message_codes(_log(spark, base_dir))


def parsed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message as a five-column record, malformed fields null."""
    return msg.parse_records(_log(spark, base_dir))


def strictly_parsed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of a log that must be entirely well-formed; fails otherwise."""
    return msg.parse_records_strict(_log(spark, base_dir))


def message_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log position flagged well-formed or not."""
    return msg.message_validation(_log(spark, base_dir))


def keyed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records that have a carrier code."""
    return msg.accepted_records(_log(spark, base_dir))


def catalog_shaped_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted records shaped as the carrier-info catalog declares."""
    catalog = Catalog.from_json(CARRIER_INFO_CATALOG_JSON)
    return project_by_catalog(msg.accepted_records(_log(spark, base_dir)), catalog)


def deduplicated_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log with one record per position."""
    return msg.drop_redeliveries(_log(spark, base_dir))


def message_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: deliveries, positions, redeliveries, malformed, null values."""
    return msg.quality_per_topic(_log(spark, base_dir))


def message_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose producer key names another carrier than their record."""
    return msg.key_conflicts(load(spark, base_dir, "keyed_messages"))


def approx_carrier_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct carrier codes."""
    return msg.approx_distinct_codes(_log(spark, base_dir))


def latest_per_carrier_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest record per carrier code and department."""
    return msg.latest_per_carrier_department(_log(spark, base_dir))


def message_counts_per_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages per carrier code with first and last timestamps."""
    return msg.counts_per_carrier(_log(spark, base_dir))


def carrier_info_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed carrier-info table rebuilt from the whole log in one batch."""
    return backfill_carrier_info(spark, _log(spark, base_dir), workspace.fresh_dir(spark, "carrier-info"))


def carrier_info_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed carrier-info table, rebuilt from the whole log, published as
    a plain snapshot of current rows and read back."""
    path = workspace.fresh_dir(spark, "carrier-info")
    backfill_carrier_info(spark, _log(spark, base_dir), path)
    return compact_keyed_table(carrier_info_table(spark, path), workspace.fresh_dir(spark, "carrier-info-snapshot"))


# -- points of interest --------------------------------------------------------------


def approx_poi_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct point-of-interest names, null counting as one."""
    return sites.approx_distinct_count(load(spark, base_dir, "poi_records"), "Nom_du_POI", "distinct_names")


def nearest_4g_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest 4G site within 2 km of each point of interest."""
    return positions.nearest_4g_sites(load(spark, base_dir, "poi_records"), _sites(spark, base_dir))


def upgrade_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 sites whose upgrade to 4G covers the most places, in order."""
    return coverage.upgrade_plan(load(spark, base_dir, "poi_records"), _sites(spark, base_dir))


# -- site-count writes -----------------------------------------------------------------


def sitecount_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every write batch applied to a new keyed site-count table; its current
    rows."""
    table = sitecount_table(spark, workspace.fresh_dir(spark, "sitecount-keyed"))
    table.write_batches(_puts(spark, base_dir))
    return table.current()


def sitecount_versions(spark: SparkSession, base_dir: str, keep: int = 3) -> DataFrame:
    """The ``keep`` newest versions of the keyed site-count table after its older
    history was pruned: the rows as they stood after each batch."""
    table = sitecount_table(spark, workspace.fresh_dir(spark, "sitecount-keyed"))
    table.write_batches(_puts(spark, base_dir))
    table.prune(keep)
    return kept_versions(table)


def sitecount_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current rows of the row keys asked for, looked up in the published
    site-count table."""
    table = sitecount_table(spark, workspace.fresh_dir(spark, "sitecount-keyed"))
    table.write_batches(_puts(spark, base_dir))
    snapshot = SnapshotTable(spark, workspace.fresh_dir(spark, "sitecount-snapshot"))
    table.compact_to(snapshot, buckets=16)
    return snapshot.lookup(load(spark, base_dir, "sitecount_lookups").select("key"), "key")


def latest_puts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest whole put per row key."""
    return latest_row_per_key(_puts(spark, base_dir), "key", SITECOUNT_ORDER)


def _record_columns() -> list[str]:
    return [f.name for f in SITECOUNT_RECORD.fields]


def sitecount_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """All puts as six-field records appended to a new named table, read back."""
    db = workspace.fresh_name("sitecount")
    table = f"{db}.site_count_per_operator"
    append_table(_puts(spark, base_dir).select(*_record_columns()), table, workspace.fresh_dir(spark, db))
    return table_scan(spark, table)


def sitecount_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """A named table whose contents each write batch replaces in turn, beside a
    sibling table that keeps its rows; the table read back."""
    puts = _puts(spark, base_dir)
    batches = [r["batch_id"] for r in puts.select("batch_id").distinct().orderBy("batch_id").collect()]
    db = workspace.fresh_name("sitecount")
    location = workspace.fresh_dir(spark, db)
    table = f"{db}.site_count_per_operator"
    records = puts.select(*_record_columns(), "batch_id")
    for n, batch in enumerate(batches):
        rows = records.where(F.col("batch_id") == batch).drop("batch_id")
        replace_table(rows, table, location)
        if n == 0:
            replace_table(rows, f"{db}.coordonnees", location)
    return table_scan(spark, table)


def conformed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site-count writes viewed as the six-field stored record."""
    return conform_to_record(_puts(spark, base_dir))
