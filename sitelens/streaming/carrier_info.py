"""Carrier-info ingest: the message log into a keyed table, batch by batch.

Per micro-batch:

1. skip the batch when it is empty;
2. parse each message into ``(code_op, nom_op, nom_dep, nom_reg, insee_dep)``;
   in quarantine mode, malformed messages go to a quarantine table with
   their log position instead of being parsed leniently;
3. keep records with a carrier code;
4. write them to the audit table under the batch id;
5. upsert them into the keyed carrier-info table under the batch id, row key
   ``code_op`` as text.

Each write replaces its own batch id, and the keyed table merges cells by
record order (timestamp, then log position), not by arrival.  So a batch run
again after a crash or a stop changes nothing, redelivered copies change
nothing, and the final table does not depend on how the log was cut into
batches.  The same functions rebuild the table from the whole log in one
batch run.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitelens import fs
from sitelens.functions.messages import decode_value, is_well_formed
from sitelens.operators.keyed import CARRIER_INFO_CATALOG_JSON, Catalog, project_by_catalog
from sitelens.operators.messages import ORDER, POSITION, parse_records, quarantine_rows
from sitelens.sinks.keyed import KeyedTable
from sitelens.streaming.micro_batches import at_once, bind_checkpoint, skip_empty, start_stream

log = logging.getLogger(__name__)

CARRIER_INFO_CATALOG = Catalog.from_json(CARRIER_INFO_CATALOG_JSON)
AUDIT_COLUMNS = ("code_op", "nom_op", "nom_dep", "nom_reg", "insee_dep")
AUDIT_SCHEMA = "code_op int, nom_op string, nom_dep string, nom_reg string, insee_dep int"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, value string, timestamp timestamp"


def carrier_info_table(spark: SparkSession, path: str, catalog: Catalog = CARRIER_INFO_CATALOG) -> KeyedTable:
    """The keyed carrier-info table at ``path``, newest cell by record order."""
    return KeyedTable(spark, path, catalog, order=ORDER)


class CarrierInfoIngest:
    """The ingest job's sinks, bound to its table, audit and checkpoint paths.

    ``quarantine_path`` switches on quarantine mode: only well-formed messages
    reach the audit and the keyed table, the rest are set aside and never fail
    the run.  ``compact_every`` merges the keyed table's batches into
    one snapshot every so many micro-batches, so reads do not slow down as
    the stream runs.  ``audit_files_per_batch`` bounds the audit files each
    micro-batch writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        audit_path: str,
        checkpoint: str,
        quarantine_path: str | None = None,
        catalog: Catalog = CARRIER_INFO_CATALOG,
        compact_every: int | None = None,
        audit_files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.table = carrier_info_table(spark, table_path, catalog)
        self.audit_path = audit_path.rstrip("/")
        self.checkpoint = checkpoint
        self.quarantine_path = quarantine_path.rstrip("/") if quarantine_path else None
        self.catalog = catalog
        self.compact_every = compact_every
        self.audit_files_per_batch = audit_files_per_batch

    # -- sinks of one batch -------------------------------------------------

    def write_audit(self, records: DataFrame, batch_id: int) -> None:
        # the count sits below the filter, which so stays above the parsing and
        # does not repeat it
        seen = Observation(f"records_{uuid.uuid4().hex[:8]}")
        counts = F.count(F.lit(1)).alias("records"), F.count("code_op").alias("accepted")
        accepted = records.select(*AUDIT_COLUMNS).observe(seen, *counts).where(F.col("code_op").isNotNull())
        if self.audit_files_per_batch:
            # one file per source partition and batch adds up fast on a busy topic
            accepted = accepted.repartition(self.audit_files_per_batch)
        accepted.write.mode("overwrite").parquet(f"{self.audit_path}/batch_id={batch_id}")
        log.info("batch %d: %d of %d records accepted", batch_id, seen.get["accepted"], seen.get["records"])

    def write_quarantine(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_rows(batch).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")

    def upsert(self, records: DataFrame, batch_id: int) -> None:
        """Records with a null code are rejected (and counted) by the table."""
        if (self.catalog.rowkey, self.catalog.key_column.type_name) != ("code_op", "string"):
            self.table.write_batch(project_by_catalog(records, self.catalog, keep=ORDER), batch_id)
            return
        numbered = records.withColumn("_code", F.col("code_op"))
        self.table.write_batch(project_by_catalog(numbered, self.catalog, keep=(*ORDER, "_code")), batch_id, number="_code")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Everything one non-empty micro-batch does.

        The audit, the quarantine and the upsert each read the batch from the
        retained log: parsing it again takes less than keeping the parsed rows,
        and a large batch needs no memory.  None needs another's output, so they
        run side by side.
        """
        writes, accepted = [], batch
        if self.quarantine_path:
            writes.append(lambda: self.write_quarantine(batch, batch_id))
            # on the messages, not on their records, which so are parsed once
            accepted = batch.where(is_well_formed(decode_value("value")))
        records = parse_records(accepted, keep=ORDER)
        at_once(self.spark, *writes, lambda: self.write_audit(records, batch_id), lambda: self.upsert(records, batch_id))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.table.compact()

    # -- running --------------------------------------------------------------

    def start(self, source: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Run the ingest over a stream of log records (default trigger: every
        10 seconds), skipping empty batches."""
        bind_checkpoint(self.spark, self.checkpoint, self.table.path)
        return start_stream(source, skip_empty(self.process_batch, persist=False), self.checkpoint, trigger)

    # -- reading ----------------------------------------------------------------

    def current(self) -> DataFrame:
        """The keyed table's current row per carrier code."""
        return self.table.current()

    def audit(self) -> DataFrame:
        """Every accepted record delivery written so far (empty before the
        first batch)."""
        if not fs.exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.parquet(self.audit_path).select(*AUDIT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """One row per log position of a malformed message (empty before the
        first batch)."""
        if not self.quarantine_path or not fs.exists(self.spark, self.quarantine_path):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.parquet(self.quarantine_path).dropDuplicates(list(POSITION)).drop("batch_id")


def backfill_carrier_info(spark: SparkSession, log: DataFrame, table_path: str) -> DataFrame:
    """Rebuild the keyed carrier-info table at ``table_path`` from a whole
    retained log in one batch run, replacing its contents; returns its rows.
    Readers see the old contents until the new ones are complete.

    Parsing, filtering and the per-key merge run as one job: a partial merge
    on each task, one shuffle on ``code_op``, one write.
    """
    table = carrier_info_table(spark, table_path)
    # records with a null code are rejected by the table after it counts them,
    # which keeps the filter above the parsing: each message is parsed once
    records = project_by_catalog(parse_records(log, keep=ORDER), CARRIER_INFO_CATALOG, keep=ORDER)
    # below every batch of an ingest, so none of them overwrites it
    table.write_batches(records.withColumn("_backfill", F.lit(-1)), "_backfill", replace_all=True, many_batches=False)
    return table.current()
