"""A keyed table stored as Parquet, one partition per write batch.

Each write batch lands in its own ``batch_id=<n>`` partition, holding at most
one row of stamped cells per key (see :mod:`sitelens.operators.keyed`).
Writing a batch replaces only that partition, so a replayed batch is
harmless and a write costs the size of the batch, never of the table.  A read
merges the partitions with ``max`` per key and cell.

The table as it stood after a batch is a version, which :meth:`KeyedTable.as_of`
reads.  The history grows with the number of batches:
:meth:`KeyedTable.compact` merges it into one snapshot that later reads start
from, :meth:`KeyedTable.prune` gives up all but the newest versions, and
:meth:`KeyedTable.compact_to` publishes the current rows as a plain snapshot
for frequent readers.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitelens import fs
from sitelens.operators.keyed import Catalog, cell_values, merge_cells, merge_puts
from sitelens.sinks.snapshot import SnapshotTable

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_id"
_BATCH = f"{BATCH_COLUMN}="
_UPTO = "upto="
#: batches merged to speed up reads; the batches themselves stay
_MERGED = "_merged"
#: batches merged for good; nothing else is kept of them
_PRUNED = "_pruned"
#: histories that replaced the one before as a whole
_GENERATIONS = "_generations"


@dataclass
class PutReport:
    """Puts received and puts rejected for a null row key."""

    puts: int
    rejected: int


class PrunedBatchError(ValueError):
    """A write to a batch whose version is no longer kept."""


class KeyedTable:
    """A keyed table at ``path`` described by ``catalog``.

    ``order`` names the input columns that decide which put of a cell is
    newest (for example ``("batch_id", "write_id")``, or a message's
    timestamp and log position).  They must be non-null in every put.  Each
    table has a single writer.  :meth:`write_batches` stores each batch as at
    most ``files_per_batch`` files; :meth:`write_batch` as one file per
    merging task of its shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog: Catalog, order: Sequence[str], files_per_batch: int = 8
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.catalog = catalog
        self.order = tuple(order)
        self.files_per_batch = files_per_batch
        #: folders that this object was the first to write
        self._made: set[str] = set()

    @classmethod
    def from_catalog_file(
        cls, spark: SparkSession, path: str, catalog_path: str, order: Sequence[str], files_per_batch: int = 8
    ) -> KeyedTable:
        """The keyed table at ``path`` described by the JSON catalog stored at
        ``catalog_path`` (read once, on the driver)."""
        text = fs.read_text(spark, catalog_path)
        if text is None:
            raise FileNotFoundError(catalog_path)
        return cls(spark, path, Catalog.from_json(text), order, files_per_batch)

    @property
    def key(self) -> str:
        return self.catalog.rowkey

    @property
    def value_names(self) -> list[str]:
        return [c.name for c in self.catalog.value_columns]

    def _accept(self, puts: DataFrame) -> tuple[DataFrame, Observation]:
        """Puts with a row key, counting all puts and the rejected ones.

        The count sits below the key filter, so the filter stays above any
        projection that computes the key and does not repeat it.
        """
        obs = Observation(f"puts_{uuid.uuid4().hex[:8]}")
        key = F.col(self.key)
        observed = puts.observe(
            obs,
            F.count(F.lit(1)).alias("puts"),
            F.coalesce(F.sum(F.when(key.isNull(), 1).otherwise(0)), F.lit(0)).alias("rejected"),
        )
        return observed.where(key.isNotNull()), obs

    def _report(self, obs: Observation) -> PutReport:
        report = PutReport(int(obs.get["puts"]), int(obs.get["rejected"]))
        if report.rejected:
            log.warning("rejected %d of %d puts with a null row key", report.rejected, report.puts)
        return report

    def _root(self) -> str:
        """The folder of the history that readers see: the newest complete one."""
        for n in sorted(map(int, fs.list_subdirs(self.spark, f"{self.path}/{_GENERATIONS}")), reverse=True):
            if fs.exists(self.spark, f"{self.path}/{_GENERATIONS}/{n}/_SUCCESS"):
                return f"{self.path}/{_GENERATIONS}/{n}"
        return self.path

    def write_batches(
        self, puts: DataFrame, batch_col: str = BATCH_COLUMN, replace_all: bool = False, many_batches: bool = True
    ) -> PutReport:
        """Apply the write batches numbered by ``batch_col``, all in one job.

        Each batch present in ``puts`` replaces its own partition; partitions
        of batches not present are left alone.  ``replace_all`` makes ``puts``
        the table's whole new history, written beside the old one: readers see
        the old rows until the new ones are complete, also when the job fails.
        The old history's files are left to the table's owner.
        Puts with a null row key are rejected and counted.
        ``many_batches=False`` tells that ``puts`` holds a single batch, which
        needs no regrouping into files per batch.
        """
        late = None
        if replace_all:
            earlier = map(int, fs.list_subdirs(self.spark, f"{self.path}/{_GENERATIONS}"))
            root = f"{self.path}/{_GENERATIONS}/{max(earlier, default=0) + 1}"
        else:
            root = self._root()
            if self._start(root) is not None:
                first = puts.where(F.col(self.key).isNotNull()).agg(F.min(F.col(batch_col).cast("bigint"))).first()[0]
                late = None if first is None else self._merged_with(root, first)
        valid, obs = self._accept(puts)
        valid = valid.withColumn(BATCH_COLUMN, F.col(batch_col).cast("bigint"))
        # at most one row per key and batch: repeated and replayed puts
        # collapse before the write, partially on each task
        merged = merge_puts(valid, self.key, self.value_names, self.order, group_extra=[BATCH_COLUMN])
        # a fixed number of files per batch, however many tasks merged it: the
        # merged rows are bucketed by key within their batch before the write
        if many_batches:
            bucket = F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.files_per_batch))
            merged = merged.repartition(F.col(BATCH_COLUMN), bucket)
        before = set(fs.list_subdirs(self.spark, root))
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(root)
        )
        self._made |= {f"{root}/{d}" for d in fs.list_subdirs(self.spark, root) if d.startswith(_BATCH) and d not in before}
        if late is not None:
            self._merge(root, late, again=True)
        return self._report(obs)

    def write_batch(self, puts: DataFrame, batch_id: int, number: str | None = None) -> PutReport:
        """Apply one write batch under ``batch_id``, replacing an earlier write
        of the same batch (a replay).

        The batch's merged rows are written straight into its own partition
        folder: one shuffle (the merge), one file per merging task.  ``number``
        names a column of ``puts`` that holds a text row key as a whole number,
        for a faster merge.
        """
        root = self._root()
        late = self._merged_with(root, int(batch_id))
        valid, obs = self._accept(puts)
        merged = merge_puts(valid, self.key, self.value_names, self.order, number=number)
        folder = f"{root}/{_BATCH}{int(batch_id)}"
        is_new = not fs.exists(self.spark, folder)
        merged.write.mode("overwrite").parquet(folder)
        if is_new:
            self._made.add(folder)
        if late is not None:
            self._merge(root, late, again=True)
        return self._report(obs)

    def written_batches(self) -> list[int]:
        """Ids of the write batches that are kept, ascending; the table as it
        stood after each of them can be read."""
        return self._batches(self._root())

    def _batches(self, root: str) -> list[int]:
        pruned = self._snapshot(root, _PRUNED)
        found = [int(d.removeprefix(_BATCH)) for d in fs.list_subdirs(self.spark, root) if d.startswith(_BATCH)]
        return sorted(b for b in found if pruned is None or b > pruned[0])

    def _snapshot(self, root: str, kind: str) -> tuple[int, SnapshotTable] | None:
        """The newest complete snapshot of merged batches, with the last batch
        that can be in it."""
        ends = [int(d.removeprefix(_UPTO)) for d in fs.list_subdirs(self.spark, f"{root}/{kind}")]
        for upto in sorted(ends, reverse=True):
            snapshot = SnapshotTable(self.spark, f"{root}/{kind}/{_UPTO}{upto}")
            if snapshot.latest() is not None:
                return upto, snapshot
        return None

    def _start(self, root: str) -> tuple[int, SnapshotTable] | None:
        """The snapshot that reads of the current rows start from."""
        found = [s for s in (self._snapshot(root, _MERGED), self._snapshot(root, _PRUNED)) if s is not None]
        return max(found, key=lambda s: s[0], default=None)

    def _merged_with(self, root: str, batch_id: int) -> int | None:
        """The last batch of the merged snapshot if ``batch_id`` belongs in it,
        which must then be merged again after the write."""
        pruned, merged = self._snapshot(root, _PRUNED), self._snapshot(root, _MERGED)
        if pruned is not None and batch_id <= pruned[0]:
            raise PrunedBatchError(f"batch {batch_id} is pruned: only batches after {pruned[0]} can be written")
        return merged[0] if merged is not None and batch_id <= merged[0] else None

    def merged_upto(self) -> int | None:
        """The last batch in the snapshot that reads start from."""
        start = self._start(self._root())
        return None if start is None else start[0]

    def _stored(self, root: str, names: Sequence[str], version: int | None = None) -> tuple[DataFrame, bool] | None:
        """The stamped cells of the batches up to ``version`` (default: all),
        and whether they already hold one row per key (a lone snapshot or
        batch), so that no merge is needed.  None before any write."""
        start = self._start(root) if version is None else self._snapshot(root, _PRUNED)
        parts = [] if start is None else [start[1].read().select(self.key, *names)]
        newer = [b for b in self._batches(root) if (start is None or b > start[0]) and (version is None or b <= version)]
        if newer:
            # only the batches that the snapshot lacks are listed and read
            batches = self.spark.read.parquet(*[f"{root}/{_BATCH}{b}" for b in newer])
            parts.append(batches.select(self.key, *names))
        return (reduce(DataFrame.unionByName, parts), len(newer) + (start is not None) == 1) if parts else None

    def _merge(self, root: str, upto: int, again: bool = False, kind: str = _MERGED) -> None:
        """Publish the batches up to ``upto`` as one snapshot; ``again`` starts
        from the batches themselves, not from what was merged before."""
        cells, _ = self._stored(root, self.value_names, upto if again else None)
        folder = f"{root}/{kind}/{_UPTO}{upto}"
        if not fs.exists(self.spark, folder):
            self._made.add(folder)
        # sorted by key within each file, so key lookups skip row groups by
        # their min/max statistics
        SnapshotTable(self.spark, folder).publish(merge_cells(cells, self.key, self.value_names).sortWithinPartitions(self.key))

    def compact(self) -> int | None:
        """Merge every stored batch into one snapshot, so that reads scan one
        row per key plus the batches written later, whatever the length of the
        history.  Returns the last batch merged, or None when there is nothing
        new to merge.

        The batches stay, so a batch can still be replaced; the snapshot is then
        merged again.  Run it from the table's single writer (for example every
        so many micro-batches) or while the writer is stopped.
        """
        root = self._root()
        batches, start = self._batches(root), self._start(root)
        if not batches or (start is not None and start[0] >= batches[-1]):
            return None
        self._merge(root, batches[-1])
        return batches[-1]

    def prune(self, keep: int) -> list[str]:
        """Give up all versions but the ``keep`` newest.

        The batches before the oldest kept version are merged into one snapshot
        and can't be written any more (:class:`PrunedBatchError`).  Reads no longer
        touch their folders: those that this object made are removed, and those
        of earlier runs are returned, for the table's owner to remove.  DataFrames
        read before must be read again.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        root = self._root()
        batches = self._batches(root)
        if len(batches) > keep:
            self._merge(root, batches[-keep] - 1, again=True, kind=_PRUNED)
        pruned = self._snapshot(root, _PRUNED)
        if pruned is None:
            return []
        listed = lambda kind: [(int(d.split("=")[1]), f"{root}/{kind}{d}") for d in fs.list_subdirs(self.spark, f"{root}/{kind}") if "=" in d]
        unused = [folder for n, folder in listed("") + listed(f"{_MERGED}/") if n <= pruned[0]]
        unused += [folder for n, folder in listed(f"{_PRUNED}/") if n < pruned[0]]
        for folder in self._made.intersection(unused):
            fs.remove(self.spark, folder)
        left = sorted(set(unused) - self._made)
        self._made.difference_update(unused)
        return left

    def lookup(self, keys: Sequence[str], catalog: Catalog | None = None) -> DataFrame:
        """The current rows of the given row keys only (absent keys give no
        row).  The key filter reaches the Parquet scans, where the merged
        snapshot, sorted by key within each file, skips row groups that cannot
        hold the keys."""
        return self.current(catalog, keys=keys)

    def lookup_frame(self, keys: DataFrame, catalog: Catalog | None = None, broadcast_limit: int = 1_000_000) -> DataFrame:
        """The current rows of the row keys in the first column of ``keys``,
        for key sets too large for :meth:`lookup`.

        The stored cells are semi-joined with the keys before the merge.  The
        keys are counted first: up to ``broadcast_limit`` distinct keys they
        are broadcast to every task; beyond it both sides are shuffled by key.
        """
        wanted = keys.select(F.col(keys.columns[0]).cast("string").alias(self.key)).where(F.col(self.key).isNotNull()).distinct()
        small = wanted.count() <= broadcast_limit
        # beyond the bound, a sort-merge join: no broadcast from size estimates
        return self.current(catalog, key_frame=F.broadcast(wanted) if small else wanted.hint("merge"))

    def current(
        self, catalog: Catalog | None = None, keys: Sequence[str] | None = None, key_frame: DataFrame | None = None
    ) -> DataFrame:
        """The current row of each key, with the columns ``catalog`` declares
        (default: the table's own catalog); with ``keys``, of those keys only.

        Only the key and the declared cells are read from storage.  The merge
        is one aggregate with a partial step before its single shuffle.
        """
        return self._rows(None, catalog, keys, key_frame)

    def as_of(self, version: int, catalog: Catalog | None = None) -> DataFrame:
        """The row of each key as the table stood after batch ``version``, one
        of :meth:`written_batches`."""
        if version not in self.written_batches():
            raise ValueError(f"version {version} is not kept")
        return self._rows(version, catalog)

    def _rows(
        self,
        version: int | None,
        catalog: Catalog | None,
        keys: Sequence[str] | None = None,
        key_frame: DataFrame | None = None,
    ) -> DataFrame:
        cat = catalog or self.catalog
        if cat.rowkey != self.key:
            raise ValueError(f"catalog row key {cat.rowkey!r} differs from the table's {self.key!r}")
        names = [c.name for c in cat.value_columns]
        unknown = [n for n in names if n not in self.value_names]
        if unknown:
            raise ValueError(f"columns {unknown} are not in the keyed table")
        found = self._stored(self._root(), names, version)
        if found is None:
            return self.spark.createDataFrame([], cat.schema())
        stored, one_row_per_key = found
        if keys is not None:
            stored = stored.where(F.col(self.key).isin(list(keys)))
        if key_frame is not None:
            stored = stored.join(key_frame, self.key, "left_semi")
        # every snapshot and batch holds one row per key: a lone one needs
        # no merge (and no shuffle)
        merged = stored if one_row_per_key else merge_cells(stored, self.key, names)
        types = {c.name: c.data_type for c in cat.columns}
        return cell_values(merged, self.key, names, types).withColumn(self.key, F.col(self.key).cast(types[self.key]))

    def compact_to(self, snapshot: SnapshotTable, buckets: int | None = None) -> int:
        """Publish the current rows as a new version of a plain snapshot table;
        returns the version number.  With ``buckets``, it is laid out in so many
        folders for lookups by row key."""
        return snapshot.publish(self.current(), self.key, buckets) if buckets else snapshot.publish(self.current())
