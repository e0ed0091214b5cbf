"""A plain table published in whole versions.

Each publish writes a new ``version=<n>`` folder; the file committer marks it
complete (``_SUCCESS``) only after every task has committed.  Readers take
the greatest complete version, so they see the old snapshot or the new one,
never a mix, and a failed publish leaves the previous version in place.
Earlier versions are kept; pruning them is left to the table's owner.

A version published with a key is laid out for lookups: rows are dealt by a hash
of the key into folders, sorted by key within each, with Bloom filters.  A lookup
reads the folders that can hold its keys, and for a few keys only the row groups.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens import fs

_PREFIX = "version="
#: name of the folders' column, which ends in their number
_BUCKET = "_bucket_of_"
#: a lookup of up to so many keys compares them with the row groups' statistics
FEW_KEYS = 100
#: Parquet's reader takes a list of up to ten values apart
LIST_SIZE = 10
#: keys beyond this number are shuffled, not sent to every task
MAX_BROADCAST_KEYS = 1_000_000


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        found = []
        for name in fs.list_subdirs(self.spark, self.path):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                n = int(name[len(_PREFIX):])
                if fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    found.append(n)
        return sorted(found)

    def _all_versions(self) -> list[int]:
        names = fs.list_subdirs(self.spark, self.path)
        return [int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()]

    def publish(self, df: DataFrame, key: str | None = None, buckets: int = 64) -> int:
        """Write ``df`` as the next version and return its number; with ``key``,
        laid out in ``buckets`` folders for :meth:`lookup`."""
        existing = self._all_versions()
        version = (max(existing) + 1) if existing else 0
        writer = df.write
        if key is not None:
            name = f"{_BUCKET}{buckets}"
            dealt = df.withColumn(name, _bucket(F.col(key), buckets)).repartition(buckets, name)
            writer = dealt.sortWithinPartitions(name, key).write.partitionBy(name).option(f"parquet.bloom.filter.enabled#{key}", True)
        writer.mode("errorifexists").parquet(f"{self.path}/{_PREFIX}{version}")
        return version

    def latest(self) -> int | None:
        """The newest complete version, checking from the newest down."""
        for n in sorted(self._all_versions(), reverse=True):
            if fs.exists(self.spark, f"{self.path}/{_PREFIX}{n}/_SUCCESS"):
                return n
        return None

    def read(self) -> DataFrame:
        """The newest complete version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no published snapshot under {self.path}")
        return self._stored(version).drop(*self._buckets(version))

    def _stored(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{_PREFIX}{version}")

    def _buckets(self, version: int) -> list[str]:
        return [c for c in self._stored(version).columns if c.startswith(_BUCKET)]

    def lookup(self, keys: DataFrame, key: str) -> DataFrame:
        """The newest version's rows whose ``key`` is in the first column of
        ``keys``, compared exactly; nulls and repeated keys are ignored."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no published snapshot under {self.path}")
        stored, found = self._stored(version), self._buckets(version)
        wanted = keys.select(F.col(f"`{keys.columns[0]}`").cast(stored.schema[key].dataType).alias(key)).where(F.col(key).isNotNull()).distinct()
        if found:
            # no more values than there are folders
            bucket = _bucket(F.col(key), int(found[0].removeprefix(_BUCKET)))
            needed = [r[0] for r in wanted.select(bucket).distinct().collect()]
            stored = stored.where(F.col(found[0]).isin(needed)).drop(found[0])
        few = [r[0] for r in wanted.limit(FEW_KEYS + 1).collect()]
        if not few:
            return stored.limit(0)
        if len(few) <= FEW_KEYS:
            return stored.where(reduce(or_, [F.col(key).isin(few[i : i + LIST_SIZE]) for i in range(0, len(few), LIST_SIZE)]))
        return stored.join(F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_KEYS else wanted.hint("merge"), key, "left_semi")
