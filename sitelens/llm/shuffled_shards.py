"""Shuffling a table of any size into shards, in two passes.

The first pass scatters the records: a seeded hash of its key gives each record
a shard, and a seeded hash of its key and position one of the shard's buckets,
of which there are as many as keep a bucket within memory.  The second pass
shuffles each bucket (Fisher-Yates) and writes it.  Read in order, the buckets
of a shard are a random order of its records.

Shards follow from the key and their number alone: the shard is the one whose
hash with the key is greatest, so a further shard takes records from the others
and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens import workspace
from sitelens.llm.storage import stored

BUCKET_BYTES = 16_000_000


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard of ``key`` among 0 .. shards - 1."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("h"), s.alias("s")),
    )
    return F.array_max(hashes)["s"]


def shuffled(
    docs: DataFrame, key: str, size: str, shards: int, seed: int = 0, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``docs`` written to ``path`` (a new folder) in random order within each
    of ``shards`` folders, read back with ``shard`` and ``slot``, the place in
    the shard from 0.

    ``size`` names the column with a record's bytes.  The order follows from the
    rows and ``seed`` alone, not from how the table was cut into tasks.  Repeated
    keys share a shard but are spread over its buckets, unless the whole rows are
    equal; null is a key like any other.  An empty table gives an empty result.
    Columns named shard and slot are replaced, all others pass through.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    order = F.xxhash64(F.lit(seed), key, *[F.col(f"`{c}`") for c in docs.columns])
    scattered = docs.select(
        (shard_of(F.col(key), shards, seed) * buckets + F.pmod(order, F.lit(buckets))).cast("int").alias("_bucket"),
        F.struct(order.alias("order"), F.struct("*").alias("row")).alias("_record"),
    )
    by_order = lambda a, b: F.when(a["order"] < b["order"], -1).when(a["order"] > b["order"], 1).otherwise(0)
    # sorted first, so the outcome does not depend on the order of arrival
    records = F.array_sort(F.collect_list("_record"), by_order)
    path = path or workspace.fresh_dir(docs.sparkSession, "shuffled")
    placed = (
        # each bucket is a task of its own, whose random numbers start from the seed
        scattered.repartitionById(shards * buckets, "_bucket")
        .groupBy("_bucket")
        .agg(records.alias("_records"))
        .select("_bucket", F.posexplode(F.shuffle("_records", F.lit(seed))).alias("_place", "_record"))
        .select(F.floor(F.col("_bucket") / buckets).cast("int").alias("shard"), "_bucket", "_place", "_record.row.*")
    )
    placed.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    counts = written.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("n")
    # written, so that its size is known before it is joined to the records
    firsts = stored(counts.select("shard", "_bucket", before.alias("_first")), "places")
    found = written.join(firsts, ["shard", "_bucket"]).withColumn("slot", F.col("_first") + F.col("_place"))
    return found.drop("_bucket", "_place", "_first")
