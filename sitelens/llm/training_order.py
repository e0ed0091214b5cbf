"""Writing tokenised sequences in training order, for sequential reads.

Documents are tokenised, joined and cut into sequences of equal length.  A
Feistel network keyed by the seed permutes the sequence numbers: it shuffles a
range of powers of four, and a number that leaves the table's range is permuted
again until it is back in it, so every sequence gets its own slot without any
exchange between workers.  Slots are cut into ranges of equal size; each range
is one binary shard with its sequences in slot order at a fixed stride.  A
training run reads shards from front to back and resumes at any slot.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.byte_bpe import encoder, tokenizer_folder
from sitelens.llm.harmonic_packing import BATCH_BYTES
from sitelens.llm.storage import stored

END_ID = 50256
ROUNDS = 6
#: bytes per token: all ids of the vocabulary are below 65,536
WIDTH = 2


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The slot of each of ``numbers`` in 0 .. size - 1, a permutation."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)

    def mixed(x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(32))) & mask

    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for key in keys:
            left, right = right, left ^ mixed(right, key)
        out[outside] = left << half | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def sequences(docs: DataFrame, length: int, folder: str) -> DataFrame:
    """The documents of each input partition, joined and cut: ``ids`` of
    ``length`` tokens, the ids of the documents in them, and the number within
    the partition.  The last one is filled up with the end token."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part, nth = encoder(folder), TaskContext.get().partitionId(), 0
        columns = ["part", "nth", "doc_ids", "n_tokens", "ids"]
        end, stride = array("H", [END_ID]).tobytes(), WIDTH * length
        rows, held, inside = [], bytearray(), []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                held += np.frombuffer(bpe.encode(text), np.uint32).astype(np.uint16).tobytes() + end
                inside.append(doc_id)
                at = 0
                while len(held) - at >= stride:
                    rows.append((part, nth, inside, length, bytes(held[at : at + stride])))
                    nth += 1
                    at += stride
                    inside = [doc_id] if len(held) > at else []
                del held[:at]
                if len(rows) * stride > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if held:
            rows.append((part, nth, inside, len(held) // WIDTH, bytes(held) + end * (length - len(held) // WIDTH)))
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    schema = "part int, nth long, doc_ids array<long>, n_tokens int, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def materialised(
    docs: DataFrame, path: str, length: int = 2048, per_shard: int = 16384, seed: int = 0, folder: str | None = None
) -> DataFrame:
    """Write ``docs`` (doc_id, text) in training order to ``path``, a new
    folder, and return the index of what was written.

    Shard s is the one file in ``path``/shard=s: record r holds slot
    s * per_shard + r as ``length`` little-endian unsigned 16-bit ids and a
    line feed.  The index has a row for each sequence: slot, shard, place,
    n_tokens without filling, doc_ids and ``ids``.  Null and empty texts are an
    end token; no documents, no shards.
    """
    found = stored(sequences(docs, length, tokenizer_folder(folder)), "sequences")
    counts = found.groupBy("part").agg(F.count("*").alias("n"))
    # one row for each input partition, written so that its size is known
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    firsts = stored(counts.select("part", before.alias("first")), "places")
    total = found.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    index = (
        found.join(firsts, "part")
        .withColumn("slot", slot(F.col("first") + F.col("nth")))
        .withColumns({"shard": F.floor(F.col("slot") / per_shard).cast("int"), "place": F.col("slot") % per_shard})
        .select("slot", "shard", "place", "n_tokens", "doc_ids", "ids")
    )
    shards = max(1, -(-total // per_shard))
    (
        index.select("shard", "slot", F.col("ids").cast("string").alias("record"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "record")
        .write.partitionBy("shard")
        .text(path)
    )
    return index


def read_slots(spark: SparkSession, path: str, first: int, last: int, length: int = 2048, per_shard: int = 16384) -> DataFrame:
    """slot and ids of the slots from ``first`` to before ``last``, read from
    the shards that hold them."""
    stride = WIDTH * length + 1
    shard = F.col("shard").cast("long")
    files = spark.read.format("binaryFile").option("basePath", path).load(path)
    wanted = files.where(shard.between(first // per_shard, (last - 1) // per_shard))
    places = F.explode(F.sequence(F.lit(0), F.floor(F.col("length") / stride).cast("int") - 1))
    records = wanted.select(shard.alias("shard"), "content", places.alias("place"))
    slot = F.col("shard") * per_shard + F.col("place")
    ids = F.substring("content", F.col("place") * stride + 1, F.lit(WIDTH * length))
    return records.select(slot.alias("slot"), ids.alias("ids")).where(F.col("slot").between(first, last - 1))
