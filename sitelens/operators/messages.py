"""Transforms over the carrier-info message log.

The log has the columns a Kafka source gives: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.  A
record's log position is ``(topic, partition, offset)``; a redelivered copy has
the same position and the same content.  "Latest" means greatest
``(timestamp, topic, partition, offset)``, so a late record with an older
timestamp never wins, whatever batch it arrived in.

Every transform is a plain expression pipeline that works the same on a batch
DataFrame and on one micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.messages import (
    RECORD_COLUMNS,
    decode_value,
    is_well_formed,
    leading_field,
    parse_int32,
    record_columns,
    split_fields,
)

POSITION = ("topic", "partition", "offset")
ORDER = ("timestamp", "topic", "partition", "offset")


def record_order() -> Column:
    """The struct that orders records: later timestamp, then log position."""
    return F.struct(*[F.col(c) for c in ORDER])


def message_values(df: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Each record's value as UTF-8 text, the key and other columns dropped.

    With ``topics`` only those topics are kept (a subscription list).
    """
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select(decode_value("value").alias("value"))


def message_fields(df: DataFrame) -> DataFrame:
    """Each message split into at most five fields."""
    return df.select(split_fields(decode_value("value")).alias("fields"))


def message_codes(df: DataFrame) -> DataFrame:
    """The leading field of each message and its value as a 32-bit integer."""
    text = leading_field(decode_value("value"))
    return df.select(text.alias("code_text"), parse_int32(text).alias("code_op"))


def parse_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The five-column record of each message, malformed fields as null.

    ``keep`` names source columns (for example the log position) to carry
    along after the record columns.
    """
    parts = split_fields(decode_value("value"))
    return df.select(*record_columns(parts), *[F.col(c) for c in keep])


def accepted_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records that have a carrier code.

    The code is the text before the first ``;``, so the filter reads only
    that prefix: it runs on the raw log, and the full split happens once,
    for the records kept.
    """
    has_code = parse_int32(leading_field(decode_value("value"))).isNotNull()
    return parse_records(df.where(has_code), keep)


def filter_key_not_null(records: DataFrame, key: str = "code_op") -> DataFrame:
    """Parsed records whose key is not null, unchanged."""
    return records.where(F.col(key).isNotNull())


def with_validity(df: DataFrame) -> DataFrame:
    """The log with a ``well_formed`` flag by the strict reading."""
    return df.withColumn("well_formed", is_well_formed(decode_value("value")))


def message_validation(df: DataFrame) -> DataFrame:
    """One row per log position with its ``well_formed`` flag.

    Copies at a position are identical, so the first one kept is as good as
    any.  The flag is computed before the shuffle, so only the position and
    the flag travel.
    """
    return drop_redeliveries(with_validity(df).select(*POSITION, "well_formed"))


def parse_records_strict(df: DataFrame) -> DataFrame:
    """The records of a log in which every message must be well-formed.

    A malformed message raises an error that fails the whole job, so nothing
    downstream (a write, a collect) completes.  The check sits in a filter,
    which the optimizer never prunes, even under a bare ``count()``.
    """
    guard = F.when(is_well_formed(decode_value("value")), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed carrier message at "),
                F.coalesce(F.col("topic"), F.lit("?")),
                F.lit("/"),
                F.coalesce(F.col("partition").cast("string"), F.lit("?")),
                F.lit("/"),
                F.coalesce(F.col("offset").cast("string"), F.lit("?")),
            )
        )
    )
    return parse_records(df.where(guard))


def drop_redeliveries(df: DataFrame) -> DataFrame:
    """One record per log position; positions with equal content all stay.

    A shuffle on the position, with a map-side partial dedup first; positions
    spread evenly over partitions, so no key is hot.
    """
    return df.dropDuplicates(list(POSITION))


def quarantine_rows(df: DataFrame) -> DataFrame:
    """The malformed records with their log position, value decoded."""
    return with_validity(df).where(~F.col("well_formed")).select(
        *POSITION, decode_value("value").alias("value"), "timestamp"
    )


def latest_per_carrier_department(df: DataFrame) -> DataFrame:
    """The latest whole record per ``(code_op, insee_dep)``.

    ``max_by`` over the record order keeps the winning record whole, nulls
    included; its partial aggregate runs before the shuffle, so a carrier with
    a large share of the log sends one row per task and group.  Groups with a
    null code or department are dropped after the aggregate, so each message
    is parsed once (a filter before it would be pushed under the parsing and
    parse again).
    """
    recs = parse_records(df, keep=ORDER)
    winner = F.max_by(F.struct("nom_op", "nom_dep", "nom_reg", "timestamp"), record_order()).alias("w")
    return (
        recs.groupBy("code_op", "insee_dep")
        .agg(winner)
        .where(F.col("code_op").isNotNull() & F.col("insee_dep").isNotNull())
        .select("code_op", "insee_dep", "w.nom_op", "w.nom_dep", "w.nom_reg", F.col("w.timestamp").alias("last_seen"))
    )


def counts_per_carrier(df: DataFrame) -> DataFrame:
    """Accepted messages per carrier code, counting each log position once,
    with the first and last timestamps.

    Messages are parsed and narrowed to (code, position, timestamp) before
    any shuffle, so the de-duplication by position moves small rows, not whole
    messages.  The count per code then has a partial aggregate before its
    shuffle, so a dominant carrier sends one row per task.  The null-code
    group is dropped after the aggregate, which keeps each message parsed once.
    """
    recs = parse_records(df, keep=ORDER).select("code_op", *ORDER)
    return (
        recs.dropDuplicates(list(POSITION))
        .groupBy("code_op")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("code_op").isNotNull())
    )


def quality_per_topic(df: DataFrame) -> DataFrame:
    """Per topic: deliveries, distinct log positions, redelivered copies,
    malformed positions (by the strict reading) and null values.

    The validity flag is computed before the shuffle, and positions are
    de-duplicated on narrow rows; the per-topic counts then have a partial
    aggregate, so the dominant topic sends one row per task.
    """
    flagged = with_validity(df).select(*POSITION, "well_formed", F.col("value").isNull().alias("null_value"))
    per_position = flagged.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first("well_formed").alias("well_formed"),
        F.first("null_value").alias("null_value"),
    )
    return per_position.groupBy("topic").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("positions"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(~F.col("well_formed"), F.lit(1))).alias("malformed"),
        F.count(F.when(F.col("null_value"), F.lit(1))).alias("null_values"),
    )


def producer(headers: str = "headers") -> Column:
    """The sender that a record's headers name: the last ``producer`` header, since
    a relay puts its own before the sender's; null without one."""
    senders = F.filter(headers, lambda h: h["key"] == "producer")
    return decode_value(F.get(senders, F.size(senders) - 1)["value"])


def key_conflicts(df: DataFrame) -> DataFrame:
    """The messages of a log with headers whose producer key does not name the
    carrier in the record, with the ``producer`` that sent them.

    Key and leading field are compared as 32-bit integers; one that is none
    conflicts with anything.  Messages without a key are left out, redelivered
    copies count once.
    """
    found = df.where(F.col("key").isNotNull()).select(
        *POSITION,
        parse_int32(decode_value("key")).alias("key_code"),
        parse_int32(leading_field(decode_value("value"))).alias("code_op"),
        producer().alias("producer"),
    )
    return drop_redeliveries(found.where(~F.coalesce(F.col("key_code") == F.col("code_op"), F.lit(False))))


def approx_distinct_codes(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate of the distinct carrier codes, from a HyperLogLog sketch.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%, so
    the estimate stays well inside a 5% bound.  The sketch has a fixed size
    per task and is merged once; null codes do not enter it, so no filter
    (and no second parse) is needed.
    """
    sketch = F.hll_sketch_agg(F.col("code_op"), lg_config_k)
    return parse_records(df).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_codes"))


__all__ = [
    "ORDER",
    "POSITION",
    "RECORD_COLUMNS",
    "accepted_records",
    "approx_distinct_codes",
    "counts_per_carrier",
    "drop_redeliveries",
    "filter_key_not_null",
    "key_conflicts",
    "latest_per_carrier_department",
    "message_codes",
    "message_fields",
    "message_validation",
    "message_values",
    "parse_records",
    "parse_records_strict",
    "producer",
    "quality_per_topic",
    "quarantine_rows",
    "record_order",
    "with_validity",
]
