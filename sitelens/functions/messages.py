"""Expressions that read carrier-info messages.

A message is UTF-8 text of five ``;``-separated fields, no header and no
quoting::

    code_op;nom_op;nom_dep;nom_reg;insee_dep

The value is split into at most five parts; the fifth keeps any further ``;``.
``code_op`` and ``insee_dep`` are signed 32-bit decimal integers.  Every
expression here is a built-in Spark expression, so batch and streaming reads
parse a message identically and without Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ";"
FIELD_COUNT = 5
RECORD_COLUMNS = ("code_op", "nom_op", "nom_dep", "nom_reg", "insee_dep")

# A 32-bit integer field: optional sign, then ASCII digits, nothing else.  The
# range check is left to try_cast, which gives null on overflow.
INT_FIELD_PATTERN = r"^[+-]?[0-9]+\z"

# a whole message of five fields whose first and last look like integers
MESSAGE_PATTERN = r"^[+-]?[0-9]+;[^;]*;[^;]*;[^;]*;[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value: str | Column = "value") -> Column:
    """The message bytes as UTF-8 text; null stays null, nothing is trimmed."""
    return _col(value).cast("string")


def split_fields(text: str | Column) -> Column:
    """Split at ``;`` into at most five parts; empty parts stay ``""``."""
    return F.split(_col(text), FIELD_SEPARATOR, FIELD_COUNT)


def parse_int32(text: str | Column) -> Column:
    """The field as an int when it is exactly a signed decimal in 32-bit range,
    else null.  Outer spaces, fractions, a byte-order mark or ``\\r`` give null."""
    t = _col(text)
    return F.when(t.rlike(INT_FIELD_PATTERN), t.try_cast("int"))


def leading_field(text: str | Column) -> Column:
    """The text up to its first ``;``, or all of it when there is none."""
    return F.substring_index(_col(text), FIELD_SEPARATOR, 1)


def record_columns(parts: str | Column) -> list[Column]:
    """The five typed record columns from a split message.

    A missing field gives null; a null message gives all nulls.
    """
    p = _col(parts)
    return [
        parse_int32(F.get(p, 0)).alias("code_op"),
        F.get(p, 1).alias("nom_op"),
        F.get(p, 2).alias("nom_dep"),
        F.get(p, 3).alias("nom_reg"),
        parse_int32(F.get(p, 4)).alias("insee_dep"),
    ]


def is_well_formed(text: str | Column) -> Column:
    """True when the message has exactly five fields and both integer fields
    parse; false otherwise, including for a null message.

    It reads the text as it is: a filter may repeat its expression for every
    condition in it, and splitting the message each time takes far longer.
    """
    t = _col(text)
    in_range = [F.substring_index(t, FIELD_SEPARATOR, end).try_cast("int").isNotNull() for end in (1, -1)]
    return F.coalesce(t.rlike(MESSAGE_PATTERN) & in_range[0] & in_range[1], F.lit(False))
