"""Technology-flag expressions for the sites extract.

Flags arrive as free text.  A flag counts as *set* when its whole text reads as
the number one written in the usual decimal ways: an optional ``+``, any
leading zeros, ``1``, then optionally ``.`` and digits.  Anything else,
including text with outer spaces, a decimal comma or ``n/a``, is *not set*.

The test is a regular expression, so it stays inside whole-stage codegen and
never depends on the session's ANSI casting mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text pattern for a set flag; \z anchors at the true end of the text, so
# a trailing newline does not sneak through as it would with $.
FLAG_SET_PATTERN = r"^[+]?0*1([.][0-9]*)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_is_set(flag: str | Column) -> Column:
    """True when the flag text is set, false when it is present but not set,
    null when the flag is null."""
    return _col(flag).rlike(FLAG_SET_PATTERN)


def flag_indicator(flag: str | Column) -> Column:
    """1 when the flag is set, otherwise null (never 0).

    Summing the indicator gives a count that is null, not 0, for a group with no
    set flag.
    """
    return F.when(flag_is_set(flag), F.lit(1))
