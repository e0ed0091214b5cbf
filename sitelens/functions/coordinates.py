"""Text forms of a site's planar (Lambert-93) coordinates.

Coordinates stay text as stored; none of these expressions parses or rounds
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_text(x: str | Column = "x_lambert_93", y: str | Column = "y_lambert_93") -> Column:
    """``"x, y"``; one null coordinate leaves the other alone, two give ``""``."""
    return F.concat_ws(", ", _col(x), _col(y))


def coordinate_tuple_text(x: str | Column = "x_lambert_93", y: str | Column = "y_lambert_93") -> Column:
    """``"(x, y)"`` with a null coordinate written as ``null``."""
    return F.format_string("(%s, %s)", _col(x), _col(y))


def coordinate_pair(x: str | Column = "x_lambert_93", y: str | Column = "y_lambert_93") -> Column:
    """A ``struct<x, y>`` of the two texts, nulls kept.

    A struct rather than a map, because a map key cannot be null.
    """
    return F.struct(_col(x).alias("x"), _col(y).alias("y"))
