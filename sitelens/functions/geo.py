"""Positions as numbers: reading coordinate texts, distances, and the French
national projection.

Everything is a column expression on built-in functions, so positions are
computed inside the scan's own stage and no Python worker is started.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns: planar metres and degrees of the site extracts (either
# decimal mark), and degrees with a decimal point only.
NUMBER_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"
DEGREES_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"

#: radius of the sphere that distances are measured on, in metres
EARTH_RADIUS_M = 6_371_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(text: str | Column) -> Column:
    """The value of a coordinate text with ``.`` or ``,`` decimals, outer
    spaces ignored; null when the text is no number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), F.replace(t, F.lit(","), F.lit(".")).cast("double"))


def degrees(text: str | Column, limit: float) -> Column:
    """The value of a latitude or longitude text within ±``limit``, else null.
    The text is taken as it stands: outer spaces or a comma make it unreadable."""
    t = _col(text)
    value = F.when(t.rlike(DEGREES_PATTERN), t.cast("double"))
    return F.when(F.abs(value) <= limit, value)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres along the great circle between two points in degrees, by the
    haversine formula, which keeps its digits for near points."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    across, along = half(lat1, lat2), half(lon1, lon2)
    h = across * across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along * along
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


class ConformalConic:
    """A Lambert conformal conic projection with two standard parallels on an
    ellipsoid; all angles in degrees, all lengths in metres."""

    def __init__(
        self, semi_major: float, inverse_flattening: float, parallels: tuple[float, float], origin: tuple[float, float], false_origin: tuple[float, float]
    ):
        flattening = 1 / inverse_flattening
        self.eccentricity = math.sqrt(flattening * (2 - flattening))
        self.origin_longitude = origin[1]
        self.false_easting = false_origin[0]
        first, second = (math.radians(p) for p in parallels)
        #: how much of a full turn the cone's surface takes up
        self.cone = math.log(self._width(first) / self._width(second)) / (self._isometric(second) - self._isometric(first))
        #: distance of the equator's image from the apex
        self.equator_m = semi_major * self._width(first) * math.exp(self.cone * self._isometric(first)) / self.cone
        #: northing of the apex
        self.apex_northing = false_origin[1] + self.equator_m * math.exp(-self.cone * self._isometric(math.radians(origin[0])))

    def _width(self, latitude: float) -> float:
        """Radius of the parallel, in semi-major axes."""
        return math.cos(latitude) / math.sqrt(1 - (self.eccentricity * math.sin(latitude)) ** 2)

    def _isometric(self, latitude: float) -> float:
        s = math.sin(latitude)
        return math.atanh(s) - self.eccentricity * math.atanh(self.eccentricity * s)

    def project(self, latitude: Column, longitude: Column) -> tuple[Column, Column]:
        """Easting and northing of a point."""
        s = F.sin(F.radians(latitude))
        isometric = F.atanh(s) - self.eccentricity * F.atanh(self.eccentricity * s)
        from_apex = self.equator_m * F.exp(-self.cone * isometric)
        turn = self.cone * F.radians(longitude - self.origin_longitude)
        return self.false_easting + from_apex * F.sin(turn), self.apex_northing - from_apex * F.cos(turn)


#: Lambert-93 (EPSG:2154): the GRS80 ellipsoid, standard parallels 44 and 49
#: degrees, origin 46.5 degrees north and 3 degrees east
LAMBERT_93 = ConformalConic(6_378_137.0, 298.257222101, (44.0, 49.0), (46.5, 3.0), (700_000.0, 6_600_000.0))
