"""The update date of a site row.

``date_maj`` is text in one of three forms: ``YYYY-MM-DD``, ``DD/MM/YYYY``
or an ISO timestamp ``YYYY-MM-DDTHH:MM:SSZ`` (UTC).  Anything else, or an
impossible calendar date, gives null; nothing raises, whatever the session's
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted forms of an update date, as whole-text patterns.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?\z"
FRENCH_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def update_date(text: str | Column = "date_maj") -> Column:
    """The calendar date of an update-date text, or null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")).when(
        t.rlike(FRENCH_DATE_PATTERN), F.try_to_date(t, "dd/MM/yyyy")
    )


def update_month(text: str | Column = "date_maj") -> Column:
    """``YYYY-MM`` of the update date, or null."""
    return F.date_format(update_date(text), "yyyy-MM")
