"""String normalisation rules used by cleaning and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-, accent- and trailing-space-insensitive comparison, like the source database's collation.
LOOSE = "UNICODE_CI_AI_RTRIM"


def loose(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, LOOSE)


def is_status(col, status: str) -> Column:
    """Status equality ignoring case and trailing spaces; NULL status is not a match."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.rtrim(c)) == F.lit(status.lower()), F.lit(False))


def trim_spaces(col) -> Column:
    """Trim the space character only (tabs and line breaks are kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))
