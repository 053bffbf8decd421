"""Date arithmetic for company records."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def current_year() -> int:
    """Calendar year in UTC, read once on the driver so a whole run uses one value."""
    return datetime.datetime.now(datetime.timezone.utc).year


def company_age(founded_year: Column | str = "founded_year", as_of_year: int | None = None) -> Column:
    """``as_of_year - founded_year`` as an integer, not clamped; NULL stays NULL.

    ``as_of_year`` is fixed once per run; when omitted the current UTC year is
    resolved on the driver, never per row.
    """
    year = current_year() if as_of_year is None else int(as_of_year)
    c = F.col(founded_year) if isinstance(founded_year, str) else founded_year
    return (F.lit(year) - c).cast("int")
