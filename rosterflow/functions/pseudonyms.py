"""Invented values in place of real ones, equal for equal values under one secret key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.text import email_domain


def pseudonym(column: str, key: str) -> Column:
    """40 hex digits that only the holder of ``key`` can compute from the value; NULL and '' stay.

    The column's name takes part, so equal values of two columns don't show.
    """
    inner = F.sha2(F.concat(F.lit(f"{key}:{column}:"), F.col(column)), 256)
    return F.when(F.col(column) == "", "").otherwise(F.substring(F.sha2(F.concat(F.lit(key), inner), 256), 1, 40))


def pseudonym_email(column: str, key: str) -> Column:
    """A pseudonym at the address's own domain, so that counts per domain stay."""
    name, domain = pseudonym(column, key), email_domain(column)
    return F.when(domain.isNull(), name).otherwise(F.concat(name, F.lit("@"), domain))
