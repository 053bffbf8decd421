"""Copies of the landed tables that can leave the team."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.pseudonyms import pseudonym, pseudonym_email
from rosterflow.sources.landing import read_persons


def pseudonymize_persons(spark: SparkSession, landing_dir: str, key: str | None = None) -> DataFrame:
    """Landed persons with invented names and contact details, but the same repeats, skew and gaps.

    The same secret ``key`` gives the same copy; without one, a new key is
    drawn and forgotten.  Keep query plans and event logs of this job private:
    they hold the key.
    """
    key = key or secrets.token_hex(32)
    invented = {c: pseudonym(c, key) for c in ("firstname", "lastname", "phone", "address", "city")}
    return read_persons(spark, landing_dir).withColumns(invented | {"email": pseudonym_email("email", key)})
