"""Text columns derived from names, e-mail addresses, industries and phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str = "firstname", last: Column | str = "lastname") -> Column:
    """First and last name joined by one space; NULL parts are skipped, never NULL itself."""
    return F.concat_ws(" ", _col(first), _col(last))


def email_domain(c: Column | str = "email") -> Column:
    """Text between the first '@' and the next '@' or the end.

    NULL when the address is NULL or has no '@'; '' when nothing follows the
    '@'.  No trimming or case folding.  ``get`` returns NULL for a missing
    element instead of failing under ANSI mode.
    """
    return F.get(F.split(_col(c), "@"), 1)


def industry_clean(c: Column | str = "industry") -> Column:
    """Industry upper-cased with full Unicode case mapping; no trimming."""
    return F.upper(_col(c))


def first_word_capitalized(c: Column | str = "catch_phrase") -> Column:
    """First run of non-blank characters, first letter upper case and the rest lower.

    A blank or empty phrase gives '', NULL stays NULL.
    """
    word = F.regexp_extract(_col(c), r"(?U)\S+", 0)
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 2147483647)))


def contact_email(domain: Column | str = "email_domain") -> Column:
    """'info@' followed by the domain exactly; NULL domain gives NULL."""
    return F.concat(F.lit("info@"), _col(domain))
