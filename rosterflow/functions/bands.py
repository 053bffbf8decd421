"""Banding of numbers into labels with strict upper bounds.

A value goes to the first label whose bound it is strictly below.  Anything
else -- values at or above the last bound, and NULL, for which every test is
unknown -- takes the last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) and labels of the four bands; the last label has no bound.
AGE_BANDS = ([35, 50], ["Young", "Mid-Career", "Senior"])
SALARY_BANDS = ([70000, 110000], ["Entry", "Mid", "Senior"])
COMPANY_SIZE_BANDS = ([100, 1000], ["Small", "Medium", "Large"])
REVENUE_BANDS = ([1000000, 5000000], ["Low", "Mid", "High"])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, upper_bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label ``c`` by the first strict upper bound it is below; NULL gets the last label."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    c = _col(c)
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(c < F.lit(bound), label) if expr is None else expr.when(c < F.lit(bound), label)
    return F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])


def age_category(c: Column | str = "age") -> Column:
    """Young below 35, Mid-Career below 50, else Senior (NULL is Senior)."""
    return band(c, *AGE_BANDS)


def salary_bracket(c: Column | str = "salary") -> Column:
    """Entry below 70,000, Mid below 110,000, else Senior (NULL is Senior)."""
    return band(c, *SALARY_BANDS)


def company_size(c: Column | str = "employees_count") -> Column:
    """Small below 100 employees, Medium below 1,000, else Large (NULL is Large)."""
    return band(c, *COMPANY_SIZE_BANDS)


def revenue_category(c: Column | str = "revenue") -> Column:
    """Low below 1,000,000, Mid below 5,000,000, else High (NULL is High)."""
    return band(c, *REVENUE_BANDS)
