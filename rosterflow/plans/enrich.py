"""Enrichment of landed persons and companies.

Each enrichment appends derived columns in one projection and keeps every
row and column, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterflow import functions as RF

PERSON_DERIVED = ["fullname", "email_domain", "age_category", "salary_bracket"]
COMPANY_DERIVED = ["company_size", "company_age", "revenue_category", "industry_clean"]


def enrich_persons(persons: DataFrame) -> DataFrame:
    """Append fullname, email_domain, age_category and salary_bracket."""
    return persons.withColumns({
        "fullname": RF.full_name("firstname", "lastname"),
        "email_domain": RF.email_domain("email"),
        "age_category": RF.age_category("age"),
        "salary_bracket": RF.salary_bracket("salary"),
    })


def enrich_companies(companies: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Append company_size, company_age, revenue_category and industry_clean.

    ``as_of_year`` is fixed once for the run (the current UTC year if omitted).
    """
    year = RF.current_year() if as_of_year is None else as_of_year
    return companies.withColumns({
        "company_size": RF.company_size("employees_count"),
        "company_age": RF.company_age("founded_year", year),
        "revenue_category": RF.revenue_category("revenue"),
        "industry_clean": RF.industry_clean("industry"),
    })
