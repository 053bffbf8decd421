"""Column expressions used by the enrichment jobs.

Every function takes and returns a ``Column`` built from Spark's own
functions, so the work stays inside whole-stage code generation.
"""

from rosterflow.functions.bands import (
    AGE_BANDS,
    COMPANY_SIZE_BANDS,
    REVENUE_BANDS,
    SALARY_BANDS,
    age_category,
    band,
    company_size,
    revenue_category,
    salary_bracket,
)
from rosterflow.functions.text import (
    contact_email,
    email_domain,
    first_word_capitalized,
    full_name,
    industry_clean,
)
from rosterflow.functions.dates import company_age, current_year
from rosterflow.functions.draws import uniform_int

__all__ = [
    "AGE_BANDS", "COMPANY_SIZE_BANDS", "REVENUE_BANDS", "SALARY_BANDS",
    "age_category", "band", "company_size", "revenue_category", "salary_bracket",
    "contact_email", "email_domain", "first_word_capitalized", "full_name", "industry_clean",
    "company_age", "current_year", "uniform_int",
]
