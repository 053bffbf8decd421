"""Jobs that derive one column per landed row: bands, names, domains and draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import functions as RF
from rosterflow.jobs import sql as S
from rosterflow.sources.landing import read_companies, read_persons

AS_OF_YEAR = 2025

AGE_CATEGORY_SQL = f"SELECT src_pos, age, {S.AGE_CATEGORY_EXPR} AS age_category FROM persons"
SALARY_BRACKET_SQL = f"SELECT src_pos, salary, {S.SALARY_BRACKET_EXPR} AS salary_bracket FROM persons"
COMPANY_SIZE_SQL = f"SELECT src_pos, employees_count, {S.COMPANY_SIZE_EXPR} AS company_size FROM companies"
REVENUE_CATEGORY_SQL = f"SELECT src_pos, revenue, {S.REVENUE_CATEGORY_EXPR} AS revenue_category FROM companies"
FULL_NAME_SQL = f"SELECT src_pos, firstname, lastname, {S.FULL_NAME_EXPR} AS fullname FROM persons"
EMAIL_DOMAIN_SQL = f"SELECT src_pos, email, {S.EMAIL_DOMAIN_EXPR} AS email_domain FROM persons"
INDUSTRY_CLEAN_SQL = f"SELECT src_pos, industry, {S.INDUSTRY_CLEAN_EXPR} AS industry_clean FROM companies"
COMPANY_AGE_SQL = f"SELECT src_pos, founded_year, {S.COMPANY_AGE_EXPR} AS company_age FROM companies"
INDUSTRY_FROM_PHRASE_SQL = """
SELECT src_pos, catch_phrase,
       replace(upper(substr(w, 1, 1)), 'ẞ', 'SS') || lower(substr(w, 2)) AS industry_from_phrase
FROM (SELECT src_pos, catch_phrase, regexp_extract(catch_phrase, '\\S+', 0) AS w FROM companies)
"""
CONTACT_EMAIL_SQL = (
    f"SELECT src_pos, {S.EMAIL_DOMAIN_EXPR} AS email_domain, 'info@' || ({S.EMAIL_DOMAIN_EXPR}) AS contact_email "
    "FROM persons"
)


def age_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each person's age band: Young below 35, Mid-Career below 50, else Senior."""
    return read_persons(spark, landing_dir).select("src_pos", "age", RF.age_category("age").alias("age_category"))


def salary_bracket(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each person's salary band: Entry below 70,000, Mid below 110,000, else Senior."""
    p = read_persons(spark, landing_dir)
    return p.select("src_pos", "salary", RF.salary_bracket("salary").alias("salary_bracket"))


def company_size(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each company's size band: Small below 100 employees, Medium below 1,000, else Large."""
    c = read_companies(spark, landing_dir)
    return c.select("src_pos", "employees_count", RF.company_size("employees_count").alias("company_size"))


def revenue_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each company's revenue band: Low below 1,000,000, Mid below 5,000,000, else High."""
    c = read_companies(spark, landing_dir)
    return c.select("src_pos", "revenue", RF.revenue_category("revenue").alias("revenue_category"))


def full_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First and last name joined by a space, NULL parts skipped."""
    p = read_persons(spark, landing_dir)
    return p.select("src_pos", "firstname", "lastname", RF.full_name().alias("fullname"))


def email_domain(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The text between the first '@' and the next '@' or the end of each address."""
    p = read_persons(spark, landing_dir)
    return p.select("src_pos", "email", RF.email_domain("email").alias("email_domain"))


def industry_clean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each company's industry upper-cased, untrimmed."""
    c = read_companies(spark, landing_dir)
    return c.select("src_pos", "industry", RF.industry_clean("industry").alias("industry_clean"))


def company_age(spark: SparkSession, landing_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Years since founding as of a fixed year, not clamped."""
    c = read_companies(spark, landing_dir)
    return c.select("src_pos", "founded_year", RF.company_age("founded_year", as_of_year).alias("company_age"))


def industry_from_phrase(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The first word of each catch phrase, capitalized, as an industry word."""
    c = read_companies(spark, landing_dir)
    return c.select("src_pos", "catch_phrase", RF.first_word_capitalized("catch_phrase").alias("industry_from_phrase"))


def contact_email(spark: SparkSession, landing_dir: str) -> DataFrame:
    """'info@' plus each person's e-mail domain."""
    p = read_persons(spark, landing_dir).select("src_pos", RF.email_domain("email").alias("email_domain"))
    return p.select("src_pos", "email_domain", RF.contact_email("email_domain").alias("contact_email"))


def uniform_int(
    spark: SparkSession, landing_dir: str, lo: int = 22, hi: int = 65, seed: int = 42, field: str = "age"
) -> DataFrame:
    """A repeatable uniform draw in lo..hi for every person, keyed by (seed, field, src_pos)."""
    p = read_persons(spark, landing_dir)
    return p.select("src_pos", RF.uniform_int(F.col("src_pos"), lo, hi, seed, field).alias("value"))
