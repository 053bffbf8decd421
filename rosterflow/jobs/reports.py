"""Reports over the merged employee rows: counts, cross-counts, histograms, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.jobs import sql as S
from rosterflow.jobs.employees import AS_OF_YEAR, DAILY_EMPLOYEE_LOAD_SQL, daily_employees, merged_employees
from rosterflow.operators.counts import count_by, count_by_ranked
from rosterflow.operators.histogram import histogram, histogram_range
from rosterflow.operators.ordinal import first_in_order, key_ranges
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.plans.report import employee_report_per_group
from rosterflow.sources.landing import read_companies, read_persons


def _ranked_sql(label: str) -> str:
    return S.EMPLOYEES_CTE + f"""
SELECT {label}, count(*) AS employee_count,
       CAST(row_number() OVER (ORDER BY {label}) AS INTEGER) AS position
FROM employees GROUP BY {label}
"""


def _count_sql(*labels: str) -> str:
    cols = ", ".join(labels)
    return S.EMPLOYEES_CTE + f"SELECT {cols}, count(*) AS employee_count FROM employees GROUP BY {cols}"


COUNT_BY_SALARY_BRACKET_SQL = _ranked_sql("salary_bracket")
COUNT_BY_COMPANY_SIZE_SQL = _ranked_sql("company_size")
COUNT_BY_AGE_CATEGORY_SQL = _ranked_sql("age_category")
COUNT_BY_REVENUE_CATEGORY_SQL = _ranked_sql("revenue_category")
COUNT_BY_EMAIL_DOMAIN_SQL = _count_sql("email_domain")
COUNT_BY_INDUSTRY_SQL = _count_sql("industry")
COUNT_BY_COUNTRY_SQL = _count_sql("country")
EMPLOYEES_PER_COMPANY_NAME_SQL = _count_sql("company_name")
SALARY_BRACKET_BY_COMPANY_SIZE_SQL = _count_sql("company_size", "salary_bracket")
AGE_CATEGORY_BY_SALARY_BRACKET_SQL = _count_sql("age_category", "salary_bracket")
AGE_HISTOGRAM_SQL = S.EMPLOYEES_CTE + S.histogram_ctes("employees", "age", "h") + "SELECT * FROM h"
SALARY_HISTOGRAM_SQL = S.EMPLOYEES_CTE + S.histogram_ctes("employees", "salary", "h") + "SELECT * FROM h"
SALARY_HISTOGRAM_BY_COMPANY_SIZE_SQL = (
    S.EMPLOYEES_CTE + S.histogram_ctes("employees", "salary", "h", by="company_size") + "SELECT * FROM h"
)
ANALYZE_EMPLOYEES_SQL = (
    S.EMPLOYEES_CTE
    + S.histogram_ctes("employees", "age", "ha")
    + S.histogram_ctes("employees", "salary", "hs")
    + """
SELECT 'salary_bracket' AS panel, CAST(row_number() OVER (ORDER BY salary_bracket) AS INTEGER) AS position,
       salary_bracket AS label, CAST(NULL AS DOUBLE) AS bin_start, CAST(NULL AS DOUBLE) AS bin_end,
       count(*) AS employee_count
FROM employees GROUP BY salary_bracket
UNION ALL
SELECT 'company_size', CAST(row_number() OVER (ORDER BY company_size) AS INTEGER), company_size,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), count(*)
FROM employees GROUP BY company_size
UNION ALL
SELECT 'age', bin + 1, CAST(NULL AS VARCHAR), bin_start, bin_end, employee_count FROM ha
UNION ALL
SELECT 'salary', bin + 1, CAST(NULL AS VARCHAR), bin_start, bin_end, employee_count FROM hs
"""
)
SALARY_BRACKET_SHARE_BY_COMPANY_SIZE_SQL = S.EMPLOYEES_CTE + """
SELECT company_size, salary_bracket, count(*) AS employee_count,
       count(*) / sum(count(*)) OVER (PARTITION BY company_size) AS share
FROM employees GROUP BY company_size, salary_bracket
"""
SALARY_SUMMARY_BY_COMPANY_SIZE_SQL = S.EMPLOYEES_CTE + """
SELECT company_size, count(*) AS employee_count, count(salary) AS salary_count,
       min(salary) AS min_salary, max(salary) AS max_salary,
       CAST(sum(salary) AS DOUBLE) / count(salary) AS avg_salary,
       CAST(sum(age) AS DOUBLE) / count(age) AS avg_age
FROM employees GROUP BY company_size
"""


PAY_WITHIN_INDUSTRY_SQL = S.EMPLOYEES_CTE + """, ranked AS (
  SELECT employee_id, industry, salary, count(*) OVER g AS n, median(salary) OVER g AS m,
         rank() OVER (PARTITION BY industry ORDER BY salary DESC NULLS LAST) AS r
  FROM employees WINDOW g AS (PARTITION BY industry)
)
SELECT employee_id, industry, salary, CASE WHEN industry IS NOT NULL THEN n END AS peers,
       CASE WHEN industry IS NOT NULL THEN m END AS median_salary,
       CASE WHEN industry IS NOT NULL AND salary IS NOT NULL THEN r END AS salary_rank,
       CASE WHEN industry IS NOT NULL AND m <> 0 THEN salary / m END AS pay_ratio
FROM ranked
"""


def _with_partner(spark: SparkSession, landing_dir: str, side: str) -> DataFrame:
    """The enriched rows of one side that become employees, without pairing them.

    The i-th person pairs with the i-th company, so of either side the first
    min(persons, companies) rows are employees.
    """
    sides = {"persons": read_persons(spark, landing_dir), "companies": read_companies(spark, landing_dir)}
    keys = dict(zip(sides, key_ranges([(rows, "src_pos") for rows in sides.values()])))
    pairs = min(k.rows for k in keys.values())
    rows = first_in_order(sides[side], "src_pos", pairs, keys[side])
    return enrich_persons(rows) if side == "persons" else enrich_companies(rows, AS_OF_YEAR)


def count_by_salary_bracket(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per salary bracket with the bracket's rank by label."""
    return count_by_ranked(_with_partner(spark, landing_dir, "persons"), "salary_bracket")


def count_by_company_size(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees (rows, not head counts) per company size with the size's rank by label."""
    return count_by_ranked(_with_partner(spark, landing_dir, "companies"), "company_size")


def count_by_age_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per age category with the category's rank by label."""
    return count_by_ranked(_with_partner(spark, landing_dir, "persons"), "age_category")


def count_by_revenue_category(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per revenue category of their company with the category's rank by label."""
    return count_by_ranked(_with_partner(spark, landing_dir, "companies"), "revenue_category")


def count_by_email_domain(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per personal e-mail domain; the hot placeholder domain is combined map-side."""
    return count_by(_with_partner(spark, landing_dir, "persons"), "email_domain")


def count_by_industry(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per upper-cased industry of their company."""
    companies = _with_partner(spark, landing_dir, "companies")
    return count_by(companies.select(F.col("industry_clean").alias("industry")), "industry")


def count_by_country(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per country of the person."""
    return count_by(_with_partner(spark, landing_dir, "persons"), "country")


def employees_per_company_name(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Employees per company name as stored; repeated company rows add up under one name."""
    companies = _with_partner(spark, landing_dir, "companies")
    return count_by(companies.select(F.col("name").alias("company_name")), "company_name")


def salary_bracket_by_company_size(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cross-count of company size and salary bracket."""
    return count_by(merged_employees(spark, landing_dir), ["company_size", "salary_bracket"])


def age_category_by_salary_bracket(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cross-count of age category and salary bracket."""
    return count_by(merged_employees(spark, landing_dir), ["age_category", "salary_bracket"])


def age_histogram(spark: SparkSession, landing_dir: str, bins: int = 15) -> DataFrame:
    """Employees in equal-width age bins over the observed range."""
    return histogram(_with_partner(spark, landing_dir, "persons"), "age", bins)


def salary_histogram(spark: SparkSession, landing_dir: str, bins: int = 15) -> DataFrame:
    """Employees in equal-width salary bins over the observed range."""
    return histogram(_with_partner(spark, landing_dir, "persons"), "salary", bins)


def salary_histogram_by_company_size(spark: SparkSession, landing_dir: str, bins: int = 15) -> DataFrame:
    """Salary histogram per company size on one shared set of bins."""
    salaries = histogram_range(_with_partner(spark, landing_dir, "persons"), "salary")
    return histogram(merged_employees(spark, landing_dir), "salary", bins, by=["company_size"], value_range=salaries)


def salary_summary_by_company_size(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Counts, salary range and mean, and mean age per company size."""
    employees = merged_employees(spark, landing_dir)
    return employees.groupBy("company_size").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.count("salary").alias("salary_count"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        _exact_mean("salary").alias("avg_salary"),
        _exact_mean("age").alias("avg_age"),
    )


def _exact_mean(c: str):
    """Mean of the non-null values from an exact integer sum, divided once in double."""
    return F.sum(F.col(c).cast("bigint")).cast("double") / F.count(c).cast("double")


def salary_bracket_share_by_company_size(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each company size's employees split by salary bracket, as counts and shares of the size.

    The shares are computed on the aggregated cross-count (at most one row
    per size and bracket), so sizes of very different head counts compare
    directly.
    """
    counted = count_by(merged_employees(spark, landing_dir), ["company_size", "salary_bracket"])
    total = F.sum("employee_count").over(Window.partitionBy("company_size"))
    return counted.withColumn("share", F.col("employee_count").cast("double") / total.cast("double"))


def _per_day_hist_ctes(value: str, name: str) -> str:
    return f"""
, {name}_e AS (
  SELECT batch_date,
         CASE WHEN min({value}) IS NULL THEN 0.0 WHEN min({value}) = max({value}) THEN min({value}) - 0.5
              ELSE CAST(min({value}) AS DOUBLE) END AS lo,
         CASE WHEN min({value}) IS NULL THEN 1.0 WHEN min({value}) = max({value}) THEN max({value}) + 0.5
              ELSE CAST(max({value}) AS DOUBLE) END AS hi
  FROM daily GROUP BY batch_date
), {name}_g AS (
  SELECT d.batch_date, CAST(d.{value} AS DOUBLE) AS x, e.lo, (e.hi - e.lo) / 15 AS w,
         least(greatest(CAST(floor((CAST(d.{value} AS DOUBLE) - e.lo) * (15 / (e.hi - e.lo))) AS INTEGER), 0), 14)
           AS g
  FROM daily d JOIN {name}_e e ON d.batch_date = e.batch_date WHERE d.{value} IS NOT NULL
), {name}_k AS (
  SELECT batch_date,
         CASE WHEN x < lo + g * w THEN g - 1 WHEN x >= lo + (g + 1) * w AND g < 14 THEN g + 1 ELSE g END AS bin,
         count(*) AS n
  FROM {name}_g GROUP BY ALL
), {name} AS (
  SELECT e.batch_date, '{value}' AS panel, CAST(b.bin + 1 AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS label,
         e.lo + b.bin * ((e.hi - e.lo) / 15) AS bin_start, e.lo + (b.bin + 1) * ((e.hi - e.lo) / 15) AS bin_end,
         CAST(coalesce(k.n, 0) AS BIGINT) AS employee_count
  FROM {name}_e e CROSS JOIN (SELECT range AS bin FROM range(15)) b
  LEFT JOIN {name}_k k ON k.batch_date = e.batch_date AND k.bin = b.bin
)
"""


def _per_day_label_sql(label: str) -> str:
    return f"""
SELECT batch_date, '{label}' AS panel,
       CAST(row_number() OVER (PARTITION BY batch_date ORDER BY {label}) AS INTEGER) AS position,
       {label} AS label, CAST(NULL AS DOUBLE) AS bin_start, CAST(NULL AS DOUBLE) AS bin_end, count(*) AS employee_count
FROM daily GROUP BY batch_date, {label}
"""


EMPLOYEE_REPORT_PER_BATCH_DATE_SQL = (
    f"WITH daily AS ({DAILY_EMPLOYEE_LOAD_SQL})"
    + _per_day_hist_ctes("age", "ha")
    + _per_day_hist_ctes("salary", "hs")
    + _per_day_label_sql("salary_bracket")
    + " UNION ALL "
    + _per_day_label_sql("company_size")
    + " UNION ALL SELECT * FROM ha UNION ALL SELECT * FROM hs"
)


def employee_report_per_batch_date(spark: SparkSession, landing_dir: str, bins: int = 15) -> DataFrame:
    """The four-panel report for every logical day, from the employees paired within each day."""
    return employee_report_per_group(daily_employees(spark, landing_dir), "batch_date", bins)


def pay_within_industry(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each employee's salary beside the median and its rank among all employees of the industry.

    Ranks and medians come from counts per industry and salary, so an industry
    with a large share of the employees is never sorted whole in one task.
    """
    employees = merged_employees(spark, landing_dir).select("employee_id", "industry", "salary")
    counted = employees.where("industry IS NOT NULL").groupBy("industry", "salary").agg(F.count(F.lit(1)).alias("n"))
    industry = Window.partitionBy("industry")
    higher = industry.orderBy(F.col("salary").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.select(
        F.col("industry").alias("of_industry"),
        F.col("salary").alias("of_salary"),
        F.sum("n").over(industry).alias("peers"),
        F.percentile("salary", F.lit(0.5), F.col("n")).over(industry).alias("median_salary"),
        F.when(F.col("salary").isNotNull(), F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("salary_rank"),
    )
    same = (F.col("industry") == F.col("of_industry")) & F.col("salary").eqNullSafe(F.col("of_salary"))
    ratio = F.when(F.col("median_salary") != 0, F.col("salary") / F.col("median_salary"))
    return employees.join(placed, same, "left").select(
        "employee_id", "industry", "salary", "peers", "median_salary", "salary_rank", ratio.alias("pay_ratio")
    )
