"""Model jobs over the merged employee rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterflow.jobs import sql as S
from rosterflow.jobs.employees import merged_employees
from rosterflow.operators.classifier import bracket_classifier
from rosterflow.operators.models import linear_fit

SALARY_AGE_LINEAR_FIT_SQL = S.EMPLOYEES_CTE + """
SELECT company_size, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(age) > 0 THEN regr_slope(salary, age) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(age) > 0 THEN regr_intercept(salary, age) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(age) > 0 AND var_pop(salary) > 0 THEN regr_r2(salary, age) END
         AS r_squared
FROM employees WHERE age IS NOT NULL AND salary IS NOT NULL GROUP BY company_size
"""


def salary_age_linear_fit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Least-squares line of salary on age per company size band."""
    return linear_fit(merged_employees(spark, landing_dir), "age", "salary", ["company_size"])


def salary_bracket_classifier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predicted salary bracket for every employee from a model trained on a repeatable 80% split."""
    return bracket_classifier(merged_employees(spark, landing_dir), "employee_id")
