"""Plain-SQL statements of the derived columns and of the employee table.

They restate the rules in ANSI SQL over views named ``persons``,
``companies`` and ``task_runs``, and serve as independent checks of the
DataFrame jobs.  ``upper`` of 'ß' differs between engines, so the SQL maps it
to 'SS' explicitly.
"""

AGE_CATEGORY_EXPR = "CASE WHEN age < 35 THEN 'Young' WHEN age < 50 THEN 'Mid-Career' ELSE 'Senior' END"
SALARY_BRACKET_EXPR = "CASE WHEN salary < 70000 THEN 'Entry' WHEN salary < 110000 THEN 'Mid' ELSE 'Senior' END"
COMPANY_SIZE_EXPR = (
    "CASE WHEN employees_count < 100 THEN 'Small' WHEN employees_count < 1000 THEN 'Medium' ELSE 'Large' END"
)
REVENUE_CATEGORY_EXPR = "CASE WHEN revenue < 1000000 THEN 'Low' WHEN revenue < 5000000 THEN 'Mid' ELSE 'High' END"
EMAIL_DOMAIN_EXPR = "CASE WHEN strpos(email, '@') = 0 THEN NULL ELSE split_part(email, '@', 2) END"
FULL_NAME_EXPR = "concat_ws(' ', firstname, lastname)"
INDUSTRY_CLEAN_EXPR = "replace(upper(industry), 'ẞ', 'SS')"
COMPANY_AGE_EXPR = "CAST(2025 - founded_year AS INTEGER)"

ENRICHED_PERSONS_SQL = f"""
SELECT *, {FULL_NAME_EXPR} AS fullname, {EMAIL_DOMAIN_EXPR} AS email_domain,
       {AGE_CATEGORY_EXPR} AS age_category, {SALARY_BRACKET_EXPR} AS salary_bracket
FROM persons
"""

ENRICHED_COMPANIES_SQL = f"""
SELECT *, {COMPANY_SIZE_EXPR} AS company_size, {COMPANY_AGE_EXPR} AS company_age,
       {REVENUE_CATEGORY_EXPR} AS revenue_category, {INDUSTRY_CLEAN_EXPR} AS industry_clean
FROM companies
"""

# The merged employee table as a CTE named ``employees``; queries append their SELECT.
EMPLOYEES_CTE = f"""
WITH ep AS ({ENRICHED_PERSONS_SQL}),
ec AS ({ENRICHED_COMPANIES_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY src_pos) AS pos FROM ep),
c AS (SELECT *, row_number() OVER (ORDER BY src_pos) AS pos FROM ec),
employees AS (
  SELECT CAST(p.pos AS INTEGER) AS employee_id, p.firstname, p.lastname, p.fullname, p.email,
         p.email_domain, p.age, p.age_category, p.salary, p.salary_bracket, p.city, p.country,
         c.name AS company_name, c.email AS company_email, c.industry_clean AS industry,
         c.company_size, c.company_age, c.revenue_category
  FROM p JOIN c ON p.pos = c.pos
)
"""

EMPLOYEES_SQL = EMPLOYEES_CTE + "SELECT * FROM employees"


def histogram_ctes(source: str, value: str, name: str, bins: int = 15, by: str | None = None) -> str:
    """CTEs ending in ``name``: a histogram of ``value`` over ``source`` with NumPy's edges.

    The bin guess from the scaled value is corrected by comparing the value
    with its bin's computed edges.  Meant to follow a WITH clause.
    """
    group = f"{by}, " if by else ""
    groups = f"(SELECT DISTINCT {by} FROM {source})" if by else "(SELECT 1 AS one)"
    join_by = f"AND g.{by} IS NOT DISTINCT FROM k.{by}" if by else ""
    sel_by = f"g.{by}, " if by else ""
    return f"""
, {name}_rng AS (
  SELECT min(CAST({value} AS DOUBLE)) AS mn, max(CAST({value} AS DOUBLE)) AS mx FROM {source}
), {name}_edges AS (
  SELECT CASE WHEN mn IS NULL THEN 0.0 WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn IS NULL THEN 1.0 WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM {name}_rng
), {name}_guessed AS (
  SELECT {group}CAST({value} AS DOUBLE) AS x, lo, hi, (hi - lo) / {bins} AS w,
         least(greatest(CAST(floor((CAST({value} AS DOUBLE) - lo) * ({bins} / (hi - lo))) AS INTEGER), 0),
               {bins - 1}) AS g
  FROM {source}, {name}_edges WHERE {value} IS NOT NULL
), {name}_binned AS (
  SELECT {group}CASE WHEN x < lo + g * w THEN g - 1
                     WHEN x >= lo + (g + 1) * w AND g < {bins - 1} THEN g + 1 ELSE g END AS bin
  FROM {name}_guessed
), {name}_k AS (SELECT {group}bin, count(*) AS n FROM {name}_binned GROUP BY ALL
), {name} AS (
SELECT {sel_by}CAST(b.bin AS INTEGER) AS bin, e.lo + b.bin * ((e.hi - e.lo) / {bins}) AS bin_start,
       e.lo + (b.bin + 1) * ((e.hi - e.lo) / {bins}) AS bin_end,
       CAST(coalesce(k.n, 0) AS BIGINT) AS employee_count
FROM {groups} g CROSS JOIN (SELECT range AS bin FROM range({bins})) b CROSS JOIN {name}_edges e
LEFT JOIN {name}_k k ON k.bin = b.bin {join_by}
)
"""
