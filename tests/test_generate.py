"""Generated records: typed, in range, and identical at any partitioning."""

from rosterflow.plans.employees import build_employees
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.sources.generate import generate_companies, generate_persons


def test_empty(spark):
    assert generate_persons(spark, 0).count() == 0
    assert generate_companies(spark, 0).columns[0] == "src_pos"


def test_same_rows_at_any_partitioning(spark):
    one = sorted(map(tuple, generate_persons(spark, 500, seed=3, partitions=1).collect()))
    eight = sorted(map(tuple, generate_persons(spark, 500, seed=3, partitions=8).collect()))
    assert one == eight
    other = sorted(map(tuple, generate_persons(spark, 500, seed=4, partitions=8).collect()))
    assert other != one


def test_ranges_and_types(spark):
    p = generate_persons(spark, 3000)
    c = generate_companies(spark, 3000)
    assert dict(p.dtypes)["age"] == "int" and dict(c.dtypes)["revenue"] == "int"
    pr = p.selectExpr("min(age)", "max(age)", "min(salary)", "max(salary)", "count(DISTINCT email)").first()
    assert (pr[0], pr[1]) == (22, 65) and 40000 <= pr[2] and pr[3] <= 150000 and pr[4] > 2000
    cr = c.selectExpr("min(employees_count)", "max(employees_count)", "min(founded_year)", "max(founded_year)").first()
    assert 10 <= cr[0] and cr[1] <= 5000 and 1950 <= cr[2] and cr[3] <= 2023
    assert c.where("email NOT LIKE 'info@%'").count() == 0
    assert c.where("industry <> initcap(industry)").count() == 0


def test_generated_tables_flow_through_the_merge(spark):
    employees = build_employees(enrich_persons(generate_persons(spark, 120)), enrich_companies(generate_companies(spark, 100), 2025))
    assert sorted(r["employee_id"] for r in employees.select("employee_id").collect()) == list(range(1, 101))
