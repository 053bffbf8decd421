"""Derived columns on hand-made rows, including both sides of every band edge."""

import pytest
from pyspark.sql import functions as F

from rosterflow import functions as RF
from rosterflow.plans.enrich import enrich_companies, enrich_persons


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


@pytest.mark.parametrize(
    "fn, inputs, expected",
    [
        (RF.age_category, [34, 35, 49, 50, None, -3, 130], ["Young", "Mid-Career", "Mid-Career", "Senior", "Senior", "Young", "Senior"]),
        (RF.salary_bracket, [69999, 70000, 109999, 110000, None, 0, 2147483647], ["Entry", "Mid", "Mid", "Senior", "Senior", "Entry", "Senior"]),
        (RF.company_size, [99, 100, 999, 1000, None, 0, -5], ["Small", "Medium", "Medium", "Large", "Large", "Small", "Small"]),
        (RF.revenue_category, [999999, 1000000, 4999999, 5000000, None, -1], ["Low", "Mid", "Mid", "High", "High", "Low"]),
    ],
)
def test_bands(spark, fn, inputs, expected):
    assert _values(spark, [(v,) for v in inputs], "x int", fn("x")) == expected


def test_full_name(spark):
    rows = [("a", None), (None, None), ("", "b"), (None, "b"), (" Ann ", "Ørsted")]
    assert _values(spark, rows, "f string, l string", RF.full_name("f", "l")) == ["a", "", " b", "b", " Ann  Ørsted"]


def test_email_domain(spark):
    rows = [("a@b",), ("nope",), ("a@",), ("a@b@c",), ("@B",), (None,), ("x@Ex.COM ",)]
    assert _values(spark, rows, "e string", RF.email_domain("e")) == ["b", None, "", "b", "B", None, "Ex.COM "]


def test_contact_email(spark):
    rows = [("b",), ("",), (None,)]
    assert _values(spark, rows, "d string", RF.contact_email("d")) == ["info@b", "info@", None]


def test_industry_clean_full_case_mapping(spark):
    rows = [(" e-enable ",), ("straße",), (None,), ("",), ("None",), ("Maßtailor",)]
    got = _values(spark, rows, "i string", RF.industry_clean("i"))
    assert got == [" E-ENABLE ", "STRASSE", None, "", "NONE", "MASSTAILOR"]


def test_first_word_capitalized(spark):
    rows = [("e-enable web",), ("  SCALE up",), ("",), ("   ",), (None,), ("x" * 5000 + " tail",)]
    got = _values(spark, rows, "p string", RF.first_word_capitalized("p"))
    assert got == ["E-enable", "Scale", "", "", None, "X" + "x" * 4999]


def test_company_age_not_clamped(spark):
    rows = [(1950,), (2025,), (2030,), (None,), (0,)]
    assert _values(spark, rows, "y int", RF.company_age("y", 2025)) == [75, 0, -5, None, 2025]


def test_company_age_resolves_year_once():
    assert RF.current_year() >= 2025


def test_uniform_int_range_and_repeatability(spark):
    df = spark.range(0, 20000).withColumn("v", RF.uniform_int(F.col("id"), 22, 65, 42, "age"))
    a = {r["id"]: r["v"] for r in df.collect()}
    b = {r["id"]: r["v"] for r in df.repartition(7).collect()}
    assert a == b
    assert min(a.values()) == 22 and max(a.values()) == 65
    other = spark.range(0, 200).select(RF.uniform_int(F.col("id"), 22, 65, 43, "age").alias("v")).collect()
    assert [r["v"] for r in other] != [a[i] for i in range(200)]


def test_uniform_int_chi_square(spark):
    df = spark.range(0, 44000).select(RF.uniform_int(F.col("id"), 22, 65, 42, "age").alias("v"))
    counts = {r["v"]: r["count"] for r in df.groupBy("v").count().collect()}
    assert len(counts) == 44
    expected = 1000.0
    chi2 = sum((c - expected) ** 2 / expected for c in counts.values())
    # 43 degrees of freedom: the 0.001 critical value is about 77.4.
    assert chi2 < 77.4


def test_enriched_person_columns(spark):
    # Made up for the test.
    rows = [("Ana", "Ng", "x@a.example", 34, 70000), ("Bo", None, "nobody", 50, 110000), (None, "", "y@", None, 69999)]
    df = spark.createDataFrame(rows, "firstname string, lastname string, email string, age int, salary int")
    got = enrich_persons(df).select("fullname", "email_domain", "age_category", "salary_bracket").collect()
    assert [tuple(r) for r in got] == [
        ("Ana Ng", "a.example", "Young", "Mid"), ("Bo", None, "Senior", "Senior"), ("", "", "Senior", "Entry"),
    ]


def test_enriched_company_columns(spark):
    rows = [("Bread", 99, 2000, 999999), ("straße", 1000, 2030, 5000000), (None, None, None, None)]
    df = spark.createDataFrame(rows, "industry string, employees_count int, founded_year int, revenue int")
    got = enrich_companies(df, 2025).select("company_size", "company_age", "revenue_category", "industry_clean").collect()
    assert [tuple(r) for r in got] == [
        ("Small", 25, "Low", "BREAD"), ("Large", -5, "High", "STRASSE"), ("Large", None, "High", None),
    ]


def test_uniform_int_job_on_whole_table(spark, sf001):
    from rosterflow.jobs.columns import uniform_int as uniform_int_job

    df = uniform_int_job(spark, sf001)
    rows = df.collect()
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r["value"]] = counts.get(r["value"], 0) + 1
    assert set(counts) <= set(range(22, 66))
    expected = n / 44
    chi2 = sum((counts.get(v, 0) - expected) ** 2 / expected for v in range(22, 66))
    assert chi2 < 77.4
    again = {r["src_pos"]: r["value"] for r in uniform_int_job(spark, sf001).repartition(5).collect()}
    assert again == {r["src_pos"]: r["value"] for r in rows}
