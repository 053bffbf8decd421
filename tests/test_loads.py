"""Loads of the stored tables, and copies of the landed ones, on small tables and rows made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.jobs import loads, sharing
from rosterflow.jobs.employees import merged_employees
from rosterflow.operators.shifts import mix_shifts
from rosterflow.plans.daily import load_days
from rosterflow.sources.landing import read_companies, read_persons
from rosterflow.sources.tables import read_table, replace_table


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_invalid_rows_are_set_aside_once(spark, odd):
    table = "testing_ns.valid"
    for _ in range(2):
        stored = loads.load_valid_employees(spark, odd, table)
    valid = []
    for side, rows in (("persons", read_persons(spark, odd)), ("companies", read_companies(spark, odd))):
        aside = read_table(spark, f"{table}_invalid_{side}")
        assert aside.where(F.size("failed_columns") == 0).count() == 0
        _same_rows(aside.drop("failed_columns").select("src_pos").distinct(), aside.select("src_pos"))
        valid.append(rows.count() - aside.count())
    assert stored.count() == min(valid) > 0


def test_split_tables_give_the_employees_again(spark, odd):
    companies = loads.split_employee_table(spark, odd, "testing_ns")
    people = read_table(spark, "testing_ns.company_employee")
    of_company = companies.select(
        "company_id", F.col("name").alias("company_name"), F.col("email").alias("company_email"),
        F.col("industry_clean").alias("industry"), "company_size", "company_age", "revenue_category",
    )
    _same_rows(people.join(of_company, "company_id").select(*schemas.EMPLOYEE_COLUMNS), merged_employees(spark, odd))


def _shuffled(df):
    """The types of the rows in every shuffle of the plan."""
    def below(node):
        yield node
        for i in range(node.children().size()):
            yield from below(node.children().apply(i))

    nodes = below(df._jdf.queryExecution().executedPlan().initialPlan())
    return [node.schema().simpleString() for node in nodes if node.nodeName() == "Exchange"]


def test_employees_find_their_company_by_a_short_key(spark, odd, monkeypatch):
    shuffles = {}

    def noted(df, table, *args, **kwargs):
        shuffles[table] = _shuffled(df)
        return replace_table(df, table, *args, **kwargs)

    monkeypatch.setattr(loads, "replace_table", noted)
    loads.split_employee_table(spark, odd, "testing_ns")
    assert shuffles["testing_ns.company_employee"]
    for row in shuffles["testing_ns.company_employee"]:
        assert "catch_phrase" not in row and "fullname" not in row


def test_companies_that_nearly_agree_stay_apart(spark, scratch):
    """Made-up companies: gaps against empty texts, texts that give the same when joined, and one that lands three times."""
    texts = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("a", "b"), (None, None), ("1:a", "-"), ("a", "b"), ("-", "1:a")]
    landed = [(3 * i, name, email, 5) for i, (name, email) in enumerate(texts)]
    for side, rows in (("companies", "name string, email string, revenue int"), ("persons", "firstname string, email string, age int")):
        spark.createDataFrame(landed, f"src_pos long, {rows}").write.parquet(f"{scratch}/{side}.parquet")
    companies = loads.split_employee_table(spark, scratch, "testing_ns")
    first = {text: 3 * texts.index(text) for text in texts}
    assert {(c.company_id, c.name, c.email, c.landings) for c in companies.collect()} == {
        (first[text], *text, texts.count(text)) for text in texts
    }
    people = read_table(spark, "testing_ns.company_employee").collect()
    assert {(p.employee_id, p.firstname, p.company_id) for p in people} == {(i + 1, text[0], first[text]) for i, text in enumerate(texts)}


def test_reloaded_day_without_pairs_is_emptied(spark, sf0001):
    persons, companies = read_persons(spark, sf0001), read_companies(spark, sf0001)
    table = "testing_ns.by_day"
    stored = load_days(persons, companies, table, 2025)
    day = stored.agg(F.min("batch_date")).first()[0]
    others = stored.where(F.col("batch_date") != day).count()
    assert stored.count() > others
    assert load_days(persons, companies.where(F.col("batch_date") != day), table, 2025, [day]).count() == 0
    assert read_table(spark, table).count() == others


def test_pseudonyms_keep_repeats_gaps_and_domains(spark, odd):
    real = read_persons(spark, odd)
    copy = sharing.pseudonymize_persons(spark, odd, key="made up for the test")
    _same_rows(copy, sharing.pseudonymize_persons(spark, odd, key="made up for the test").repartition(5))
    assert copy.columns == real.columns
    both = real.alias("r").join(copy.alias("c"), "src_pos")
    for c in ("firstname", "lastname", "email", "phone", "address", "city"):
        pairs = both.select(F.col(f"r.{c}").alias("r"), F.col(f"c.{c}").alias("c")).distinct().collect()
        assert len({p.r for p in pairs}) == len({p.c for p in pairs}) == len(pairs)
        assert {p.r for p in pairs} & {p.c for p in pairs} <= {None, ""}
        assert all(p.r == p.c for p in pairs if not p.r)
    domain = lambda side: F.get(F.split(f"{side}.email", "@"), 1)
    assert both.where(~domain("r").eqNullSafe(domain("c"))).count() == 0
    other = sharing.pseudonymize_persons(spark, odd)
    assert copy.where("city <> ''").join(other.where("city <> ''"), "city").count() == 0


def test_mix_shifts(spark):
    d = [datetime.date(2025, 10, n) for n in (1, 2, 5, 6)]
    rows = [(d[0], "a"), (d[0], None), (d[1], "a"), (d[1], "a"), (d[1], None), (d[1], None), (d[2], "b"), (d[3], "b"), (d[3], "a")]
    got = mix_shifts(spark.createDataFrame(rows, "batch_date date, c string"), ["c"]).orderBy("batch_date").collect()
    assert [tuple(r) for r in got] == [
        ("c", d[0], None, 2, None), ("c", d[1], d[0], 4, 0.0), ("c", d[2], d[1], 1, 1.0), ("c", d[3], d[2], 2, 0.5),
    ]
