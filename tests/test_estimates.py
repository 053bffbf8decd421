"""Approximate statistics within their stated bounds; models against direct computation."""

import math

import numpy as np
from pyspark.sql import functions as F
from rosterflow.jobs import models
from rosterflow.jobs.employees import merged_employees
from rosterflow.operators.models import linear_fit


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = rng.integers(20, 70, 400)
    ys = 1000 * xs + rng.normal(0, 5000, 400)
    rows = [("a", int(x), float(y)) for x, y in zip(xs, ys)] + [("flat", 30, 5.0), ("flat", 30, 7.0), ("one", 40, 1.0)]
    df = spark.createDataFrame(rows, "g string, x int, y double")
    got = {r["g"]: r for r in linear_fit(df, "x", "y", ["g"]).collect()}
    slope, intercept = np.polyfit(xs, ys, 1)
    r2 = np.corrcoef(xs, ys)[0, 1] ** 2
    assert math.isclose(got["a"]["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["a"]["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(got["a"]["r_squared"], r2, rel_tol=1e-9)
    assert got["flat"]["slope"] is None and got["flat"]["r_squared"] is None and got["flat"]["n"] == 2
    assert got["one"]["slope"] is None and got["one"]["n"] == 1


def test_classifier_scores_every_employee(spark, sf001):
    scored = models.salary_bracket_classifier(spark, sf001)
    employees = merged_employees(spark, sf001)
    assert scored.count() == employees.count()
    held = scored.where("held_out")
    accuracy = held.where(F.col("predicted_bracket") == F.col("salary_bracket")).count() / held.count()
    majority = held.groupBy("salary_bracket").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy >= majority - 0.05
