"""Histograms equal numpy.histogram on the same values."""

import numpy as np
import pytest

from rosterflow.operators.histogram import histogram
from rosterflow.plans.report import employee_report_per_group


def _spark_hist(spark, values, bins=15):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    rows = sorted(histogram(df, "x", bins).collect(), key=lambda r: r["bin"])
    return [r["employee_count"] for r in rows], [r["bin_start"] for r in rows] + [rows[-1]["bin_end"]]


@pytest.mark.parametrize(
    "values",
    [
        list(range(22, 66)),
        [0, 15, None],
        [7, 7, 7],
        [40000, 150000, 69999, 70000, 109999, 110000, 2147483647, -5],
        [0.1 * i for i in range(300)],
        [1.0, 1.0000001, 3.7, 9.99, 10.0],
    ],
)
def test_matches_numpy(spark, values):
    counts, edges = _spark_hist(spark, values)
    clean = [v for v in values if v is not None]
    want_counts, want_edges = np.histogram(np.array(clean, dtype=float), bins=15)
    assert counts == list(want_counts)
    assert np.allclose(edges, want_edges)


def test_empty(spark):
    counts, edges = _spark_hist(spark, [])
    assert counts == [0] * 15
    assert edges[0] == 0.0 and edges[-1] == 1.0


def test_ages_once_each(spark):
    counts, _ = _spark_hist(spark, list(range(22, 66)))
    assert counts == [3] * 7 + [2] + [3] * 7


def test_grouped_histogram_shares_bins(spark):
    rows = [("a", float(v)) for v in range(0, 100)] + [("b", 500.0), (None, 250.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = histogram(df, "x", 15, by=["g"]).collect()
    assert len(got) == 45
    assert sum(r["employee_count"] for r in got) == 102
    assert len({(r["bin"], r["bin_start"]) for r in got}) == 15


def test_per_group_ranges_match_numpy(spark):
    groups = {"a": [1.0, 2.0, 2.5, 9.0], "b": [7.0, 7.0], "c": [None], "d": [-3.0, 40.0, 11.1, 0.0, 40.0]}
    rows = [(g, v, "s", None) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, age double, company_size string, salary_bracket string")
    report = employee_report_per_group(df.withColumn("salary", df.age * 2), "g").collect()
    for g, vs in groups.items():
        for panel, factor in (("age", 1), ("salary", 2)):
            clean = np.array([v * factor for v in vs if v is not None], dtype=float)
            want, edges = np.histogram(clean, bins=15) if len(clean) else np.histogram(clean, bins=15, range=(0.0, 1.0))
            have = sorted((r["position"], r["employee_count"], r["bin_start"], r["bin_end"])
                          for r in report if r["g"] == g and r["panel"] == panel)
            assert [i for i, *_ in have] == list(range(1, 16))
            assert [c for _, c, *_ in have] == list(want)
            assert np.allclose([s for *_, s, _ in have] + [have[-1][3]], edges)
        labels = [(r["panel"], r["label"], r["position"], r["employee_count"]) for r in report
                  if r["g"] == g and r["bin_start"] is None]
        assert sorted(labels) == [("company_size", "s", 1, len(vs)), ("salary_bracket", None, 1, len(vs))]
