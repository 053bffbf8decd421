"""Property checks on random inputs: histograms against NumPy, pairing against zip,
ordinals exactly 1..n whatever the partitioning."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterflow.operators.histogram import histogram
from rosterflow.operators.ordinal import with_ordinal
from rosterflow.operators.positional import zip_join

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), max_size=60), bins=st.integers(1, 20))
def test_histogram_equals_numpy(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    rows = sorted(histogram(df, "x", bins).collect(), key=lambda r: r["bin"])
    clean = np.array([v for v in values if v is not None], dtype=float)
    if len(clean):
        want, edges = np.histogram(clean, bins=bins)
    else:
        want, edges = np.histogram(clean, bins=bins, range=(0.0, 1.0))
    assert [r["employee_count"] for r in rows] == list(want)
    assert np.allclose([r["bin_start"] for r in rows] + [rows[-1]["bin_end"]], edges)


@SETTINGS
@given(
    left=st.sets(st.integers(-10**9, 10**9), max_size=40),
    right=st.sets(st.integers(-10**9, 10**9), max_size=40),
    parts=st.integers(1, 6),
)
def test_zip_join_equals_zip(spark, left, right, parts):
    l_df = spark.createDataFrame([(k,) for k in left], "lk long").repartition(parts)
    r_df = spark.createDataFrame([(k,) for k in right], "rk long").repartition(parts)
    got = sorted((r["pos"], r["lk"], r["rk"]) for r in zip_join(l_df, r_df, "lk", "rk", buckets=parts + 1).collect())
    assert got == [(i + 1, a, b) for i, (a, b) in enumerate(zip(sorted(left), sorted(right)))]


@SETTINGS
@given(keys=st.sets(st.integers(-10**12, 10**12), max_size=80), parts=st.integers(1, 8), buckets=st.integers(1, 9))
def test_ordinal_is_one_to_n(spark, keys, parts, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r["k"]: r["pos"] for r in with_ordinal(df, "k", buckets=buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
