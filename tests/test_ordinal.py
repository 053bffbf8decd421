"""Ordinals and positional pairing equal their brute-force definitions at any partitioning."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import ordinal
from rosterflow.operators.duplicates import duplicate_rows, first_copies, relanding_intervals
from rosterflow.operators.ordinal import KeyRange, bucket_bits, bucket_of, first_in_order, rank_within, with_ordinal
from rosterflow.operators.positional import zip_join


def test_keys_in_any_partitioning(spark):
    df = spark.createDataFrame([(40,), (10,), (25,)], "k long").repartition(3)
    got = {r["k"]: r["pos"] for r in with_ordinal(df, "k").collect()}
    assert got == {10: 1, 25: 2, 40: 3}


@pytest.mark.parametrize("parts, buckets", [(1, 1), (3, 4), (8, 16), (5, 64), (4, 700)])
def test_with_ordinal_is_dense_rank(spark, parts, buckets):
    rng = random.Random(parts)
    keys = rng.sample(range(-10**12, 10**12), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r["k"]: r["pos"] for r in with_ordinal(df, "k", buckets=buckets).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_with_ordinal_empty(spark):
    df = spark.createDataFrame([], "k long")
    assert with_ordinal(df, "k").count() == 0


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_buckets_ascend_with_keys_and_stay_small(spark, bits):
    keys = [-(2**63), -(2**40), *range(-40, 41), 2**40, 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["b"] for r in df.select("k", bucket_of("k", bits).alias("b")).collect()}
    assert got == {k: k // 2**bits for k in keys}


@pytest.mark.parametrize("n", [0, 1, 7, 1999, 2000, 5000])
def test_first_in_order(spark, n):
    keys = random.Random(3).sample(range(-10**5, 10**7), 2000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    assert sorted(r["k"] for r in first_in_order(df, "k", n).collect()) == sorted(keys)[:n]


def test_first_in_order_of_nothing(spark):
    assert first_in_order(spark.createDataFrame([], "k long"), "k", 3).count() == 0


def test_order_must_be_a_whole_number(spark):
    with pytest.raises(TypeError):
        with_ordinal(spark.createDataFrame([("a",)], "k string"), "k")


@pytest.mark.parametrize("buckets", [16, 300])
def test_rank_within_hot_group(spark, buckets):
    # One group holds a third of the rows; groups include NULL.
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"g{i % 11}")
        rows.append((i * 7 + 3, g))
    df = spark.createDataFrame(rows, "k long, g string").repartition(5)
    got = {r["k"]: (r["n"], r["first"]) for r in rank_within(df, "k", by=["g"], name="n", first_name="first", buckets=buckets).collect()}
    want = {}
    by_group = {}
    for k, g in sorted(rows):
        by_group.setdefault(g, []).append(k)
    for g, ks in by_group.items():
        for i, k in enumerate(ks):
            want[k] = (i + 1, ks[0])
    assert got == want


@pytest.mark.parametrize("n_left, n_right", [(3, 5), (5, 3), (0, 3), (3, 0), (200, 200)])
def test_zip_join_lengths(spark, n_left, n_right):
    left_keys = sorted(random.Random(1).sample(range(10**6), n_left))
    right_keys = sorted(random.Random(2).sample(range(10**6), n_right))
    left = spark.createDataFrame([(k, f"L{k}") for k in left_keys], "lk long, lv string")
    right = spark.createDataFrame([(k, f"R{k}") for k in right_keys], "rk long, rv string")
    got = sorted((r["pos"], r["lk"], r["rk"]) for r in zip_join(left, right, "lk", "rk").collect())
    want = [(i + 1, a, b) for i, (a, b) in enumerate(zip(left_keys, right_keys))]
    assert got == want


def test_duplicates_and_first_copies(spark):
    rows = [
        (1, "a", None), (2, "a", None), (3, "A", None), (4, "a", "x"), (5, "a", None), (6, None, None), (7, None, None),
    ]
    df = spark.createDataFrame(rows, "src_pos long, c1 string, c2 string")
    dups = sorted(tuple(r) for r in duplicate_rows(df, ["c1", "c2"]).collect())
    assert dups == [(2, 1, 2), (5, 1, 3), (7, 6, 2)]
    firsts = sorted(r["src_pos"] for r in first_copies(df, ["c1", "c2"]).collect())
    assert firsts == [1, 3, 4, 6]


def test_relanding_intervals_fixed_rows(spark):
    d = datetime.date
    rows = [
        (1, "a", None, d(2025, 10, 1)), (2, "a", None, d(2025, 10, 1)), (3, "a", None, d(2025, 10, 8)),
        (4, "a", "x", d(2025, 10, 1)), (5, None, None, d(2025, 12, 31)), (6, None, None, d(2025, 10, 2)),
        (7, "b", "y", d(2025, 11, 5)), (8, "b", "y", d(2025, 11, 5)),
    ]
    df = spark.createDataFrame(rows, "src_pos long, c1 string, c2 string, batch_date date")
    got = sorted(tuple(r) for r in relanding_intervals(df, ["c1", "c2"]).collect())
    assert got == [
        (1, d(2025, 10, 1), 1, 2, None, None),
        (1, d(2025, 10, 8), 2, 1, d(2025, 10, 1), 7),
        (5, d(2025, 10, 2), 1, 1, None, None),
        (5, d(2025, 12, 31), 2, 1, d(2025, 10, 2), 90),
        (7, d(2025, 11, 5), 1, 2, None, None),
    ]


def test_relanding_intervals_equals_brute_force(spark):
    rng = random.Random(7)
    start = datetime.date(2025, 10, 1)
    rows = [
        (pos, rng.choice(["p", "q", None]), rng.choice([1, 2, None]), start + datetime.timedelta(days=rng.randrange(5)))
        for pos in range(1, 400)
    ]
    # The hot content holds a third of all rows.
    rows += [(pos, "hot", 0, start + datetime.timedelta(days=pos % 3)) for pos in range(400, 600)]
    df = spark.createDataFrame(rows, "src_pos long, c1 string, c2 int, batch_date date").repartition(7)
    groups = {}
    for pos, c1, c2, day in rows:
        groups.setdefault((c1, c2), []).append((pos, day))
    want = []
    for members in groups.values():
        if len(members) < 2:
            continue
        first = min(p for p, _ in members)
        days = sorted({day for _, day in members})
        for i, day in enumerate(days):
            prev = days[i - 1] if i else None
            copies = sum(1 for _, x in members if x == day)
            want.append((first, day, i + 1, copies, prev, (day - prev).days if prev else None))
    got = sorted(tuple(r) for r in relanding_intervals(df, ["c1", "c2"]).collect())
    assert got == sorted(want)


def test_row_counts_table(spark):
    from rosterflow.operators.counts import row_counts

    df = spark.range(7)
    got = {r["stage"]: r["row_count"] for r in row_counts(spark, {"input": df, "written": 7}).collect()}
    assert got == {"input": 7, "written": 7}


def test_bucket_size_is_bounded_at_any_row_count():
    for rows in (1, 10**3, 10**6, 10**9, 10**13):
        bits = bucket_bits(KeyRange(1, rows, rows), buckets=200)
        assert 2**bits <= 2**20
        assert rows < 200 or rows / 2**bits >= 199


@pytest.mark.parametrize("max_bits", [20, 16])
def test_rank_with_bounded_buckets(spark, max_bits):
    keys = random.Random(5).sample(range(10**9), 20000)
    rows = [(k, "hot" if i % 3 == 0 else f"g{i % 5}") for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k long, g string").repartition(4)
    got = {r["k"]: r["n"] for r in rank_within(df, "k", by=["g"], name="n", buckets=2, max_bits=max_bits).collect()}
    want = {}
    for g in {g for _, g in rows}:
        for i, k in enumerate(sorted(k for k, gg in rows if gg == g)):
            want[k] = i + 1
    assert got == want


def test_dense_keys_are_ranked_in_place(spark):
    df = spark.range(5, 105).select(F.col("id").alias("k")).repartition(3)
    ranked = with_ordinal(df, "k", keys=KeyRange(5, 104, 100, dense=True))
    assert {(r["k"], r["pos"]) for r in ranked.collect()} == {(k, k - 4) for k in range(5, 105)}
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()


def test_more_rows_are_paired_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "TASK_ROWS", 100)
    persons = spark.range(3000).select((F.col("id") * 3).alias("p"))
    companies = spark.range(2500).select((F.col("id") * 7).alias("c"))
    paired = zip_join(persons, companies, "p", "c")
    assert paired.rdd.getNumPartitions() == 30
    assert {tuple(r) for r in paired.select("pos", "p", "c").collect()} == {(i + 1, 3 * i, 7 * i) for i in range(2500)}
