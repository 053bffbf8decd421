"""Company history and similar names against plain computations over made-up rows."""

import datetime
import itertools

import numpy as np

from rosterflow import schemas
from rosterflow.jobs.companies import similar_company_names
from rosterflow.plans.history import update_company_history
from rosterflow.session import fresh_name


def _companies(spark, rows):
    """Made-up companies: (src_pos, name, revenue, day of October)."""
    day = lambda d: datetime.date(2025, 10, d)
    full = [(p, n, None, "1", "X", None, "", "c", 5, 2000, r, day(d), datetime.datetime(2025, 11, 1)) for p, n, r, d in rows]
    return spark.createDataFrame(full, schemas.LANDING["companies"])


def _plain_history(rows):
    out = []
    for name in {n for _, n, _, _ in rows if n}:
        own = [r for r in rows if r[1] == name]
        spans = []
        for d in sorted({r[3] for r in own}):
            state = max(r for r in own if r[3] == d)[2]
            if not spans or spans[-1][1] != state:
                spans.append([d, state, 0])
            spans[-1][2] += sum(r[3] == d for r in own)
        ends = [s[0] for s in spans[1:]] + [None]
        out += [(name, d, end, state, n) for (d, state, n), end in zip(spans, ends)]
    return sorted(out, key=str)


def test_history_grows_as_if_built_anew(spark):
    random = np.random.default_rng(4)
    pick = lambda values: values[random.integers(len(values))]
    rows = [(p, pick(["a", "A", "b ", "", None]), pick([1, 2, None]), int(random.integers(1, 12))) for p in range(120)]
    table = f"testing_ns.{fresh_name('history')}"
    for known in (40, 40, 90, 120):
        found = update_company_history(spark, _companies(spark, rows[:known]), table).collect()
        got = [(r["name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["revenue"], r["landings"]) for r in found]
        assert sorted(got, key=str) == _plain_history(rows[:known])


def test_history_of_no_companies(spark):
    table = f"testing_ns.{fresh_name('history')}"
    assert update_company_history(spark, _companies(spark, []), table).count() == 0
    assert update_company_history(spark, _companies(spark, [(0, "a", 1, 1)]), table).count() == 1


def _variants(name):
    """All that one typing error makes of a name, with letters of these tests."""
    for i in range(len(name) + 1):
        yield name[:i] + name[i + 1 :]
        yield name[:i] + name[i + 1 : i + 2] + name[i : i + 1] + name[i + 2 :]
        for c in "abß 𝄞":
            yield name[:i] + c + name[i:]
            yield name[:i] + c + name[i + 1 :]


def test_similar_names_match_all_variants(spark, scratch):
    random = np.random.default_rng(8)
    names = ["".join(random.choice(list("abß𝄞 A\t"), random.integers(0, 6))) for _ in range(400)] + [None, "x" * 3000, "x" * 2999 + "a"]
    _companies(spark, [(i, n, 1, 1) for i, n in enumerate(names)]).write.parquet(f"{scratch}/companies.parquet")
    plain = [" ".join(n.lower().split()) for n in names if n and n.strip()]
    known = set(plain)
    close = {n: set(_variants(n)) for n in known if len(n) < 9}
    expected = {(a, b) for a, b in itertools.permutations(close, 2) if a.encode() < b.encode() and b in close[a]}
    expected.add(("x" * 2999 + "a", "x" * 3000))
    found = similar_company_names(spark, scratch).collect()
    assert {(r["name_a"], r["name_b"]) for r in found} == expected and len(found) == len(expected)
    assert all((r["rows_a"], r["rows_b"]) == (plain.count(r["name_a"]), plain.count(r["name_b"])) for r in found)


def test_spellings_are_not_broadcast(spark, scratch):
    _companies(spark, [(i, n, 1, 1) for i, n in enumerate(["abc", "abd", "xyz"])]).write.parquet(f"{scratch}/companies.parquet")
    found = similar_company_names(spark, scratch)
    assert [tuple(r) for r in found.collect()] == [("abc", "abd", 1, 1)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
