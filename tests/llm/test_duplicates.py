"""Exact and near duplicates against plain computations over small made-up tables."""

import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from rosterflow.llm import near_duplicates
from rosterflow.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates
from rosterflow.llm.near_duplicates import near_duplicate_groups
from rosterflow.llm.vector_duplicates import near_duplicate_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_linked(ids, linked):
    """Component ids by repeated minimum over all linked pairs."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: one text with 0 to 8 changed words each, cut copies, repeats and odd rows."""
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in random.integers(0, 500, 120)]
    rows = [None, "", "   \n", "one two", "One  TWO", "three", " ".join(base), " ".join(base[:104]), " ".join(base[:100])]
    for n in random.integers(0, 9, 60):
        words = list(base)
        for at in random.integers(0, len(words), n):
            words[at] = f"x{random.integers(0, 3)}"
        rows.append(" ".join(words))
    rows += [" ".join(f"v{i}" for i in random.integers(0, 900, 5000)), rows[10], rows[10] + " "]
    return pd.DataFrame({"doc_id": range(len(rows)), "text": rows, "kept": "clash", "n_shingles": 1})


def test_near_groups_match_all_pairs(spark, texts):
    sets = {}
    for row in texts.itertuples():
        words = WORD.findall((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = smallest_linked(sets, pairs)
    found = near_duplicate_groups(spark.createDataFrame(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(texts)


def test_near_copies_among_texts_of_shared_passages(spark):
    """Made-up texts of 20 out of 40 passages; every tenth has a copy without its last 70 words."""
    random = np.random.default_rng(11)
    passages = [[f"p{k}w{i}" for i in range(30)] for k in range(40)]
    rows, copies = [], {}
    for i in range(3000):
        words = [w for k in random.choice(40, 20, replace=False) for w in passages[k]]
        rows.append((i, " ".join(words)))
        if i % 10 == 0:
            copies[10_000 + i] = i
            rows.append((10_000 + i, " ".join(words[:-70])))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert [a for a, b in copies.items() if component[a] != component[b]] == []


def test_links_that_sketches_miss_are_found(spark, texts, monkeypatch):
    """With sketches that bring no texts together, the groups are still those of all pairs."""
    expected = {tuple(r) for r in near_duplicate_groups(spark.createDataFrame(texts)).collect()}
    nothing = spark.createDataFrame([], "a long, b long")
    monkeypatch.setattr(near_duplicates, "_centre_pairs", lambda *_: nothing)
    monkeypatch.setattr(near_duplicates, "_mixed_pairs", lambda *_: nothing)
    for block in (2000, 7):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
        assert {tuple(r) for r in near_duplicate_groups(spark.createDataFrame(texts)).collect()} == expected


def test_exact_groups_match_sql(spark, texts):
    connection = duckdb.connect()
    connection.register("documents", texts)
    expected = {tuple(r) for r in connection.sql(EXACT_DUPLICATES_SQL).fetchall()}
    assert {tuple(r) for r in exact_duplicates(spark.createDataFrame(texts)).collect()} == expected


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(2)
    centre = random.normal(size=8)
    rows = [(i, (centre * random.uniform(0.5, 2) + random.normal(size=8) * 0.35).astype(float).tolist(), int(i % 2)) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 8, 0), (203, rows[0][1], None), (204, [float("nan")] * 8, 0), (205, [1.0, None], 0), (206, [], 1)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 200}
    label = {i: x for i, _, x in rows}
    pairs = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and usable[a] @ usable[b] >= 0.93]
    assert len(pairs) > 100
    expected = smallest_linked([r[0] for r in rows], pairs)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == expected
    assert {r["vec_id"]: r["n_links"] for r in found} == {r[0]: sum(r[0] in p for p in pairs) for r in rows}
