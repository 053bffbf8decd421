"""The Merkle manifest against a plain recursive version."""

from hashlib import sha256

import pytest

from rosterflow.llm.dataset_manifest import verify_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_proofs(nodes):
    """Root of a list of nodes, and per node its siblings as (before, after)."""
    proofs, level, at = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            proof.append((level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else ""))
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return (level or [None])[0], proofs


def rows_of(sizes):
    """Made-up rows: so many of each language, with odd texts among them."""
    texts = ["one text", "", None, "日本 é 𝄞", "x" * 50_000]
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            rows.append((i * 37 % 1009, None if i % 5 == 0 else "web", lang, None if i % 11 == 0 else i, texts[i % 5]))
            i += 1
    return rows


@pytest.mark.parametrize("sizes", [{"en": 300, None: 5, "de": 65, "zz": 1, "é": 64}, {"en": 1}, {None: 3}, {}])
def test_every_proof_matches_the_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    received = [(*r, None if r[3] is None else r[3] + (r[0] % 7 == 0), "clash") for r in rows]
    schema = "doc_id long, source string, lang string, n_chars long, text string, got long, node string"
    found = verify_rows(spark.createDataFrame(received, schema).repartition(3), "doc_id", "lang", COLUMNS, {"n_chars": "got"}).collect()
    assert len(found) == len(rows)

    groups = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in sizes}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inside = {g: plain_proofs([plain_leaf(r) for r in groups[g]]) for g in order}
    root, above = plain_proofs([inside[g][0] for g in order])
    expected = {}
    for g, upper in zip(order, above):
        for row, proof in zip(groups[g], inside[g][1]):
            expected[row[0]] = (plain_leaf(row), inside[g][0], proof + upper, row[3] is None or row[0] % 7 != 0)
    for row in found:
        leaf, subroot, proof, intact = expected[row["doc_id"]]
        assert (row["leaf"], row["subroot"], row["root"], row["verified"]) == (leaf, subroot, root, intact)
        assert [tuple(s) for s in row["proof"]] == proof
        assert row["proof_sha256"] == digest(*[a + b for a, b in proof])
        assert (row["folded_root"] == root) == intact


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)] * 20
    found = verify_rows(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang"), "doc_id", "lang", ["doc_id", "text"]).collect()
    leaves = sorted((plain_leaf(r) for r in rows), key=lambda leaf: next((r[0] or 0, leaf) for r in rows if plain_leaf(r) == leaf))
    assert len(found) == 100 and all(r["verified"] for r in found)
    assert {r["root"] for r in found} == {plain_proofs(leaves)[0]}
