"""The five stages on a small made-up corpus with odd rows: nulls, repeated rows, a very long text, clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterflow.llm import near_duplicates

SCHEMA = "doc_id long, text string, source string, lang string, score double, id long, size long, kept boolean, copies string, n_shingles long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain texts with label 1, shouted ones with label 0, and odd rows, made up for this test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    plain = lambda i: " ".join(f"word{(i * 37 + k * k) % 211}" for k in range(40 + i % 9)) + "."
    other = lambda i: " ".join(f"term{i}x{k}" for k in range(45)) + "."
    rows = [(i, plain(i) if i % 5 else plain(i).upper() + "!!! $$$", f"s{i % 2}") for i in range(200)]
    rows += [(300, rows[1][1], "s0"), (301, " " + rows[1][1], None), (302, rows[1][1] + " more", "s1")]  # copies
    rows += [(400, None, None), (401, "", "s0"), (402, "\n \t", None), (403, plain(1) * 3000, "s1"), (404, plain(7), None)]
    rows += [rows[2], rows[2], (None, "Without an id: " + other(1), "s0"), (None, None, None)]
    # Two texts each with one id.
    rows += [(500, other(4), "s0"), (500, other(4).upper() + "!!! $$$", "s0"), (501, other(2), "s1"), (501, other(3), "s1")]
    extra = (None, 0.5, 7, 7, True, "clash", None)
    spark.createDataFrame([(*r, *extra) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 0)) for i in range(200)] + [(1, None), (None, 1), (9999, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def kept(spark, folder):
    """What each stage returns, by its name."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        out[name] = docs = spark.read.parquet(path)
    return out


def ids(docs):
    return sorted(r["doc_id"] for r in docs.where("doc_id is not null").select("doc_id").collect())


def test_columns_stay(kept):
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(docs.columns == names for name, docs in kept.items() if name != "piece encoding")


def test_rejected_documents_go(kept):
    found = set(ids(kept["quality classifier"]))
    assert found >= {i for i in range(200) if i % 5} and not found & set(range(0, 200, 5))


def test_documents_are_told_apart_without_ids(kept):
    """One text of an id can be rejected, and one without an id kept, all the way to the mix."""
    texts = lambda name, condition: [r["text"] for r in kept[name].where(condition).select("text").collect()]
    assert [t for t in texts("quality classifier", "doc_id = 500") if t.endswith("$$$")] == [] != texts("quality classifier", "doc_id = 500")
    assert len(texts("near duplicates", "doc_id = 501")) == 2
    assert [t for t in texts("near duplicates", "doc_id is null") if t and t.startswith("Without")]


def test_one_of_each_text_stays(kept):
    found = ids(kept["exact duplicates"])
    assert {1, 300, 301} & set(found) == {301}  # the longest
    assert [i for i in set(found) if found.count(i) > 1] == [501]  # two texts with this id
    texts = kept["near duplicates"].where("doc_id is not null and text is not null").collect()
    assert len({301, 302} & set(ids(kept["near duplicates"]))) == 1 and len(texts) == len({r["text"].strip() for r in texts})


def test_mix_repeats_no_more_than_twice(kept):
    before, after = ids(kept["near duplicates"]), ids(kept["source mixing"])
    assert set(after) <= set(before) and max(after.count(i) for i in set(after)) <= 2


def test_mix_cuts_no_text(kept):
    texts = lambda name: {r["text"] for r in kept[name].select("text").collect()}
    assert texts("source mixing") <= texts("near duplicates")


def test_every_mixed_text_is_encoded(kept):
    assert kept["piece encoding"].count() == kept["source mixing"].count()
    assert kept["piece encoding"].where(F.size("pieces") != F.col("n_pieces")).count() == 0


def test_no_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_near_copies_go_without_help_of_sketches(spark, tmp_path, monkeypatch):
    """Made-up texts: the second lacks a tenth of the first, the third shares less than half with it."""
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join(words[20:])), (3, " ".join(words[:90]))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    nothing = spark.createDataFrame([], "a long, b long")
    monkeypatch.setattr(near_duplicates, "_centre_pairs", lambda *_: nothing)
    monkeypatch.setattr(near_duplicates, "_mixed_pairs", lambda *_: nothing)
    left = corpus_pipeline.dissimilar_documents(spark, spark.read.parquet(f"{tmp_path}/texts"), str(tmp_path))
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]
