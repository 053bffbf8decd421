"""Collocations against plain counting of every phrase."""

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterflow.llm import words
from rosterflow.llm.collocations import build_trie, collocations, partial_counts
from rosterflow.llm.words import word_hash


def plain(rows, least, percent, top, most=5):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, most + 1):
                counts[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        around = Counter()
        for p in often:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        around[p[i:j]] = max(around[p[i:j]], f[p])
        kept = []
        for p in often:
            if around[p] and 100 * around[p] >= percent * f[p]:
                continue
            score, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_up_texts(n):
    """Texts of few words, so that phrases repeat, with odd ones among them."""
    random = np.random.default_rng(3)
    words = np.array(["The", "the", "of", "new", "York", "city", "é𝄞", "#1", "日本", "rare"])
    chance = np.array([9, 9, 8, 6, 6, 5, 2, 2, 2, 1]) / 50
    ends = np.array([" ", "  ", "\t", ", ", ".", "\n", " ", " "])
    text = lambda k: "".join(w + e for w, e in zip(random.choice(words, k, p=chance), random.choice(ends, k)))
    rows = [(text(random.integers(0, 40)), random.choice(["en", "fr"])) for _ in range(n)]
    return rows + [(None, "en"), ("", None), (" ;\t", None), ("a b c d e " * 3000, "en"), ("x y " * 9, None), ("New York. City", "xx")]


@pytest.mark.parametrize("least, percent, top", [(3, 100, 10_000), (5, 60, 25)])
def test_same_as_plain_counting(spark, least, percent, top):
    rows = made_up_texts(400)
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, f int").repartition(3)
    found = collocations(documents, least=least, absorbed_percent=percent, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, percent, top)


def test_words_that_are_names_of_groups(spark):
    rows = [("de es en fr de de es en " * 3, lang) for lang in ("de", "es", "en", "fr")] * 2
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), least=3)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 3, 100, 2000)


def test_several_tries_give_the_same(spark, monkeypatch):
    rows = made_up_texts(150)
    monkeypatch.setattr("rosterflow.llm.collocations.TRIE_PHRASES", 400)
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), least=3)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 3, 100, 2000)


def test_rows_of_counts_dont_grow_with_the_texts(spark):
    group, word = (word_hash(w) for w in ("en", "often"))
    trie, _ = build_trie(np.array([[group, word]], np.uint64), np.array([2]))
    texts = spark.createDataFrame([("en", "often often")] * 200, "grp string, text string").repartition(50)
    found = partial_counts(texts, spark.sparkContext.broadcast((trie.symbols, trie.edges)), 5).where("state = 2").collect()
    assert sum(r["f"] for r in found) == 400 and len(found) <= spark.sparkContext.defaultParallelism


def test_short_words_make_no_large_tables(monkeypatch):
    monkeypatch.setattr(words, "_powers", {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)})
    word_hash("often")
    assert sum(p.nbytes for p in words._powers.values()) < 1000


def test_nothing_frequent(spark):
    for rows in ([], [("one two", "en"), (None, None)]):
        assert collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_trie_finds_its_paths_and_no_others():
    random = np.random.default_rng(0)
    lengths = random.integers(1, 5, 3000)
    paths = random.integers(1, 40, (3000, 4)).astype(np.uint64)
    trie, ends = build_trie(paths, lengths)
    known = {tuple(p[:k]) for p, n in zip(paths.tolist(), lengths) for k in range(1, n + 1)}
    for path, n, end in zip(paths, lengths, ends):
        state = np.array([0])
        for h in path[:n]:
            state = trie.follow(state, trie.look_up(np.array([h])))
        assert state[0] == end
    for path in random.integers(1, 45, (3000, 3)).astype(np.uint64):
        state = np.array([0])
        for k, h in enumerate(path, 1):
            state = trie.follow(state, trie.look_up(np.array([h])))
            assert (state[0] >= 0) == (tuple(path[:k].tolist()) in known)
            if state[0] < 0:
                break


def test_large_tries_are_built_in_time():
    # Words with many followers each, in two groups: made up to be hard to pack into one array.
    random = np.random.default_rng(1)
    paths = np.column_stack([random.integers(0, 2, 400_000), 10 + random.integers(0, 20_000, (400_000, 2))]).astype(np.uint64)
    began = time.process_time()
    trie, ends = build_trie(paths, np.full(len(paths), 3))
    assert time.process_time() - began < 5
    assert len(np.unique(ends)) == len(np.unique(paths, axis=0))
