"""Collocations: phrases whose words occur together far more often than by chance.

A phrase can be frequent only if the phrases inside it are (the Apriori
property).  So candidates grow word by word: each pass over the texts lists the
places where two overlapping frequent phrases of n words meet, which makes one
of n + 1.  A bit table of fixed size tells which phrases are frequent; a false
hit costs a row but changes no result.

All candidates are then counted at once.  They form tries, kept as sorted arrays
of bounded size and broadcast one after another.  numpy moves the states of all
text positions down a trie together, one word at a time, and counts the states
that they reach; the counts of all tasks are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.storage import materialize
from rosterflow.llm.words import mix, span_hashes, text_slices

#: Between pieces of a text, which no phrase crosses, and between the words of a piece.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

#: Texts are taken in slices of about so many bytes; arrays of a slice need some 60 times as much memory.
SLICE_BYTES = 1 << 19
#: The table of frequent phrases has 2^27 bits (16 MB) at most, at any size of the corpus.
MOST_TABLE_BITS = 27
#: Phrases in one trie, with one node each and 8 bytes a node: all that a phrase begins with is a phrase too.
TRIE_PHRASES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Tokens:
    """Words of some texts: hash, place in the data, text, and piece (equal for words of one piece)."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """The words of lower-case texts that lie at ``offsets`` in ``data``."""
    if not len(data):
        return Tokens(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)
    breaks = BREAK[data]
    inside = ~(breaks | BLANK[data])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Tokens(span_hashes(data, start, end), start, end, text, np.cumsum(breaks)[start] + text)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Tokens]]:
    """Per slice of (group, text) rows: its groups, lower-case bytes and words."""
    for batch in batches:
        groups = np.array(batch.column(0).to_pylist(), object)
        for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            data = _LOWER[data]
            yield groups[lo:hi], data, split_pieces(data, offsets)


def _group_hash(groups: np.ndarray) -> np.ndarray:
    """One 64-bit hash per text for its group, from the group's name."""
    names, which = np.unique(groups.astype(str), return_inverse=True)
    data = np.frombuffer("".join(names).encode(), np.uint8)
    end = np.cumsum([len(n.encode()) for n in names])
    return span_hashes(data, np.append(0, end[:-1]), end)[which] if len(data) else np.zeros(len(groups), np.uint64)


def _word_keys(groups: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Keys of the words in their groups.  Word and group aren't interchangeable: a group's name can be a word."""
    return mix(tokens.hashes * _STEP + _group_hash(groups)[tokens.text])


def _longer(keys: np.ndarray) -> np.ndarray:
    """Keys of the phrases that are one word longer, from those of their first and last words."""
    return mix(keys[:-1] * _STEP + keys[1:])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their keys and counts in one slice; a row without a word counts all of a group's."""
    for groups, data, tokens in _slices(batches):
        keys = _word_keys(groups, tokens)
        unique, first, count = np.unique(keys, return_index=True, return_counts=True)
        held, start, end = data.tobytes(), tokens.start[first], tokens.end[first]
        words = [held[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        owners = groups[tokens.text[first]].tolist()
        names, which = np.unique(groups.astype(str), return_inverse=True)
        totals = np.bincount(which[tokens.text], minlength=len(names))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(owners + names.tolist(), pa.string()),
                pa.array(words + [None] * len(names), pa.string()),
                pa.array(np.append(unique, np.zeros(len(names), np.uint64)).view(np.int64)),
                pa.array(np.append(tokens.hashes[first], np.zeros(len(names), np.uint64)).view(np.int64)),
                pa.array(np.append(count, totals), pa.int64()),
            ],
            ["grp", "word", "key", "hash", "f"],
        )


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of a power of two bits, one of them set per ``key``; 64 bits a key as long as it may grow."""
    bits = min(max(keys.count(), 1).bit_length() + 6, MOST_TABLE_BITS)
    place = F.col("key").bitwiseAND(2**bits - 1)
    slots = keys.select(F.shiftright(place, 6).cast("int").alias("slot"), F.expr("shiftleft(1L, cast(key & 63 AS int))").alias("bit"))
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(2 ** (bits - 6), np.int64)
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def _list_longer(table, words: int):
    """Count phrases of ``words`` words wherever both phrases inside them that are a word shorter may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for groups, _, tokens in _slices(batches):
            keys = _word_keys(groups, tokens)
            for _ in range(words - 2):
                keys = _longer(keys) if len(keys) else keys
            place = keys & np.uint64(64 * len(bits) - 1)
            often = (bits[(place >> np.uint64(6)).astype(np.int64)] >> (keys & np.uint64(63))) & np.uint64(1) == 1
            n = max(len(tokens.piece) - words + 1, 0)
            at = np.flatnonzero(often[:n] & often[1 : n + 1] & (tokens.piece[:n] == tokens.piece[words - 1 :][:n]))
            longer = mix(keys[at] * _STEP + keys[at + 1])
            unique, first, count = np.unique(longer, return_index=True, return_counts=True)
            at = at[first]
            columns = [unique, keys[at], keys[at + 1], count]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["key", "head", "tail", "f"])

    return run


def frequent_phrases(texts: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """Find all phrases that may occur ``least`` times in a group, and each group's number of words.

    ``texts`` has the columns ``grp`` and ``text``.  Phrases come as ``grp``,
    ``phrase`` and ``hashes`` (one per word).
    """
    counted = texts.mapInArrow(_count_words, "grp string, word string, key long, hash long, f long")
    counted = counted.groupBy("grp", "word", "key", "hash").agg(F.sum("f").alias("f")).where(f"word IS NULL OR f >= {least}")
    counted = materialize(counted, "words")
    totals = counted.where("word IS NULL").select("grp", F.col("f").alias("n"))
    level = counted.where("word IS NOT NULL").select("key", "grp", F.col("word").alias("phrase"), F.array("hash").alias("hashes"))
    levels = [level]
    for words in range(2, most_words + 1):
        table = texts.sparkSession.sparkContext.broadcast(_bit_table(level))
        longer = texts.mapInArrow(_list_longer(table, words), "key long, head long, tail long, f long")
        longer = longer.groupBy("key", "head", "tail").agg(F.sum("f").alias("f")).where(f"f >= {least}")
        tail = level.select(F.col("key").alias("tail"), F.substring_index("phrase", " ", -1).alias("last"), F.element_at("hashes", -1).alias("hash"))
        longer = longer.join(level.withColumnRenamed("key", "head"), "head").join(tail, "tail")
        longer = longer.select("key", "grp", F.concat_ws(" ", "phrase", "last").alias("phrase"), F.concat("hashes", F.array("hash")).alias("hashes"))
        level = materialize(longer, "phrases")
        table.unpersist()
        if level.isEmpty():
            break
        levels.append(level)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.drop("key"), totals


@dataclass
class Trie:
    """Edges in ascending order, each as ``state * len(symbols) + symbol``; the i-th leads to state i + 1.

    Symbols are positions in ``symbols`` (sorted hashes).  State 0 is the root of
    all groups' tries; a group's hash leads on to its own.
    """

    symbols: np.ndarray
    edges: np.ndarray

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next states, or -1 where the trie doesn't go on."""
        if not len(self.edges):
            return np.full(len(states), -1)
        wanted = states * len(self.symbols) + symbols
        at = np.searchsorted(self.edges, wanted).clip(max=len(self.edges) - 1)
        return np.where((symbols >= 0) & (self.edges[at] == wanted), at + 1, -1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Symbols of word or group hashes; -1 for those that no phrase has."""
        if not len(self.symbols):
            return np.full(len(hashes), -1)
        at = np.searchsorted(self.symbols, hashes).clip(max=len(self.symbols) - 1)
        return np.where(self.symbols[at] == hashes, at, -1)


def build_trie(paths: np.ndarray, lengths: np.ndarray) -> tuple[Trie, np.ndarray]:
    """A trie of hash sequences, one per row of ``paths``, and the state in which each ends."""
    symbols = np.unique(paths[np.arange(paths.shape[1]) < lengths[:, None]])
    codes = np.searchsorted(symbols, paths)
    # States are numbered level by level, so the edges of a level come after all of those above it.
    state, edges, made = np.zeros(len(paths), np.int64), [np.zeros(0, np.int64)], 1
    for depth in range(paths.shape[1]):
        rows = np.flatnonzero(lengths > depth)
        found, which = np.unique(state[rows] * len(symbols) + codes[rows, depth], return_inverse=True)
        edges.append(found)
        state[rows] = made + which
        made += len(found)
    return Trie(symbols, np.concatenate(edges)), state


def _count_states(shared, most_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(*shared.value)
        counts = np.zeros(len(trie.edges) + 1, np.int64)
        for groups, _, tokens in _slices(batches):
            symbols = trie.look_up(tokens.hashes)
            roots = trie.follow(np.zeros(len(groups), np.int64), trie.look_up(_group_hash(groups)))
            states, at = roots[tokens.text], np.arange(len(symbols))
            for depth in range(most_words):
                on = (states >= 0) & (at + depth < len(symbols))
                at, states = at[on], states[on]
                on = tokens.piece[at] == tokens.piece[at + depth]
                at, states = at[on], states[on]
                states = trie.follow(states, symbols[at + depth])
                np.add.at(counts, states[states >= 0], 1)
        reached = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(reached), pa.array(counts[reached])], ["state", "f"])

    return run


def partial_counts(texts: DataFrame, shared, most_words: int) -> DataFrame:
    """Counts (``state``, ``f``) of the trie's states, summed per task.

    A task returns a row for nearly every phrase, so there are no more tasks
    than can run at once: more texts then mean longer tasks, not more rows.
    """
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(tasks).mapInArrow(_count_states(shared, most_words), "state long, f long")


def count_phrases(texts: DataFrame, phrases: DataFrame, most_words: int) -> DataFrame:
    """Add ``f``: how often each phrase occurs in the texts of its group, overlaps included.

    Phrases are those of ``frequent_phrases``.  The texts are read once for each
    ``TRIE_PHRASES`` of them.
    """
    spark = texts.sparkSession
    parts = -(-phrases.count() * 5 // (4 * TRIE_PHRASES)) or 1
    dealt = phrases.withColumn("part", F.pmod(F.xxhash64("grp", "hashes"), F.lit(parts)))
    counted = None
    for part in range(parts):
        rows = dealt.where(F.col("part") == part).select("grp", "phrase", "hashes").toArrow()
        hashes = rows.column("hashes").combine_chunks()
        lengths = np.diff(hashes.offsets.to_numpy()) + 1
        paths = np.zeros((len(rows), most_words + 1), np.uint64)
        paths[:, 0] = _group_hash(np.array(rows.column("grp").to_pylist(), object))
        inside = np.arange(1, most_words + 1) < lengths[:, None]
        paths[:, 1:][inside] = hashes.flatten().to_numpy().view(np.uint64)
        trie, states = build_trie(paths, lengths)
        # Plain arrays, since workers can't load a class of this package from a broadcast value.
        shared = spark.sparkContext.broadcast((trie.symbols, trie.edges))
        sums = partial_counts(texts, shared, most_words).groupBy("state").agg(F.sum("f").alias("f"))
        ends = spark.createDataFrame(rows.append_column("state", pa.array(states)))
        found = materialize(ends.join(sums, "state").drop("state"), "phrase-counts")
        shared.unpersist()
        counted = found if counted is None else counted.unionByName(found)
    return counted


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def collocations(
    documents: DataFrame,
    text_col: str = "text",
    group_col: str = "lang",
    least: int = 100,
    most_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` collocations of each group, by a score that compares a phrase with its parts.

    A phrase has 2 to ``most_words`` words of one piece of text and occurs
    ``least`` times or more in its group.  Cut after its first words, it scores
    1000 * a * n / (l * r), rounded down: ``a`` is its own count, ``l`` and ``r``
    those of its parts and ``n`` the group's number of words.  Its weakest cut
    counts, the earliest of equal ones.  A phrase is left out if one that
    contains it has ``absorbed_percent`` of its count or more.

    Returns the group, ``rank`` (from 1, by score, count and phrase), ``phrase``
    (lower-case, words joined by spaces), ``a``, ``l``, ``r``, ``n`` and ``score``.
    Null texts are empty, null groups are ``und``, repeated rows count each time,
    and other columns are ignored.  Without phrases the result is empty.
    """
    texts = documents.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).cast("string").alias("text"))
    candidates, totals = frequent_phrases(texts, least, most_words)
    counted = count_phrases(texts, candidates, most_words).where(F.col("f") >= least)
    longer = counted.where(F.size("hashes") > 1)

    part = lambda name: counted.select("grp", F.col("hashes").alias(f"{name}_hashes"), F.col("f").alias(name))
    cuts = (
        longer.join(totals, "grp")
        .select("*", F.explode(F.sequence(F.lit(1), F.size("hashes") - 1)).alias("k"))
        .withColumns({"l_hashes": F.expr("slice(hashes, 1, k)"), "r_hashes": F.expr("slice(hashes, k + 1, size(hashes))")})
        .join(part("l"), ["grp", "l_hashes"])
        .join(part("r"), ["grp", "r_hashes"])
        .withColumns({"a": _exact("f"), "exact_n": _exact("n"), "exact_l": _exact("l"), "exact_r": _exact("r")})
        .withColumn("score", F.expr("(a * exact_n * 1000) div (exact_l * exact_r)"))
    )
    scored = cuts.groupBy("grp", "hashes", "phrase", "f", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase inside a longer one is also inside one that has a single word more, which is as frequent or more so.
    inside = longer.where(F.size("hashes") > 2).select(
        "grp", F.col("f").alias("outer"), F.explode(F.expr("array(slice(hashes, 1, size(hashes) - 1), slice(hashes, 2, size(hashes)))")).alias("hashes")
    )
    inside = inside.groupBy("grp", "hashes").agg(F.max("outer").alias("outer"))
    own = scored.join(inside, ["grp", "hashes"], "left").where(f"outer IS NULL OR 100 * outer < {absorbed_percent} * f")
    order = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return (
        own.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    )
