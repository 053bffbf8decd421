"""Text quality by gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import split_words, text_slices

#: What ``document_statistics`` measures, in order.
STATISTICS = (
    "log words",
    "bytes per word",
    "capital letters per letter",
    "digits per byte",
    "punctuation per byte",
    "rarer symbols per byte",
    "bytes outside ASCII per byte",
    "white space per byte",
    "line ends per word",
    "distinct words per word",
    "words ending in a symbol per word",
    "words without a letter per word",
    "words in capitals per word",
    "distinct lines per line",
    "words of one to three bytes per word",
    "full stops per word",
)


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0x80)
_DIGIT = _bytes("0123456789")
_STOP = _bytes(".,;:!?'\"()-")
_SYMBOL = _bytes("#$%&*+/<=>@[\\]^_`{|}~")
_BLANK = _bytes(" \t\n\x0b\x0c\r")


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; a text without words has zeros for the ratios."""
    words = split_words(data, offsets)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.diff(words.first)
    per_word = np.maximum(n_words, 1)

    def within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def of_words(flags: np.ndarray) -> np.ndarray:
        return within(flags, words.first) / per_word

    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    upper = np.concatenate([[0], np.cumsum(_UPPER[data], dtype=np.int64)])
    in_word = letters[words.end] - letters[words.start]
    capitals = upper[words.end] - upper[words.start]
    length = words.end - words.start
    # Lines are told apart by their first, last and summed word hashes.
    line_start = np.zeros(len(data) + 1, bool)
    line_start[1:] = data == 0x0A
    line_start[offsets[:-1]] = True
    line = np.cumsum(line_start)
    by_line = line[words.start] if len(words.start) else np.zeros(0, np.int64)
    heads = np.flatnonzero(np.append(True, by_line[1:] != by_line[:-1])) if len(by_line) else np.zeros(0, np.int64)
    line_hash = np.add.reduceat(words.hashes, heads) if len(heads) else words.hashes
    lines = np.searchsorted(heads, words.first)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])])
    distinct_lines = np.array([len(np.unique(line_hash[a:b])) for a, b in zip(lines[:-1], lines[1:])])
    last = data[words.end - 1] if len(words.end) else data
    columns = [
        np.log1p(n_words),
        within(length, words.first) / per_word,
        (upper[offsets[1:]] - upper[offsets[:-1]]) / np.maximum(letters[offsets[1:]] - letters[offsets[:-1]], 1),
        within(_DIGIT[data], offsets) / n_bytes,
        within(_STOP[data], offsets) / n_bytes,
        within(_SYMBOL[data], offsets) / n_bytes,
        within(data >= 0x80, offsets) / n_bytes,
        within(_BLANK[data], offsets) / n_bytes,
        within(data == 0x0A, offsets) / per_word,
        distinct / per_word,
        of_words(_SYMBOL[last]),
        of_words(in_word == 0),
        of_words((capitals == in_word) & (in_word > 1)),
        distinct_lines / np.maximum(np.diff(lines), 1),
        of_words(length <= 3),
        of_words(last == ord(".")),
    ]
    return np.column_stack(columns).astype(np.float64)


@dataclass
class Trees:
    """Complete binary trees end to end: node k of a tree has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    above: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1, all rows walking down one tree together."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, above, value in zip(self.feature, self.above, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > above[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss, with splits found in histograms of binned features."""
    n_features = rows.shape[1]
    rate_of_ones = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    inner, leaves = 2**depth - 1, 2**depth
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base, depth)
    if not len(labels):
        return out
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(n_features)])
    flat = binned + np.arange(n_features) * bins
    total = np.full(len(labels), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * bins) + flat).ravel()
            shape = (width, n_features, bins)
            g, h = (np.bincount(cell, np.repeat(w, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2) for w in (slope, bend))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(width), best] > 1e-6
            out.feature[t, first : first + width] = np.where(useful, feature, 0)
            out.above[t, first : first + width] = np.where(useful, edges[cut, feature], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.feature[t, node]] > out.above[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, leaves) for w in (slope, bend))
        out.value[t] = rate * g / (h + ridge)
        total += out.value[t, leaf]
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column(1)):
            rows = document_statistics(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], ["label", "row"])


def train_quality(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, use: Column, most: int = 20_000) -> Trees:
    """Fit trees on at most ``most`` labelled texts for which ``use`` holds, the same ones on each run.

    ``use`` is a condition on ``id_col``.  Rows with a null label are left out.
    """
    chosen = (
        labels.where(use & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The sample's size is bounded by ``most``, so each task can hold its ids.
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(_measured, "label double, row array<double>").toArrow()
    rows = np.array(sample["row"].to_pylist(), np.float64).reshape(-1, len(STATISTICS))
    truth = sample["label"].to_numpy()
    # Tasks may finish in any order; a fixed order makes the sums, and so the trees, repeatable.
    order = np.lexsort((truth, *rows.T))
    return fit_trees(rows[order], truth[order])


def score_quality(documents: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text", least: float = 0.3) -> DataFrame:
    """Per document: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``least``).

    Null texts count as empty and are scored like them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                score = trees.score(document_statistics(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(score)], ["id", "score"])

    scored = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= least).cast("int").alias("predicted"))
