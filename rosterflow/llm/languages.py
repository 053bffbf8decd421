"""Languages of words in mixed texts, by a linear-chain conditional random field.

A word's features are its byte trigrams (those at its ends serve as short
affixes), its first and last four bytes and the whole word as a lexicon entry.
Transitions between the languages of neighbouring words are learned with them.
The forward-backward algorithm then gives each word a probability per language,
and a text's language is the one with the largest sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import Words, span_hashes, split_words, text_slices

#: Features are hashed into so many weights per language (a power of 2).
WEIGHTS = 1 << 17
#: Words whose messages are computed together before texts are joined up.
CHUNK = 32
#: White space between words.
SPACES = r"[\x20\x09-\x0D]+"
#: Numbers in the matrices of the words handled together; longer texts are cut into several chains.
MATRIX_NUMBERS = 4_000_000
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Tagger:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, end to end, and where each word's begin."""
    size = words.end - words.start
    first = np.concatenate([[0], np.cumsum(size + 3)])
    out = np.empty(first[-1], np.int64)
    within = np.arange(first[-1]) - np.repeat(first[:-1], size + 3)
    gram = within < np.repeat(size, size + 3)
    at = np.repeat(words.start, size) + within[gram]
    folded = _FOLD[data].astype(np.uint32)
    before = np.where(within[gram] == 0, 0x20, folded[np.maximum(at - 1, 0)])
    after = np.where(within[gram] == np.repeat(size, size) - 1, 0x20, folded[np.minimum(at + 1, len(data) - 1)])
    code = (before << 16 | folded[at] << 8 | after).astype(np.uint64)
    out[gram] = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)
    spans = ((words.start, np.minimum(words.start + 4, words.end)), (np.maximum(words.end - 4, words.start), words.end))
    for k, (a, b) in enumerate(spans):
        out[first[1:] - 3 + k] = (span_hashes(data, a, b, fold=True) + np.uint64(k)) % np.uint64(WEIGHTS)
    out[first[1:] - 1] = (words.hashes + np.uint64(2)) % np.uint64(WEIGHTS)
    return out, first


def _blocks(first: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Borders of texts in runs of about ``most`` words; a longer text is cut every ``most`` words from its start."""
    pieces = np.maximum(-(-np.diff(first) // most), 1)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = np.append(np.repeat(first[:-1], pieces) + nth * most, first[-1])
    lo = 0
    while lo < len(cuts) - 1:
        hi = max(lo + 1, int(np.searchsorted(cuts, cuts[lo] + most, "right")) - 1)
        yield cuts[lo : hi + 1]
        lo = hi


def _beliefs(tagger: Tagger, data: np.ndarray, words: Words) -> np.ndarray:
    """``word_probabilities`` of all words, in memory that neither languages nor long texts raise."""
    features, at = word_features(data, words)
    out = np.empty((len(words.hashes), len(tagger.languages)), np.float32)
    for cuts in _blocks(words.first, max(CHUNK, MATRIX_NUMBERS // len(tagger.languages) ** 2)):
        a, b = cuts[0], cuts[-1]
        if a < b:
            emissions = np.add.reduceat(tagger.weights[features[at[a] : at[b]]], at[a:b] - at[a], axis=0)
            out[a:b] = word_probabilities(tagger, emissions, cuts - a)
    return out


def word_probabilities(tagger: Tagger, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each language per word; texts hold the words at ``first``.

    Texts are cut into chunks whose messages are matrices from any language at
    one end to any at the other, so all chunks of all texts advance together.
    """
    n = emissions.shape[1]
    count = np.diff(first)
    chunks = -(-count // CHUNK)
    chunk_first = np.concatenate([[0], np.cumsum(chunks)])
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(emissions)) - first[text] + chunk_first[text] * CHUNK
    step = np.broadcast_to(np.eye(n, dtype=np.float32), (chunk_first[-1] * CHUNK, n, n)).copy()
    likely = np.exp(emissions - emissions.max(axis=1, keepdims=True)).astype(np.float32) + np.float32(1e-12)
    step[place] = np.exp(tagger.transitions).astype(np.float32) * likely[:, None, :]
    step = step.reshape(-1, CHUNK, n, n)
    ahead, behind = np.empty_like(step), np.empty_like(step)
    scaled = lambda m: m / m.max(axis=(1, 2), keepdims=True)
    ahead[:, 0] = step[:, 0]
    behind[:, -1] = np.eye(n)
    for k in range(1, CHUNK):
        ahead[:, k] = scaled(ahead[:, k - 1] @ step[:, k])
        behind[:, -k - 1] = scaled(step[:, -k] @ behind[:, -k])
    start, end = np.full((len(step), n), 1 / n, np.float32), np.full((len(step), n), 1 / n, np.float32)
    whole = scaled(step[:, 0] @ behind[:, 0])
    order = np.argsort(-chunks, kind="stable")
    longer = np.searchsorted(-chunks[order], -np.arange(1, chunks.max(initial=0) + 1), "right")
    for k in range(1, len(longer)):
        on = order[: longer[k]]
        at = chunk_first[on] + k
        message = np.einsum("bi,bij->bj", start[at - 1], whole[at - 1])
        start[at] = message / message.sum(axis=1, keepdims=True)
        at = chunk_first[on + 1] - k
        message = np.einsum("bij,bj->bi", whole[at], end[at])
        end[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = np.einsum("bi,bkij->bkj", start, ahead) * np.einsum("bkij,bj->bki", behind, end)
    both = both.reshape(-1, n)[place]
    return both / both.sum(axis=1, keepdims=True)


def fit_tagger(texts: list[str], languages: list[str], rounds: int = 30, length: int = 64, seed: int = 3) -> Tagger:
    """Learn from texts of one language each, cut up and put together as mixed texts.

    Runs of 4 to 24 words of random texts make sequences of ``length`` words, so
    the transitions learn how long speakers stay with a language.
    """
    names = sorted(set(languages))
    n = max(len(names), 1)
    tagger = Tagger(names or [UNKNOWN], np.zeros((WEIGHTS, n), np.float32), np.zeros((n, n)))
    column = pa.array(texts, pa.string())
    (_, _, data, offsets), *_ = [*text_slices(column, 1 << 40)] or [(0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
    words = split_words(data, offsets)
    if len(names) < 2 or not len(words.hashes):
        return tagger
    random = np.random.default_rng(seed)
    truth = np.repeat([names.index(x) for x in languages], np.diff(words.first))
    runs = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        while a < b:
            stop = min(b, a + int(random.integers(4, 25)))
            runs.append(np.arange(a, stop))
            a = stop
    random.shuffle(runs)
    order = np.concatenate(runs)
    order = np.resize(order, -(-len(order) // length) * length).reshape(-1, length)
    features, first = word_features(data, words)
    owner = np.repeat(np.arange(len(truth)), np.diff(first))
    gold = np.eye(n)[truth[order]]
    gold_pairs = np.einsum("bti,btj->ij", gold[:, :-1], gold[:, 1:])
    squares, pair_squares = np.full((WEIGHTS, n), 1e-3), np.full((n, n), 1e-3)
    for _ in range(rounds):
        score = np.add.reduceat(tagger.weights[features], first[:-1], axis=0)[order]
        likely = np.exp(score - score.max(axis=2, keepdims=True)) + 1e-12
        move = np.exp(tagger.transitions)
        ahead, behind = np.empty_like(likely), np.ones_like(likely)
        message = np.full((len(order), n), 1 / n)
        for t in range(length):
            message = (message @ move) * likely[:, t]
            message /= message.sum(axis=1, keepdims=True)
            ahead[:, t] = message
        for t in range(length - 2, -1, -1):
            message = (behind[:, t + 1] * likely[:, t + 1]) @ move.T
            behind[:, t] = message / message.sum(axis=1, keepdims=True)
        belief = ahead * behind
        belief /= belief.sum(axis=2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * move * (likely * behind)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        missed = np.zeros((len(truth), n))
        np.add.at(missed, order.ravel(), (gold - belief).reshape(-1, n))
        slope = np.column_stack([np.bincount(features, missed[owner, k], WEIGHTS) for k in range(n)]) / len(truth)
        slope -= 1e-6 * tagger.weights
        squares += slope**2
        tagger.weights += (0.3 * slope / np.sqrt(squares)).astype(np.float32)
        slope = (gold_pairs - pairs.sum(axis=(0, 1))) / len(truth)
        pair_squares += slope**2
        tagger.transitions += 0.3 * slope / np.sqrt(pair_squares)
    return tagger


def _spread_words(text: Column, runs: int, length: int) -> Column:
    """``runs`` runs of ``length`` words at even distances from a text's first word to its last; a shorter text whole."""
    words = F.split(F.trim(F.regexp_replace(text, SPACES, " ")), " ")
    part = lambda k: F.slice(words, (F.floor(k * (F.size(words) - length) / (runs - 1)) + 1).cast("int"), F.lit(length))
    spread = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), part))
    return F.array_join(F.when(F.size(words) <= runs * length, words).otherwise(spread), " ")


def train_tagger(documents: DataFrame, id_col: str, text_col: str, lang_col: str, use: Column, per_language: int = 400, runs: int = 16, run_words: int = 20) -> Tagger:
    """Fit a tagger on about ``per_language`` texts of each language for which ``use`` holds.

    Of texts with more than ``runs * run_words`` words, training takes so many
    runs of so many words, spread evenly over the whole text.  Rows without a
    language or text are left out.
    """
    known = documents.where(use & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    # One row per language; the tagger, which every task holds, has far more numbers for each.
    shares = F.broadcast(known.groupBy("lang").agg((per_language / F.count("*")).alias("share")))
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(2.0**53)
    sample = known.join(shares, "lang").where(draw < F.col("share")).select("id", "lang", _spread_words(F.col("text"), runs, run_words).alias("text"))
    rows = sorted(sample.toArrow().to_pylist(), key=lambda r: (r["id"] is None, r["id"] or 0, r["lang"], r["text"]))
    return fit_tagger([r["text"] for r in rows], [r["lang"] for r in rows])


def detect_languages(documents: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``lang_pred`` and ``score``, the mean share of that language among its words.

    Words without a letter don't count.  A null text and one without any letter
    are ``und`` with score 0.  Of languages with equal sums the first by name
    wins.  Other columns of ``documents`` play no part, whatever their names.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(vars(tagger))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(**broadcast.value)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                words = split_words(data, offsets)
                total = np.zeros((hi - lo, len(tagger.languages)))
                if len(words.hashes):
                    belief = _beliefs(tagger, data, words)
                    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
                    belief[letters[words.end] == letters[words.start]] = 0
                    sums = np.concatenate([np.zeros((1, belief.shape[1])), np.cumsum(belief, axis=0, dtype=np.float64)])
                    total = sums[words.first[1:]] - sums[words.first[:-1]]
                best = total.argmax(axis=1)
                score = total[np.arange(len(total)), best] / np.maximum(total.sum(axis=1), 1e-9)
                names = pa.array([tagger.languages[k] for k in best], pa.string())
                yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in (batch.column(0), batch.column(2))), names, pa.array(score.clip(0, 1))], ["id", "lettered", "lang", "score"])

    text = F.col(text_col).cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), lettered)
    return rows.mapInArrow(run, "id long, lettered boolean, lang string, score double").select(
        F.col("id").alias(id_col),
        F.when(F.col("lettered"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )
