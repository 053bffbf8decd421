"""Log-probabilities of texts under a word-pair model kept in a log-frequency Bloom filter.

Every pair of neighbouring words in training is counted.  Counts are halved until
nothing is left; a pair enters the filter once per halving.  A lookup probes one
level after the other until the filter says no, which gives back the count to
within a factor of two.  The filter is broadcast, so it has a largest size; should
the pairs outgrow it, the rarest ones stay outside.

Single words keep exact counts, of which tasks hold those of the most common words.
Occurrences of words and pairs that tasks don't hold find their counts in joins, so
every text gets the same score however much of the model tasks hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import materialize
from rosterflow.llm.words import mix, split_words, text_slices

#: Words whose counts each task holds.
COMMON = 1 << 20
#: Entries of the filter at most: 80 MB of bits.
MOST_ENTRIES = 1 << 26
BITS_PER_ENTRY = 10
SLICE_BYTES = 1 << 19
PROBES = 4
PARTS = 64
#: Weight of the single-word model against the counts after a word.
SMOOTHING = 100.0
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5DEECE66D1234567)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text's begin."""
    words = split_words(data, offsets)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _sum_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A code of each token and the one before it; its upper half is the upper half of the latter's hash."""
    before = np.append(END, tokens[:-1])
    both = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return before >> np.uint64(32) << np.uint64(32) | both >> np.uint64(32)


def _count(name: str, codes: Callable[[np.ndarray], np.ndarray]):
    """Count the codes that ``codes`` gives for the tokens of texts."""
    out = lambda k, n: pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(n)], [name, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                distinct, n = np.unique(codes(_tokens(data, offsets)[0]), return_counts=True)
                keys.append(distinct)
                counts.append(n)
                if sum(map(len, keys)) > 2_000_000:
                    merged, n = _sum_up(keys, counts)
                    keys, counts = [merged], [n]
                    if len(merged) > 1_000_000:
                        yield out(merged, n)
                        keys, counts = [], []
        if keys:
            yield out(*_sum_up(keys, counts))

    return run


def _bits(pairs: np.ndarray, level: np.ndarray | int, size: int) -> Iterator[np.ndarray]:
    """Positions that a pair at a level sets in its part of the filter."""
    key = mix(pairs.astype(np.uint64) * np.uint64(64) + np.asarray(level).astype(np.uint64))
    for k in range(PROBES):
        yield (mix(key + np.uint64(k)) % np.uint64(size)).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one part and level end to end, which takes less space than a row for each."""
    for batch in batches:
        pairs, part, level = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((level, part))
        pairs, part, level = pairs[order], part[order], level[order]
        first = np.flatnonzero(np.diff(part, prepend=-1) | np.diff(level, prepend=-1))
        runs = [run.tobytes() for run in np.split(pairs, first[1:])] if len(first) else []
        yield pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(level[first]), pa.array(runs, pa.binary())], ["part", "level", "pairs"])


def _fill(size: int):
    def run(table: pa.Table) -> pa.Table:
        bits = np.zeros(size, bool)
        for highest, pairs in zip(table["level"].to_pylist(), table["pairs"].to_pylist()):
            for level in range(1, highest + 1):
                for at in _bits(np.frombuffer(pairs, np.int64), level, size):
                    bits[at] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    return run


def probe_counts(filter_parts: np.ndarray, size: int, pairs: np.ndarray) -> np.ndarray:
    """About how often each pair was seen: the middle of the last level that the filter has."""
    level = np.zeros(len(pairs), np.int64)
    open_ = np.arange(len(pairs))
    part = pairs % PARTS
    while len(open_):
        hit = np.ones(len(open_), bool)
        for at in _bits(pairs[open_], level[open_] + 1, size):
            hit &= (filter_parts[part[open_], at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        open_ = open_[hit]
        level[open_] += 1
        open_ = open_[level[open_] < 63]
    return np.where(level > 1, 0.72 * 2.0**level, level)  # mean of 2^(level-1) .. 2^level - 1, common counts being smaller


def _score(shared) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        common, counts = model["common"], model["counts"]
        log_total = np.log10(model["tokens"] + model["words"] + 1)
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                tokens, first = _tokens(data, offsets)
                at = np.searchsorted(common, tokens)
                at[at == len(common)] = 0
                known = common[at] == tokens
                both = known & np.append(END in common, known[:-1])
                pairs = _pairs(tokens)
                distinct, where = np.unique(pairs, return_inverse=True)
                seen = probe_counts(model["filter"], model["size"], distinct.view(np.int64))[where]
                if model["all_words"]:
                    seen[~known] = 0  # a new word is in no pair
                held = (both & (model["all_pairs"] | (seen > 0))) | (model["all_words"] & ~both)
                single = np.log10(np.where(known, counts[at], 0) + 1.0) - log_total
                following = np.where(known, model["after"][at], 0.0)
                after = np.append(model["after"][np.searchsorted(common, END)] if END in common else 0.0, following[:-1])
                joint = np.log10(seen + SMOOTHING * 10**single) - np.log10(after + SMOOTHING)
                rest = np.flatnonzero(~held)
                # A pair that a text repeats is looked up once.
                text, word, pair = np.searchsorted(first, rest, side="right") - 1, tokens[rest].view(np.int64), pairs[rest].view(np.int64)
                order = np.lexsort((pair, word, text))
                rest, text, word, pair = rest[order], text[order], word[order], pair[order]
                new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(word, prepend=0) | np.diff(pair, prepend=0))
                text, times = text[new], np.diff(new, append=len(rest))
                fields = [pa.array(word[new]), pa.array(pair[new]), pa.array(seen[rest[new]], pa.float64()), pa.array(times)]
                lists = pa.StructArray.from_arrays(fields, ["word", "pair", "seen", "times"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(known & held, first[:-1], dtype=np.int64)),
                        pa.array(np.add.reduceat(np.where(held, single, 0.0), first[:-1])),
                        pa.array(np.add.reduceat(np.where(held, joint, 0.0), first[:-1])),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), lists),
                    ],
                    ["id", "n_tokens", "n_known", "single", "joint", "rest"],
                )

    return run


def _least(sizes: list[tuple[int, int]], most: int) -> int:
    """The lowest step down to which all sizes, from the highest step, add up to ``most`` at the most."""
    held, least = 0, max((step for step, _ in sizes), default=0) + 1
    for step, size in sizes:
        held += size
        if held > most:
            break
        least = step
    return least


def text_likelihoods(documents: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts by a model of those for which ``learn_from`` (a condition on ``id_col``) holds.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` and ``score``: log10
    probabilities of the text under add-one smoothed single words, and under the
    pair model.  Null texts count as empty; ids may be null or repeated.  With no training text, both scores
    are those of an unseen end.  Words are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    training = documents.where(learn_from).select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = training.mapInArrow(_count("word", lambda tokens: tokens), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")

    # As many words as tasks may hold, by a least count: eight steps for each doubling.
    step = F.floor(8 * F.log2("n"))
    steps = words.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("step")).collect()
    total, distinct = sum(r["tokens"] for r in steps), sum(r["words"] for r in steps)
    least = _least([(r["step"], r["words"]) for r in steps], COMMON)

    pairs = training.mapInArrow(_count("pair", _pairs), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs, "pair-counts").withColumns({"level": F.floor(F.log2("n") + 1e-9) + 1, "part": F.pmod("pair", F.lit(PARTS))})
    levels = pairs.groupBy("level").agg(F.sum("level").alias("entries")).orderBy(F.desc("level")).collect()
    lowest = _least([(r["level"], r["entries"]) for r in levels], MOST_ENTRIES)
    # Counts are summed as the filter gives them back, so the probabilities after a word add up to 1.
    rounded = F.when(F.col("level") > 1, 0.72 * F.pow(F.lit(2.0), "level")).otherwise(1.0)
    after = materialize(pairs.groupBy(F.shiftright("pair", 32).alias("upper")).agg(F.sum(rounded).alias("after")), "counts-after-words")
    common = words.where(step >= least).withColumn("upper", F.shiftright("word", 32)).join(after, "upper", "left")
    common = common.select("word", "n", F.coalesce("after", F.lit(0.0)).alias("after")).toArrow()
    keys = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # One more word of count 0 stands at the end, so that no table is empty.
    model = {"common": np.append(keys[order], np.uint64(2**64 - 1)), "tokens": total, "words": distinct}
    model |= {name: np.append(common[column].to_numpy()[order], 0) for name, column in (("counts", "n"), ("after", "after"))}
    model |= {"all_words": len(keys) == distinct, "all_pairs": all(r["level"] >= lowest for r in levels)}
    inside = pairs.where(F.col("level") >= lowest)
    most = inside.groupBy("part").agg(F.sum("level").alias("entries")).agg(F.max("entries")).first()[0] or 0
    model["size"] = size = max(1024, 8 * -(-most * BITS_PER_ENTRY // 8))
    model["filter"] = np.zeros((PARTS, size // 8), np.uint8)
    packed = inside.select("pair", "part", "level").mapInArrow(_packed, "part long, level long, pairs binary")
    parts = packed.groupBy("part").applyInArrow(_fill(size), "part long, bits binary").toArrow()
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        model["filter"][part] = np.frombuffer(bits, np.uint8)
    schema = "id long, n_tokens long, n_known long, single double, joint double, rest array<struct<word: long, pair: long, seen: double, times: long>>"
    scored = texts.mapInArrow(_score(spark.sparkContext.broadcast(model)), schema)
    # Rows have a number of their own, as ids may be null or repeated.
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    known, single, joint = F.col("n_known"), F.col("single"), F.col("joint")
    if not (model["all_words"] and model["all_pairs"]):
        outside = pairs.where(F.col("level") < lowest).select("pair", rounded.alias("outside"))
        chance = (F.coalesce("n", F.lit(0)) + 1.0) / (total + distinct + 1.0)
        # A new word is in no pair, whatever the filter says.
        seen = F.when(F.col("n").isNull(), 0.0).otherwise(F.coalesce("outside", "seen"))
        following = F.log10(seen + SMOOTHING * chance) - F.log10(F.coalesce("after", F.lit(0.0)) + SMOOTHING)
        rest = (
            scored.select("row", F.inline("rest"))
            .withColumn("upper", F.shiftright("pair", 32))
            .join(words, "word", "left")
            .join(after, "upper", "left")
            .join(outside, "pair", "left")
            .groupBy("row")
            .agg(
                F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10(chance)).alias("more_single"),
                F.sum(F.col("times") * following).alias("more_joint"),
            )
        )
        scored = scored.join(rest, "row", "left")
        known, single, joint = (c + F.coalesce(more, F.lit(0)) for c, more in ((known, "more_known"), (single, "more_single"), (joint, "more_joint")))
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        single.alias("base_score"),
        joint.alias("score"),
    )
