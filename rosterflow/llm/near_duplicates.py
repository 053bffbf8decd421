"""Near-duplicate texts by HyperMinHash.

Each text becomes the set of its distinct five-word shingles.  A sketch keeps,
per bucket, the smallest hash of the set in floating form: the count of leading
zeros plus the first mantissa bits.  Every bucket hashes all shingles anew, so
none stays empty, however short the text.  Equal registers are an estimate of
the Jaccard similarity once chance collisions of the shortened values are taken
off.

The search never lists all pairs of a group of copies; each step makes a bounded
number of pairs per text:

1. Texts with equal shingle sets become one class, found by a 128-bit
   fingerprint; only its smallest id goes on.
2. Bands of registers deal the classes into buckets.  Each class is compared
   with the centre of its bucket, the text that shares most buckets.  That joins
   nearly all copies of one original.
3. Buckets that still hold several groups are sorted by more registers.  The
   longer the run of registers that two texts share, the closer they come, so each
   is compared with the texts around it that belong to other groups.
4. What sketches miss is found exactly.  Most texts share too few shingles with
   other groups to be linked to any.  For the others, two similar sets must share one
   of their rarest shingles, so every pair of different groups that does is compared.

A pair counts only if the full shingle sets reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.components import component_ids
from rosterflow.llm.storage import materialize
from rosterflow.llm.words import mix, split_words, text_slices

BANDS = 24
ROWS = 4
REGISTERS = BANDS * ROWS
#: Registers by which a mixed bucket is sorted, those of its band included.
SORTED_BY = 16
#: Each text of a mixed bucket is compared with so many behind it, and so with as many before it.
AROUND = 4
#: One text gets at most about one in so many pairs joined to it in one task.
SHARES = 1000
#: Texts and shingles in a block of texts that one task compares with another block.
BLOCK_TEXTS, BLOCK_SHINGLES = 2000, 1 << 20
#: Bits kept after the leading one of a register's smallest hash.
MANTISSA_BITS = 10
_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 2**64, REGISTERS, dtype=np.uint64)
_SPREAD = _RANDOM.integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin.

    A text of fewer than ``width`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    words = split_words(data, offsets)
    n = np.diff(words.first)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(words.hashes), np.uint64)
    for i in range(width):
        rolled += padded[i : i + len(rolled)] * _PLACE[i]
    rolled = mix(rolled)
    sets = []
    for i, count in enumerate(n):
        at = words.first[i]
        if count >= width:
            sets.append(np.unique(rolled[at : at + count - width + 1]))
        elif count:
            short = (words.hashes[at : at + count] * _PLACE[:count]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(count)], np.uint64)))
        else:
            sets.append(rolled[:0])
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else rolled[:0]), first


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per non-empty set: leading zeros, then mantissa bits."""
    smallest = np.empty((len(first) - 1, REGISTERS), np.uint64)
    for k in range(REGISTERS):
        smallest[:, k] = np.minimum.reduceat((shingles ^ _FLIP[k]) * _SPREAD[k], first[:-1])
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    mantissa = ((np.maximum(fraction, 0.5) - 0.5) * (2 << MANTISSA_BITS)).astype(np.uint16)
    return ((64 - exponent).clip(0, 63).astype(np.uint16) << MANTISSA_BITS) | mantissa


def _traced(size: np.ndarray, percent: int) -> np.ndarray:
    """The hash up to which the shingles of a set of each size leave traces: for larger sets a lower one."""
    share = 2 * (1 - percent / 100) + 10 / np.maximum(size, 1)
    return np.where(share < 1, share.clip(0, 0.999) * 2.0**64, 0).astype(np.uint64) - np.uint64(1)


def _sketches(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                full = np.flatnonzero(size)
                packed = np.zeros((hi - lo, REGISTERS), np.uint16)
                prints = np.zeros((hi - lo, 2), np.uint64)
                if len(full):
                    starts = np.append(first[full], len(shingles))
                    packed[full] = registers(shingles, starts)
                    prints[full, 0] = np.add.reduceat(mix(shingles ^ _FLIP[0]), starts[:-1])
                    prints[full, 1] = np.add.reduceat(mix(shingles ^ _FLIP[1]), starts[:-1])
                own = np.append(0, np.cumsum(shingles <= np.repeat(_traced(size, percent), size)))[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array(size, pa.int64()),
                        pa.array(prints[:, 0].view(np.int64)),
                        pa.array(prints[:, 1].view(np.int64)),
                        pa.array([row.tobytes() for row in packed], pa.binary()),
                        pa.array(np.diff(own)),
                    ],
                    ["id", "n_shingles", "print_a", "print_b", "registers", "n_traces"],
                )

    return run


def sketch(documents: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 85) -> DataFrame:
    """Per text: id, n_shingles, a 128-bit fingerprint of its shingle set, its registers and ``n_traces``.

    Traces are the set's shingles of low hashes, in order; the first ``n_traces``
    of them are left by every set that can be ``percent`` similar and has them.
    """
    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _sketches(width, percent), "id long, n_shingles long, print_a long, print_b long, registers binary, n_traces long"
    )


def _traces(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_sets(data, offsets, width)
                size = np.diff(first)
                # Partners may be smaller, and look for traces of higher hashes then.
                left = shingles <= np.repeat(_traced(size * max(percent, 1) / 100, percent), size)
                own = shingles <= np.repeat(_traced(size, percent), size)
                ids = batch.column(0).slice(lo, hi - lo).take(pa.array(np.repeat(np.arange(hi - lo), size)[left]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(shingles[left].view(np.int64)), pa.array(own[left])], ["id", "shingle", "own"])

    return run


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                shingles, first = shingle_sets(data, offsets, width)
                column = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), column], ["id", "shingles"])

    return run


def _bands(sketches: DataFrame) -> DataFrame:
    """One row per (class, band): the band's registers, joined to one key."""
    keys = F.array(*[F.substring("registers", 1 + 2 * ROWS * b, 2 * ROWS) for b in range(BANDS)])
    return sketches.select("id", F.posexplode(keys).alias("band", "key"))


def _around(share: float):
    """Pairs of texts that lie near each other in a sorted bucket, belong to different groups and may be similar."""
    rest = SORTED_BY - ROWS
    least = ROWS + rest * share - 4 * (rest * share * (1 - share)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if before is None else [*before.to_batches(), batch]).combine_chunks()
            band, owner, ids = (rows.column(k).to_numpy() for k in ("band", "component", "id"))
            order = np.frombuffer(b"".join(rows.column("sorted_by").to_pylist()), np.uint16).reshape(-1, SORTED_BY)
            for d in range(1, min(AROUND, len(rows) - 1) + 1):
                equal = order[d:] == order[:-d]
                met = (band[d:] == band[:-d]) & equal[:, :ROWS].all(axis=1) & (owner[d:] != owner[:-d]) & (equal.sum(axis=1) >= least)
                a, b = ids[:-d][met], ids[d:][met]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            before = rows.slice(max(len(rows) - AROUND, 0))

    return run


def chance_collision(a: Column, b: Column) -> Column:
    """Probability that registers of two disjoint sets of sizes a and b agree.

    The smallest hashes are about exponential; a register cell at value u is
    about 0.72 u / 2^bits wide.
    """
    return F.lit(0.7213 / 2**MANTISSA_BITS) * a * b / ((a + b) * (a + b))


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (4, 5))
        share = pa.array((a == b).mean(axis=1), pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], share], ["a", "b", "n_a", "n_b", "agree"])


def _with_sides(pairs: DataFrame, side: Callable[[str], DataFrame]) -> DataFrame:
    """Join to each pair what ``side`` holds for its ``a`` and its ``b``; ``pairs`` is a stored table.

    A text in more than one of ``SHARES`` pairs comes in several copies, each
    for a part of its pairs.  There can't be ``SHARES`` such texts.
    """
    total = max(pairs.count(), 1)
    joined = pairs
    for name, other in (("a", "b"), ("b", "a")):
        copies = pairs.groupBy(name).agg(F.ceil(F.count("*") * SHARES / total).cast("int").alias("copies"))
        often = F.broadcast(copies.where("copies > 1"))
        dealt = joined.join(often, name, "left").withColumn("copy", F.pmod(F.xxhash64(other), F.coalesce("copies", F.lit(1))))
        rows = side(name).join(often, name, "left").withColumn("copy", F.explode(F.expr("sequence(0L, coalesce(copies, 1) - 1L)")))
        joined = dealt.drop("copies").join(rows.drop("copies"), [name, "copy"]).drop("copy")
    return joined


def _likely(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers don't rule out ``percent`` similarity."""
    side = lambda x: heads.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    compared = _with_sides(pairs, side).select("a", "b", "n_a", "n_b", "r_a", "r_b")
    compared = compared.mapInArrow(_agreement, "a long, b long, n_a long, n_b long, agree double")
    chance = chance_collision(F.col("n_a").cast("double"), F.col("n_b").cast("double"))
    least = max(percent, 0) / 100
    # Four standard deviations below the threshold: the estimate drops three such pairs in 100,000.
    slack = 4 * (max(least * (1 - least), 0.01) / REGISTERS) ** 0.5
    return compared.where((F.col("agree") - chance) / (1 - chance) >= least - slack).select("a", "b", "n_a", "n_b")


def _links(pairs: DataFrame, heads: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs whose full shingle sets are similar enough."""
    likely = materialize(_likely(materialize(pairs.distinct(), "pairs"), heads, percent), "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(_set_rows(width), "id long, shingles array<long>")
    sets = materialize(sets, "shingle-sets")
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s_{x}"))
    shared = F.size(F.array_intersect("s_a", "s_b"))
    compared = _with_sides(likely, side).withColumn("shared", shared)
    return materialize(compared.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"), "links")


def _centre_pairs(met: DataFrame) -> DataFrame:
    """Each class of a bucket with the bucket's centre."""
    bucket = ["band", "key"]
    # The text at the heart of a group shares the most buckets with the most others.
    company = met.groupBy("id").agg(F.sum("size").alias("company"))
    top = F.max(F.struct("company", (-F.col("id")).alias("minus_id"))).alias("top")
    centres = met.join(company, "id").groupBy(*bucket).agg(top).select(*bucket, (-F.col("top.minus_id")).alias("a"))
    return met.join(centres, bucket).select("a", F.col("id").alias("b")).where("a <> b")


def _mixed_pairs(met: DataFrame, heads: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Texts of different groups that lie near each other in the sorted buckets they share."""
    owned = met.join(groups, "id", "left").select("band", "key", "id", F.coalesce("component_id", "id").alias("component"))
    mixed = owned.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    around_again = F.concat("registers", "registers")
    rows = (
        owned.join(mixed.select("band", "key"), ["band", "key"], "left_semi")
        .join(heads, "id")
        .select("band", around_again.substr(1 + 2 * ROWS * F.col("band"), F.lit(2 * SORTED_BY)).alias("sorted_by"), "id", "component")
    )
    order = ["band", "sorted_by", "id"]
    # Ranges, unlike buckets, can be cut anywhere, so a hot bucket is no burden.
    dealt = materialize(rows, "mixed-buckets").repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(_around(percent / 100), "a long, b long")


def _open_texts(sketches: DataFrame, owners: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Texts that may be similar to one of another group, as few of their traces are in no other group.

    A set lacks at most ``100 - percent`` in 100 of its shingles in a similar one.
    """
    same = Window.partitionBy("shingle")
    # Finding traces anew takes less disk than keeping them.
    traces = texts.select("id", "text").mapInArrow(_traces(width, percent), "id long, shingle long, own boolean")
    # Most traces are in one text only, so groups are looked up for the few others.
    traces = traces.withColumn("texts", F.count("*").over(same)).where("texts > 1").drop("texts").join(owners, "id")
    elsewhere = traces.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)}).where("own and low < high")
    found = elsewhere.groupBy("id").agg(F.count("*").alias("found"))
    lacking = F.col("n_traces") - F.coalesce("found", F.lit(0))
    open_ = sketches.join(owners, "id").join(found, "id", "left").where(100 * lacking <= (100 - percent) * F.col("n_shingles"))
    return materialize(open_.select("id", "component", "n_shingles"), "open-texts")


def _rare_in_common(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts of different groups that can be similar by the rarest shingles they share.

    Put all shingles in one order.  Of two similar sets, the first of either,
    one more than may be missing in the other, have one in common.  The order begins
    with those of a single group, which no pair has in common, then goes by frequency.
    """
    same, own = Window.partitionBy("shingle"), Window.partitionBy("id")
    rows = sets.select("id", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    rows = rows.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same), "times": F.count("*").over(same)})
    rows = rows.where("low < high").withColumns({"nth": F.row_number().over(own.orderBy("times", "shingle")), "common": F.count("*").over(own)})
    first = rows.where(100 * (F.col("n_shingles") - F.col("common") + F.col("nth") - 1) <= (100 - percent) * F.col("n_shingles"))
    # Of shingles that the same texts have, as in a shared passage, one is enough.
    holders = {"holders": F.sum(F.xxhash64("id").cast("decimal(20,0)")).over(same), "held": F.count("*").over(same)}
    first = materialize(first.withColumns(holders).drop("low", "high", "times"), "rare-shingles")
    chosen = first.where("held > 1").groupBy("holders", "held").agg(F.min("shingle").alias("shingle")).select("shingle")
    first = first.join(chosen, "shingle", "left_semi")
    side = lambda x: first.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "component", "n_shingles", "nth", "common")])
    # No more can be shared than lies before and behind this shingle in both sets.
    most = F.least("nth_a", "nth_b") + F.least(F.col("common_a") - F.col("nth_a"), F.col("common_b") - F.col("nth_b"))
    enough = (100 + percent) * most >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    met = side("a").join(side("b"), "shingle").where("id_a < id_b and component_a <> component_b").where(enough)
    return met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _similar(percent: int):
    """Those pairs of a block whose sets are similar enough."""

    def run(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        lists = sets["shingles"].combine_chunks()
        values, size = lists.flatten().to_numpy().view(np.uint64), pc.list_value_length(lists).to_numpy().astype(np.int64)
        start = np.cumsum(size) - size
        ids = sets["id"].to_numpy()
        order = np.argsort(ids)
        a, b = (order[np.searchsorted(ids, pairs[k].to_numpy(), sorter=order)] for k in ("a", "b"))
        by_a = np.argsort(a, kind="stable")
        found = []
        for some in np.split(by_a, np.flatnonzero(np.diff(a[by_a])) + 1) if len(a) else []:
            one, others = a[some[0]], b[some]
            mine = values[start[one] : start[one] + size[one]]
            ends = np.cumsum(size[others])
            theirs = values[np.arange(ends[-1]) + np.repeat(start[others] - ends + size[others], size[others])]
            equal = mine[np.searchsorted(mine, theirs).clip(max=len(mine) - 1)] == theirs
            shared = np.add.reduceat(equal, ends - size[others], dtype=np.int64)
            found.append(some[100 * shared >= percent * (size[one] + size[others] - shared)])
        return pairs.select(["a", "b"]).take(pa.array(np.concatenate(found) if found else by_a))

    return run


def _missed_links(sketches: DataFrame, owners: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """All links between texts of different groups."""
    open_ = _open_texts(sketches, owners, texts, width, percent)
    sets = texts.join(open_, "id", "left_semi").select("id", "text").mapInArrow(_set_rows(width), "id long, shingles array<long>")
    sets = materialize(sets.join(open_, "id"), "open-sets")
    pairs = materialize(_rare_in_common(sets, percent), "rare-in-common")
    held = open_.agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("shingles")).first()
    blocks = 1 + max(held["texts"] // BLOCK_TEXTS, (held["shingles"] or 0) // BLOCK_SHINGLES)
    # A task gets each set once for all its pairs in two blocks.
    block = lambda x: F.pmod(F.xxhash64(x), F.lit(blocks))
    dealt = pairs.select((block("a") * blocks + block("b")).alias("block"), "a", "b")
    members = dealt.select(F.col("block").alias("of_block"), F.explode(F.array("a", "b")).alias("id")).distinct().join(sets.select("id", "shingles"), "id")
    return dealt.groupBy("block").cogroup(members.groupBy("of_block")).applyInArrow(_similar(percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 85) -> DataFrame:
    """Group texts whose shingle sets are at least ``percent`` similar, directly or through others.

    Returns one row per text: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id that links reach, the text's own included) and ``kept`` (the
    text has that id).  Null and empty texts have no shingles and link with
    nothing; other columns of ``documents`` are ignored.  Ids must be unique.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(sketch(texts, "id", "text", width, percent), "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first_id"))
    heads = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").select("id", "n_shingles", "registers")
    heads = materialize(heads, "heads")

    bands = _bands(heads)
    crowded = bands.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(bands.join(crowded, ["band", "key"]), "buckets")
    links = _links(_centre_pairs(met), heads, texts, width, percent)
    groups = component_ids(links, "a", "b")
    more = _links(_mixed_pairs(met, heads, groups, percent), heads, texts, width, percent)
    # Components found so far stand for the links that made them.
    stars = lambda: groups.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
    groups = component_ids(stars().unionByName(more), "a", "b")
    owners = heads.select("id").join(groups, "id", "left").select("id", F.coalesce("component_id", "id").alias("component"))
    groups = component_ids(stars().unionByName(_missed_links(sketches, owners, texts, width, percent)), "a", "b")

    members = classes.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component_id", "first_id").alias("component_id")
    )
    return (
        sketches.select("id", *same)
        .join(members, same, "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
