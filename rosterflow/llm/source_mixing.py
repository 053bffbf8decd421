"""Mixing the sources of a corpus to target weights, in DataFrame functions only.

1. Every source gets a target number of words by its weight, up to a number of
   repeats of its own words; what a small source can't fill goes to the others.
2. A keyed permutation lays the documents of a source on a line of words.  The
   mix takes the line up to the target and begins it again if the target is
   longer.
3. The lines are cut into blocks.  A splitting tree deals each source's exact
   number of blocks out to the output shards: every node halves its blocks by a
   multivariate hypergeometric draw, as if all blocks had been shuffled together.
4. Inside a shard, a second keyed permutation gives the order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source's line whose words are summed before their offsets are known (a power of 2).
CELLS = 1024


def _uniform(*key: Column) -> Column:
    """A repeatable number above 0 and below 1 for a key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(2.0**53)


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``source_no``, ``target`` and ``line_end`` (the target in whole words) to (source, source_size).

    Sources take the weights in turn, by code point, null last.  Together they
    get ``share`` times all words, each at most ``most`` times its own.  The one
    table has a row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    # With the sources in order of size by weight, those at their limit come first.
    # The words per weight that the others share is the largest of these levels.
    after = Window.orderBy("fill", "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy("fill", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_no", "source_size", "target", F.round("target").cast("long").alias("line_end"))
    )


def _log_factorial(x: Column) -> Column:
    """Stirling's series, moved up by three so that its error stays below 1e-7 from 0 on."""
    z = x + 4.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    return series - F.log((x + 1.0) * (x + 2.0) * (x + 3.0))


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``marked`` among ``total`` things are in ``drawn`` of them, for a uniform ``u``."""
    total_d, marked_d, drawn_d = (c.cast("double") for c in (total, marked, drawn))
    share = marked_d / F.greatest(total_d, F.lit(1.0))
    mean = drawn_d * share
    reach = 12 * F.sqrt(mean * (1 - share)) + 3
    low = F.greatest(F.lit(0).cast("long"), drawn - total + marked, F.floor(mean - reach).cast("long"))
    high = F.least(drawn, marked, F.ceil(mean + reach).cast("long"))
    first = low.cast("double")
    chance = _log_choose(marked_d, first) + _log_choose(total_d - marked_d, drawn_d - first) - _log_choose(total_d, drawn_d)

    def add(state: Column, k: Column) -> Column:
        more = (marked_d - k) * (drawn_d - k) / ((k + 1) * (total_d - marked_d - drawn_d + k + 1))
        return F.struct(
            (state.below + state.chance).alias("below"),
            (state.chance * more).alias("chance"),
            F.when(state.below < u, k).otherwise(state.k).alias("k"),
        )

    start = F.struct(F.lit(0.0).alias("below"), F.exp(chance).alias("chance"), low.alias("k"))
    return F.aggregate(F.sequence(low, high), start, add, lambda state: state.k)


def deal_blocks(sources: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split the blocks of (source_no, blocks) over 2**levels shards.

    Returns (source_no, shard_ends): the source's first block numbers that are
    past each shard, in shard order.  Every shard gets as many blocks as any
    other, give or take one per level.
    """
    nodes = sources.agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("all")).select(
        F.lit(0).cast("long").alias("shard"), F.col("all.blocks").alias("blocks")
    )
    for level in range(levels):
        total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b)

        def draw(state: Column, i: Column) -> Column:
            marked = F.element_at("blocks", i)
            left = hypergeometric(state.total, marked, state.drawn, _uniform(F.lit(seed), F.lit(level), F.col("shard"), i))
            after = lambda left: F.struct(
                (state.total - marked).alias("total"),
                (state.drawn - left).alias("drawn"),
                F.concat(state.left, F.array(left)).alias("left"),
            )
            return F.transform(F.array(left), after)[0]  # so that the draw happens once

        start = F.struct(
            F.col("total"), F.floor(F.col("total") / 2).cast("long").alias("drawn"), F.array().cast("array<bigint>").alias("left")
        )
        counted = nodes.withColumn("total", total)
        halved = counted.withColumn("left", F.aggregate(F.transform("blocks", lambda _, i: i + 1), start, draw, lambda state: state.left))
        half = lambda side, part: F.struct((2 * F.col("shard") + side).alias("shard"), part.alias("blocks"))
        rest = F.zip_with("blocks", "left", lambda a, b: a - b)
        nodes = halved.select(F.explode(F.array(half(0, F.col("left")), half(1, rest))).alias("node")).select("node.shard", "node.blocks")
        nodes = materialize(nodes, "split")  # a plan of all levels would weigh on the driver
    ends = Window.partitionBy("source_no").orderBy("shard")
    dealt = nodes.select("shard", F.posexplode("blocks").alias("at", "blocks")).select("shard", (F.col("at") + 1).alias("source_no"), "blocks")
    return (
        dealt.withColumn("end", F.sum("blocks").over(ends))
        .groupBy("source_no")
        .agg(F.array_sort(F.collect_list("end")).alias("shard_ends"))
    )


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 2048,
    levels: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Choose how often, and for which output shard, the mix takes each document.

    Returns one row per document: ``id_col``, ``size`` (its words; null text has
    none), ``source_size``, ``target`` (words the mix wants of its source),
    ``taken`` (words the mix takes of it, repeats counted) and ``copies``, an
    array of (words, shard, place).  A copy has all words of the document but
    for the last one of a source, which is cut where the target is reached.
    ``most`` may be 2 at most.  The same input and seed give the same mix.
    Null is a source like any other; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    sized = materialize(sized, "sizes")
    sources = materialize(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "source-targets"
    )
    blocks = sources.select("source_no", F.ceil(F.col("line_end") / block_words).cast("long").alias("blocks"))
    dealt = sources.join(deal_blocks(blocks, levels, seed), "source_no").withColumnRenamed("source", "name")
    drawn = (
        sized.join(sources.select(F.col("source").alias("name"), "source_no"), F.col("source").eqNullSafe(F.col("name")))
        .select("id", "size", "source_no", F.xxhash64(F.lit(seed), "id").alias("draw"))
        .withColumn("cell", F.shiftrightunsigned("draw", 64 - CELLS.bit_length() + 1).cast("int"))
    )
    so_far = Window.partitionBy("source_no", "cell").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    cells_before = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        drawn.groupBy("source_no", "cell")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "cell", F.coalesce(F.sum("words").over(cells_before), F.lit(0)).alias("cell_start"))
    )
    lined = (
        drawn.withColumn("in_cell", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
        .join(cells, ["source_no", "cell"])
        .withColumn("start", F.col("cell_start") + F.col("in_cell"))
        .join(dealt.drop("name"), "source_no")
    )

    def copy(turn: int) -> Column:
        begin = F.col("start") + turn * F.col("source_size")
        block = F.floor(begin / block_words)
        return F.struct(
            F.greatest(F.lit(0), F.least("size", F.col("line_end") - begin)).cast("long").alias("words"),
            F.size(F.filter("shard_ends", lambda end: end <= block)).alias("shard"),
            F.xxhash64(F.lit(seed + 1), "id", F.lit(turn)).alias("place"),
        )

    copies = F.filter(F.array(copy(0), copy(1)), lambda c: c.words > 0)
    return lined.withColumn("copies", copies).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c.words).alias("taken"),
        "copies",
    )


def mixed_texts(documents: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 64, whole: bool = False) -> DataFrame:
    """The documents as often as ``mix_sources`` takes them, by shard and in the order inside it.

    All columns stay.  The last copy of a source, which the mix cuts short, has
    its first words only.  With ``whole`` it comes whole, if the mix takes at
    least half of its words, or not at all.
    Documents that share an id are each taken as often as one of them; those
    without an id can't be found again and are left out.
    """
    chosen = mix.groupBy(F.col(id_col).alias("id")).agg(F.max(F.struct("size", "copies")).alias("one"))
    copies = chosen.select("id", "one.size", F.explode("one.copies").alias("copy"))
    if whole:
        copies = copies.where("2 * copy.words >= size").withColumn("copy", F.col("copy").withField("words", F.col("size")))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    text = F.col("row")[text_col]
    # Each piece is a word with the space behind it, but for space that a text begins with.
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    wanted = (F.col("copy.words") + text.rlike(r"^[\x20\x09-\x0D]").cast("int")).cast("int")
    cut = F.when(F.col("copy.words") < F.col("size"), F.array_join(F.slice(pieces, 1, wanted), "")).otherwise(text)
    return (
        rows.join(copies, F.col("row")[id_col] == F.col("id"))
        .repartition(shards, "copy.shard")
        .sortWithinPartitions("copy.shard", "copy.place")
        .select(*[(cut if c == text_col else F.col("row")[c]).alias(c) for c in documents.columns])
    )
