"""Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows become leaves.  The leaves of a group (for documents, a language) form a
binary tree in id order, and the groups' roots form one more tree, whose root
stands for the whole dataset.  Only every ``STRIDE`` levels are stored.  A proof
needs the siblings on the way from a leaf to the root; they are found top down,
by computing the levels between two stored ones anew for each aligned subtree of
2^STRIDE nodes and dropping them again.

A hash is the lower-case hex SHA-256 of its inputs in a row, and hashes enter
further ones as hex text.  A last node without a partner is hashed alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.storage import materialize

#: So many levels lie between two stored ones; a subtree of 2^STRIDE nodes is handled at once.
STRIDE = 6

_PAIRED = "transform(sequence(0, (size({0}) - 1) div 2), i -> sha2(concat({0}[2 * i], coalesce(get({0}, 2 * i + 1), '')), 256))"
_SUBROOT = f"aggregate(array_repeat(0, steps), transform(members, m -> m.node), (level, s) -> {_PAIRED.format('level')})[0]"
_SIBLINGS = f"""
aggregate(
  transform(array_repeat(0, steps), (zero, s) -> s),
  named_struct(
    'level', transform(members, m -> m.node),
    'proofs', transform(members, m -> cast(array() AS array<struct<before: string, after: string>>))),
  (t, s) -> named_struct(
    'level', {_PAIRED.format('t.level')},
    'proofs', transform(t.proofs, (proof, k) -> concat(proof, array(named_struct(
      'before', if(shiftright(k, s) % 2 = 1, get(t.level, shiftright(k, s) - 1), ''),
      'after', if(shiftright(k, s) % 2 = 0, coalesce(get(t.level, shiftright(k, s) + 1), ''), '')))))),
  t -> t.proofs)
"""


def row_digest(columns: Sequence[Column]) -> Column:
    """Hash of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


@dataclass
class Forest:
    """The stored levels of one or more trees, leaves first.

    Each has a row per node: ``tree``, ``depth`` (levels of the whole tree above
    its leaves), ``at`` (position in its level, from 0) and ``node`` (its hash).
    The leaves also keep the columns they came with.
    """

    levels: list[DataFrame]


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's position and its tree's depth, without gathering a tree in one task.

    Nodes are dealt out by ranges of (tree, order), and a range starts where the
    ones before it end.  ``tie`` splits even a run of equal nodes.
    """
    keys = [*order, "tie"]
    frozen = materialize(nodes.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    dealt = materialize(frozen.repartitionByRange("tree", *keys).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # As many digits as the last position has in binary.
    depth = F.when(F.col("nodes") > 1, F.length(F.bin(F.col("nodes") - 1))).otherwise(0)
    starts = (
        dealt.groupBy("tree", "part")
        .count()
        .select("tree", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"), F.sum("count").over(Window.partitionBy("tree")).alias("nodes"))
        .select("tree", "part", "start", depth.alias("depth"))
    )
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*keys)) - 1
    placed = dealt.withColumn("place", place).join(starts, ["tree", "part"]).withColumn("at", F.col("start") + F.col("place"))
    return placed.drop("tie", "part", "start", "place")


def _subtrees(level: DataFrame, height: int) -> DataFrame:
    """One row per aligned subtree: its nodes in order, and how many levels lie above them inside it."""
    members = F.array_sort(F.collect_list(F.struct("at", *[c for c in level.columns if c not in ("tree", "depth", "at")])))
    return (
        level.groupBy("tree", "depth", F.shiftright("at", STRIDE).alias("subtree"))
        .agg(members.alias("members"))
        .withColumn("steps", F.greatest(F.lit(0), F.least(F.lit(STRIDE), F.col("depth") - height)))
    )


def build_forest(nodes: DataFrame, order: Sequence[str]) -> Forest:
    """Build and store the trees over ``nodes``: columns ``tree`` and ``node``, and those of ``order``."""
    levels = [materialize(_numbered(nodes, order), "level")]
    deepest = levels[0].agg(F.max("depth")).first()[0] or 0
    for height in range(0, deepest, STRIDE):
        below = levels[-1].select("tree", "depth", "at", "node")
        above = _subtrees(below, height).select("tree", "depth", F.col("subtree").alias("at"), F.expr(_SUBROOT).alias("node"))
        levels.append(materialize(above, "level"))
    return Forest(levels)


def proofs(forest: Forest, roots: DataFrame) -> DataFrame:
    """Every leaf with its columns and ``proof``: the siblings up to the root, as pairs (before, after).

    ``roots`` has a row per ``tree`` with the proof of its root in the tree
    above; its other columns go to all leaves of the tree.
    """
    known = forest.levels[-1].select("tree", "at").join(roots, "tree")
    extra = [c for c in roots.columns if c not in ("tree", "proof")]
    for k in range(len(forest.levels) - 2, -1, -1):
        level = forest.levels[k]
        found = F.explode(F.arrays_zip("members", F.expr(_SIBLINGS).alias("own"))).alias("leaf")
        subtrees = _subtrees(level, k * STRIDE).join(known.withColumnRenamed("at", "subtree"), ["tree", "subtree"])
        rows = subtrees.select("tree", *extra, "proof", found)
        kept = [c for c in level.columns if k == 0 and c not in ("tree", "depth", "at")]
        known = rows.select(
            "tree", *extra, F.concat("leaf.own", "proof").alias("proof"), *[F.col(f"leaf.members.{c}").alias(c) for c in ("at", *kept)]
        )
    if len(forest.levels) == 1:
        return forest.levels[0].drop("depth").join(known.drop("at"), "tree")
    return known


def verify_rows(
    documents: DataFrame, id_col: str, group_col: str, columns: Sequence[str], received: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the manifest of ``documents`` and check every row, as received, against its root.

    ``columns`` are hashed in this order.  ``received`` maps some of them to
    columns that hold what a receiver got for them.  Returns per row: ``id_col``,
    ``leaf``, ``subroot`` (of its group), ``root``, ``proof`` (the siblings as
    pairs), ``proof_sha256``, ``folded_root`` (from the row as received and the
    proof) and ``verified``.

    Groups are in byte order, a null one first; inside a group a null id comes
    first, and rows with one id follow their hashes.  Equal rows are leaves of
    their own.  Null differs from an empty text.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    got = {c: (received or {}).get(c, c) for c in columns}
    changed = F.lit(False)
    for sent, came in got.items():
        if sent != came:
            changed = changed | ~F.col(sent).eqNullSafe(F.col(came))
    leaf = row_digest([F.col(c) for c in columns])
    leaves = documents.select(
        # Keys that are never null: the null group's is empty, and so the first.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        leaf.alias("node"),
        F.when(changed, row_digest([F.col(c) for c in got.values()])).alias("received"),
    )
    groups = build_forest(leaves, ["id", "node"])
    subroots = groups.levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    whole = build_forest(subroots, ["group"])
    top = whole.levels[-1].select("tree", F.col("node").alias("root"), F.expr("cast(array() AS array<struct<before: string, after: string>>)").alias("proof"))
    roots = proofs(whole, top).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "proof")
    return (
        proofs(groups, roots)
        .withColumn("folded_root", folded(F.coalesce("received", "node"), F.col("proof")))
        .select(
            F.col("id").alias(id_col),
            F.col("node").alias("leaf"),
            "subroot",
            "root",
            "proof",
            proof_digest(F.col("proof")).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
