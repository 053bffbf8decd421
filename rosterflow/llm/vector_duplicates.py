"""Near-duplicate vectors: an exact range join in a metric space.

Unit vectors have a cosine of at least c exactly if their distance is at most
r = sqrt(2 - 2c).  Each vector belongs to the cell of its nearest pivot.  By the
triangle inequality, a vector can have a partner in another cell only if that
cell's pivot is at most 2r farther away than its own; it visits those cells and
no others.  Cells join independently, in slices of bounded size, and give back a
count per vector and a spanning forest of the links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.components import component_ids
from rosterflow.llm.storage import materialize

#: Vectors of one side that a task compares at once.
SLICE = 2000


def _matrix(packed: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    rows = np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.asarray(v, np.float64).tobytes() for v in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["id", "label", "vector"])


def _assign(pivots: dict[int, np.ndarray], radius: float):
    """Give each vector its cell (visit false) and the earlier cells it must visit (visit true)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            width = np.array([len(v) for v in vectors], np.int64)
            for size in np.unique(width):
                at = np.flatnonzero(width == size)
                rows = batch.take(pa.array(at))
                centres = pivots[int(size)]
                away = np.sqrt(np.maximum(0, 2 - 2 * _matrix(rows.column(2)) @ centres.T))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * radius + 1e-6
                near &= np.arange(len(centres)) <= home[:, None]
                row, cell = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [*rows.take(pa.array(row)).columns, pa.array(np.full(len(row), size)), pa.array(cell), pa.array(cell != home[row])],
                    ["id", "label", "vector", "copies", "width", "cell", "visit"],
                )

    return run


def _compare(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between the two sides of one slice pair; side 0 comes first, a slice with itself has one side."""
        side = table["side"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        vectors = _matrix(table["vector"].combine_chunks())
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = not table["pairs"][0].as_py()
        right = left if alone else right
        none = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        if not len(left) or not len(right):
            return none
        linked = vectors[left] @ vectors[right].T >= cosine
        if alone:
            np.fill_diagonal(linked, False)
        rows, columns = linked.any(axis=1), linked.any(axis=0)
        linked, left, right = linked[np.ix_(rows, columns)], left[rows], right[columns]
        if not len(left):
            return none
        n_left, n_right = linked @ copies[right], copies[left] @ linked
        low_left, low_right = ids[left], ids[right]
        while True:  # the smallest id spreads along the links
            most = np.iinfo(np.int64).max
            new_left = np.minimum(low_left, np.where(linked, low_right, most).min(axis=1))
            new_right = np.minimum(low_right, np.where(linked, new_left[:, None], most).min(axis=0))
            if (new_left == low_left).all() and (new_right == low_right).all():
                break
            low_left, low_right = new_left, new_right
        if alone:
            return pa.table({"id": ids[left], "n": n_left, "low": low_left})
        return pa.table({"id": np.append(ids[left], ids[right]), "n": np.append(n_left, n_right), "low": np.append(low_left, low_right)})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93, pivots: int = 12
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns one row per vector: ``id_col``, ``n_links`` (others linked with it
    directly), ``component_id`` (the smallest id that links reach) and ``kept``.
    Vectors of different lengths never link; a vector links with nothing if it
    or its label is null, if it is empty or zero, or if it holds null or
    non-finite numbers.  Other columns are ignored.  Ids must be unique.
    """
    all_rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = all_rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("v", lambda x: x != 0))
    packed = materialize(usable.mapInArrow(_pack, usable.select("id", "label", F.lit(b"").alias("vector")).schema), "vectors")
    # Equal vectors are compared once.
    classes = packed.groupBy("label", "vector").agg(F.min("id").alias("head"), F.count("*").alias("copies"))
    classes = materialize(classes.select(F.col("head").alias("id"), "label", "vector", "copies"), "vector-classes")

    centres = {}
    for (size,) in classes.select(F.length("vector") .alias("n")).distinct().collect():
        some = classes.where(F.length("vector") == size).orderBy(F.xxhash64("id")).limit(pivots).select("vector").toArrow()
        centres[size] = _matrix(some["vector"].combine_chunks())
    radius = (2 - 2 * cosine) ** 0.5
    fields = "id long, label {}, vector binary, copies long, width long, cell long, visit boolean"
    placed = classes.mapInArrow(_assign(centres, radius), fields.format(classes.schema["label"].dataType.simpleString()))
    placed = materialize(placed, "cells")

    cell = ["label", "width", "cell"]
    counts = placed.groupBy(*cell).agg(
        F.ceil(F.count_if(~F.col("visit")) / SLICE).alias("own"), F.ceil(F.count_if("visit") / SLICE).alias("others")
    )
    sliced = placed.join(counts, cell).withColumn(
        "slice", F.pmod(F.xxhash64("id"), F.when(F.col("visit"), F.col("others")).otherwise(F.col("own")))
    )
    # A slice of a cell meets itself, the cell's later slices and every slice of visitors.
    own = F.sequence(F.lit(0), F.col("own") - 1)
    pair = lambda a, b, pairs, side: F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"), F.lit(pairs).alias("pairs"), side.cast("int").alias("side"))
    at = F.col("slice")
    home = F.concat(
        F.transform(own, lambda k: pair(F.least(at, k), F.greatest(at, k), True, (at > k).cast("int"))),
        F.transform(F.sequence(F.lit(1), F.col("others") + 1), lambda k: pair(at, -k, True, F.lit(0))),
    )
    met = F.when(F.col("visit"), F.transform(own, lambda k: pair(k, -at - 1, True, F.lit(1)))).otherwise(home)
    tasks = sliced.select(*cell, "id", "vector", "copies", F.explode(met).alias("m")).select(
        *cell, "id", "vector", "copies", "m.a", "m.b", (F.col("m.a") != F.col("m.b")).alias("pairs"), "m.side"
    )
    found = tasks.groupBy(*cell, "a", "b").applyInArrow(_compare(cosine), "id long, n long, low long")
    found = materialize(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("others"))
    groups = component_ids(found, "id", "low")
    heads = (
        classes.join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    linked = packed.join(heads, ["label", "vector"]).select("id", "n_links", "component_id")
    return (
        all_rows.select("id")
        .join(linked, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
