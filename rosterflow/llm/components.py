"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.storage import materialize


def component_ids(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per linked node: ``id`` and ``component_id``, the smallest id that links reach.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours and itself.
    Both need only a minimum per node, so a node with very many links is no
    burden, and the number of passes grows with the logarithm of the size of a
    component.  Links from a node to itself are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = around.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(smaller.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
    # Every component is a star around its smallest id now.
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )
