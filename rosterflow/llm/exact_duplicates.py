"""Exact duplicate texts, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, which doesn't count when texts are compared.
SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), SPACE, "")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal once white space is deleted.

    Returns one row per document: ``id_col``, ``keep_id`` (of equal texts the one
    with the most code points, then the smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space.  Null and empty texts
    are equal; other columns are ignored.  Ids must be unique.

    Texts are grouped by a 128-bit hash together with their bytes, so texts that
    merely share the hash stay apart.  The copies of one text combine before the
    shuffle, and each document then finds its group by hashes alone.
    """
    bare = without_space(F.col(text_col))
    # Keys that are never null spare the join a filter that would hash every text again.
    never_null = lambda c: F.coalesce(c, F.lit(""))
    hashed = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.length(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("chars"),
        bare.alias("bare"),
        never_null(F.md5(bare)).alias("content"),
        never_null(F.sha2(bare, 256)).alias("text_sha256"),
    )
    # Longest first, then smallest id, as one number; ids have at most 19 digits.
    rank = F.expr("cast(chars as decimal(10,0)) * 10000000000000000000BD - cast(id as decimal(19,0))")
    groups = (
        hashed.withColumn("rank", rank)
        .groupBy("content", "text_sha256", "bare")
        .agg(F.count("*").alias("group_size"), F.max_by("id", "rank").alias("keep_id"))
        .where("group_size > 1")
        .drop("bare")
    )
    return (
        hashed.select("id", "content", "text_sha256")
        .join(groups, ["content", "text_sha256"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("keep_id", "id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
            "text_sha256",
        )
    )


#: The same result in plain SQL over a table ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY bare ORDER BY chars DESC, doc_id) AS kept,
       sha256(bare) AS text_sha256
FROM bare
"""
