"""From raw documents to encoded training text, in five stages.

Each stage takes a Spark session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  All but the last return documents
with the columns they came with.  Decisions reach documents by the place of their row
in the stored table, so documents without an id, or with the id of another one, are
judged like all others.  Stages therefore read stored Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.exact_duplicates import exact_duplicates
from rosterflow.llm.near_duplicates import near_duplicate_groups
from rosterflow.llm.piece_sampling import encode_documents
from rosterflow.llm.quality import score_quality, train_quality
from rosterflow.llm.source_mixing import mix_sources, mixed_texts
from rosterflow.llm.storage import materialize
from rosterflow.session import fresh_path


#: Name of the column with a row's number inside a stage.
NUMBER = "row_number_in_stage"


def _numbered(docs: DataFrame) -> DataFrame:
    """Number rows by file and place in it, so that every later reading finds the same numbers."""
    place = docs.withColumn("file_of_row", F.col("_metadata.file_path")).withColumn(NUMBER, F.col("_metadata.row_index"))
    files = materialize(place.select("file_of_row").distinct(), "files")
    # One row per file, so a single window is no burden.
    order = F.row_number().over(Window.orderBy("file_of_row")).cast("long")
    files = materialize(files.withColumn("file_number", order), "file-numbers")
    return place.join(files, "file_of_row").withColumn(NUMBER, F.col("file_number") * 2**40 + F.col(NUMBER)).drop("file_of_row", "file_number")


def _those(rows: DataFrame, decisions: DataFrame, stay: str) -> DataFrame:
    """The numbered documents whose decision is to stay."""
    return rows.join(decisions.where(stay).select(NUMBER), NUMBER, "left_semi").drop(NUMBER)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    trees = train_quality(docs, labels, "doc_id", "text", "quality", use=F.lit(True))
    rows = _numbered(docs)
    return _those(rows, score_quality(rows, trees, NUMBER), "predicted = 1")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _numbered(docs)
    return _those(rows, exact_duplicates(rows, NUMBER), "kept")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows, NUMBER, percent=80).join(rows.select(NUMBER, "doc_id"), NUMBER)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", NUMBER)).alias("first")
    return _those(rows, groups.groupBy("component_id").agg(first).select(f"first.{NUMBER}"), "true")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights.

    A document that the mix takes twice comes twice, with the same id.
    """
    rows = _numbered(docs)
    return mixed_texts(rows, mix_sources(rows, NUMBER), NUMBER, whole=True).drop(NUMBER)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segment every text into vocabulary pieces."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mixing", mixed_sources),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
