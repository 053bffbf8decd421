"""Corpus operators applied to a folder of tables.

Each job takes a Spark session and the folder and returns a DataFrame.  Public
vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.collocations import collocations
from rosterflow.llm.exact_duplicates import exact_duplicates
from rosterflow.llm.languages import detect_languages, train_tagger
from rosterflow.llm.near_duplicates import near_duplicate_groups
from rosterflow.llm.page_text import main_texts
from rosterflow.llm.piece_sampling import encode_documents
from rosterflow.llm.quality import score_quality, train_quality
from rosterflow.llm.source_mixing import mix_sources
from rosterflow.llm.text_likelihood import text_likelihoods
from rosterflow.llm.token_counts import commit_batch, count_tokens, token_totals
from rosterflow.llm.vector_duplicates import near_duplicate_vectors
from rosterflow.llm.web_archives import index_archives, read_records, write_archives
from rosterflow.session import fresh_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, held_out = _table(spark, folder, "documents"), _fold(5, 0)
    trees = train_quality(documents, _table(spark, folder, "labels"), "doc_id", "text", "quality", use=~held_out)
    return score_quality(documents, trees).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new ledger's first batch."""
    ledger = fresh_path(spark, "token-ledger")
    counts = count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), "byte_bpe_50k")
    commit_batch(spark, ledger, "initial", counts)
    return token_totals(spark, ledger)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name theirs."""
    documents, held_out = _table(spark, folder, "documents"), _fold(3, 1)
    tagger = train_tagger(documents, "doc_id", "text", "lang", use=~held_out)
    return detect_languages(documents, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between nearly equal texts."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = _fold(7, 2)
    scored = text_likelihoods(_table(spark, folder, "documents"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, and where they go."""
    return mix_sources(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(_table(spark, folder, "pages"))


def near_vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by links between nearly equal vectors of one label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document into vocabulary pieces."""
    return encode_documents(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest collocations."""
    return collocations(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold for every web page, read back from them."""
    path = fresh_path(spark, "web-archives")
    write_archives(_table(spark, folder, "pages"), path)
    number = lambda c: F.col(c).cast("long").alias(c)
    records = read_records(index_archives(spark, path))
    return records.select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))
