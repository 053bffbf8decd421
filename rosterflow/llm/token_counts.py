"""Token totals of a changing corpus, kept up to date by signed differences.

A ledger folder holds one folder per committed batch.  In it lie the batch's
signed rows (a document's new count with +1, the one it replaces with -1) and
their sums by source, language and tokenizer version.  The totals of the corpus
are the sum of these small tables, so no batch reads the documents again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.session import fresh_name, path_exists

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space too long for the splitter to look back over.
LONG_SPACE = re.compile(f"(?<![{_WHITE}])[{_WHITE}]{{100000,}}")
GROUP = ["source", "lang", "version"]
_ROWS = "id long, source string, lang string, version string, documents long, tokens long"
_SUMS = "source string, lang string, version string, documents long, tokens long"


def _stretches(text: str) -> Iterator[str]:
    """The text cut in very long white space where the splitter cuts too: before its last character, unless it ends the text."""
    start = 0
    for space in LONG_SPACE.finditer(text):
        if space.end() < len(text):
            yield text[start : space.end() - 1]
            start = space.end() - 1
    yield text[start:]


def count_tokens(documents: DataFrame, rank_file: str, version: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Per document: id, source, lang, version and tokens, by a byte-level vocabulary of ranked pieces.

    Null and empty texts have no tokens; texts of any length are counted whole.
    Ids may be null or repeated, and other columns play no part.  The driver reads ``rank_file``; tasks
    get its entries, whose number the file bounds.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(version, pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            tokens = [sum(len(encoding.encode_ordinary(part)) for part in _stretches(text or "")) for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], ["id", "source", "lang", "tokens"])

    columns = {"id": F.col(id_col).cast("long"), "source": F.col(source_col).cast("string"), "lang": F.col(lang_col).cast("string"), "text": F.col(text_col).cast("string")}
    rows = documents.select(*[c.alias(name) for name, c in columns.items()])
    return rows.mapInArrow(run, "id long, source string, lang string, tokens long").withColumn("version", F.lit(version))


def _committed(spark: SparkSession, ledger: str, part: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{ledger}/batches"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{ledger}/batches/*/{part}")


def commit_batch(spark: SparkSession, ledger: str, batch: str, counts: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
    """Add new or revised ``counts`` (as ``count_tokens`` gives them) and remove ``deleted`` (id, version).

    A batch name commits once: repeating it changes nothing and returns False.
    The batch becomes visible by one rename, so a run that breaks off leaves the
    totals as they were.  Ids that the ledger lacks are ignored when deleted.
    An id that comes more than once in ``counts`` has the largest of its rows; an
    id both counted and deleted is deleted.
    """
    if not batch or not all(c.isalnum() or c in "-_" for c in batch):
        raise ValueError("a batch name has letters, digits, - and _ only")
    target = f"{ledger}/batches/{batch}"
    if path_exists(spark, target):
        return False
    key = ["id", "version"]
    gone = spark.createDataFrame([], "id long, version string") if deleted is None else deleted.select(*key).distinct()
    if counts is None:
        counts = spark.createDataFrame([], "id long, source string, lang string, tokens long, version string")
    new = counts.groupBy(*key).agg(F.max(F.struct("tokens", "source", "lang")).alias("c")).join(gone, key, "left_anti")
    new = new.select("id", "c.source", "c.lang", "version", F.lit(1).cast("long").alias("documents"), "c.tokens")
    staged = f"{ledger}/staged/{fresh_name(batch)}"
    old = _committed(spark, ledger, "rows", _ROWS)
    if old.isEmpty():
        rows = new
    else:
        new.write.parquet(f"{staged}/new")
        new = spark.read.schema(_ROWS).parquet(f"{staged}/new")
        touched = new.select(*key).unionByName(gone).distinct()
        current = old.join(touched, key, "left_semi").groupBy("id", *GROUP, "tokens").agg(F.sum("documents").alias("documents")).where("documents > 0")
        current = current.select("id", *GROUP, (-F.col("documents")).alias("documents"), "tokens")
        rows = new.unionByName(current)
    rows.write.parquet(f"{staged}/batch/rows")
    rows = spark.read.schema(_ROWS).parquet(f"{staged}/batch/rows")
    sums = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("tokens")).alias("tokens"))
    sums.write.parquet(f"{staged}/batch/sums")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(ledger).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(f"{ledger}/batches"))
    if not files.rename(path(f"{staged}/batch"), path(target)):
        raise RuntimeError(f"could not commit {target}")
    return True


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, over all committed batches."""
    sums = _committed(spark, ledger, "sums", _SUMS)
    return sums.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents > 0")
