"""Web pages as WARC archives: written by Spark, indexed, and read by byte ranges.

Every page is one record.  Pages with equal payloads share one stored copy: one
is a ``response`` and the others are ``revisit`` records that refer to it.  The
index has a row per record with the archive's path, offset, length, URL and
digest.  Readers select rows of the index; the byte ranges of neighbouring
records are then read in one go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.storage import materialize

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: Two line ends close a record; Spark's text writer puts them behind every row.
RECORD_END = "\r\n\r\n"
#: So many bytes are read at once, at least; records further apart than GAP are read separately.
READ_BYTES = 8 << 20
GAP = 64 << 10
#: One task reads about so many bytes of an archive.
TASK_BYTES = 64 << 20
#: Payloads that more than one in so many pages have are joined apart, as there can't be more of them.
OFTEN = 1000

INDEX = "path string, offset long, length long, record_id string, url string, record_type string, payload_digest string"
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload string"


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``keeper``: for payloads that several pages share, the largest ``page_id`` among these.

    Payloads of fewer than ``least_bytes`` bytes are never shared.
    """
    hashed = pages.withColumn("content", F.sha2("payload", 256))
    shared = hashed.where(F.col("payload_bytes") >= least_bytes).groupBy("content")
    shared = materialize(shared.agg(F.count("*").alias("pages"), F.max("page_id").alias("keeper")).where("pages > 1"), "shared-payloads")
    often = shared.select(F.sum("pages")).first()[0] or 0
    hot, others = (shared.where(f"pages * {OFTEN} {sign} {often}").select("content", "keeper") for sign in (">", "<="))
    # There are fewer than OFTEN hot payloads; their pages then have keys of their own and spread evenly.
    found = hashed.join(F.broadcast(hot), "content", "left")
    own = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    alone = F.col("keeper").isNotNull() | (F.col("payload_bytes") < least_bytes)
    found = found.withColumn("content", F.when(alone, own).otherwise(F.col("content")))
    found = found.join(others.withColumnRenamed("keeper", "other"), "content", "left")
    return found.withColumn("keeper", F.coalesce("keeper", "other")).drop("content", "other")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 1000,
    captured: datetime | None = None,
) -> None:
    """Write one record per page below ``path``, as WARC 1.1 files.

    A null page counts as empty.  Payloads of ``least_bytes`` or more that
    several pages share are stored once, with the largest id; rows that repeat
    that id and payload are all stored.  Line ends in a URL are percent-encoded;
    a null URL gives a record without one.  Other columns are ignored.  Archives
    are as large as Spark's output files.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.replace(F.replace(F.col(url_col).cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("payload_bytes"),
    )
    named = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    rows = with_first_copies(rows, least_bytes).withColumn("again", F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("page_id")))
    length = F.col("payload_bytes").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _lines(("Content-Length", length)), F.lit("\r\n"))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("payload")))
    header = _lines(
        ("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", named("page_id")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        ("WARC-Profile", F.when(F.col("again"), PROFILE)),
        ("WARC-Refers-To", F.when(F.col("again"), named("keeper"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n"), F.col("block"))
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _open(path: str) -> pa.NativeFile:
    """Open a file of any store that Arrow reads, by the path that Spark gives it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, inner = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return store.open_input_file(inner)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name, without the version or status line."""
    pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def _headers(file: pa.NativeFile) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and header of every record, reading the file once from front to back."""
    held, start = b"", 0
    while True:
        end = held.find(b"\r\n\r\n")
        if end < 0:
            more = file.read(READ_BYTES)
            if not more:
                return
            held += more
            continue
        fields = _fields(held[:end])
        length = end + 4 + int(fields["content-length"]) + len(RECORD_END)
        yield start, length, fields
        start += length
        while length > len(held):
            length -= len(held)
            held = file.read(READ_BYTES)
            if not held:
                raise ValueError("the last record is cut short")
        held = held[length:]


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with _open(path) as file:
                rows = [
                    {
                        "path": path,
                        "offset": offset,
                        "length": length,
                        "record_id": fields["warc-record-id"].strip("<>"),
                        "url": fields.get("warc-target-uri"),
                        "record_type": fields["warc-type"],
                        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                    }
                    for offset, length, fields in _headers(file)
                ]
            schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in INDEX.split(", ")])
            yield pa.RecordBatch.from_pylist(rows, schema)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``: where it lies, its URL and its payload's SHA-1."""
    # Without the column "content" Spark lists the files and doesn't read them.
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return materialize(files.mapInArrow(_index_rows, INDEX), "archive-index")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Join neighbouring records, given in order, to ranges of about READ_BYTES."""
    path, run = None, []
    for batch in batches:
        for p, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
            far = run and (p != path or offset > run[-1][0] + run[-1][1] + GAP or offset + length > run[0][0] + READ_BYTES)
            if far:
                yield path, run
                run = []
            path = p
            run.append((offset, length))
    if run:
        yield path, run


def _record(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    http, _, payload = block[: -len(RECORD_END)].partition(b"\r\n\r\n")
    fields, length = _fields(head), int(_fields(http)["content-length"])
    digest, stored = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "response"
    if stored and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
    own = lambda name: fields[name].strip("<>").removeprefix(RECORD_ID) or None if name in fields else None
    return {
        "page_id": own("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": own("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": payload.decode() if stored else None,
    }


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in RECORDS.split(", ")])
    file, opened = None, None
    for path, run in _ranges(batches):
        if path != opened:
            if file:
                file.close()
            file, opened = _open(path), path
        first = run[0][0]
        data = file.read_at(run[-1][0] + run[-1][1] - first, first)
        yield pa.RecordBatch.from_pylist([_record(data[o - first : o - first + n]) for o, n in run], schema)
    if file:
        file.close()


def read_records(selected: DataFrame) -> DataFrame:
    """The records that rows of the index point to, with their payloads checked against their digests.

    A revisit has no payload of its own, but the digest and size of the one that
    ``refers_to`` names.
    """
    total = selected.agg(F.sum("length")).first()[0] or 0
    place = F.floor(F.col("offset") / TASK_BYTES)
    dealt = selected.select("path", "offset", "length").repartition(max(1, -(-2 * total // TASK_BYTES)), "path", place)
    return dealt.sortWithinPartitions("path", "offset").mapInArrow(_read_rows, RECORDS)
