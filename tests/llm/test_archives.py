"""WARC archives: round trips, shared payloads and reads of selected records."""

import hashlib
from collections import defaultdict

from rosterflow.llm.web_archives import index_archives, read_records, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def made_up_pages():
    """Pages with shared, short, missing and long payloads; texts that look like record ends among them."""
    odd = [None, "", "é 𝄞", "\r\n\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\nx" * 60, "y" * 999, "z" * 1000, "long " * 2_000_000]
    shared = ["<p>" + "shared" * 300, "<p>" + "common" * 200 + "\n\r\n\r\n"]
    pages = [(i, f"http://a.example/{i}", (odd + shared)[i % 10] if i % 10 != 7 or i == 7 else shared[0], "clash") for i in range(200)]
    return pages + [(None, None, shared[0], "clash"), (900, "http://b.example/\r\nx: y", "own" * 500, None)]


def expected(pages):
    groups = defaultdict(list)
    for i, _, html, _ in pages:
        groups[html or ""].append(i)
    for i, url, html, _ in pages:
        data = (html or "").encode()
        last = max((j for j in groups[html or ""] if j is not None), default=None)
        again = len(data) >= 1000 and i != last
        yield i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None


def test_round_trip(spark, scratch):
    pages = made_up_pages()
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{scratch}/warc")
    index = index_archives(spark, f"{scratch}/warc")
    number = lambda text: None if text is None else int(text)
    found = read_records(index).collect()
    rows = [(number(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], number(r["refers_to"])) for r in found]
    assert sorted(rows, key=str) == sorted(expected(pages), key=str)
    html = {i: text or "" for i, _, text, _ in pages}
    assert all(r["payload"] == html[number(r["page_id"])] for r in found if r["record_type"] == "response")
    assert {r["url"] for r in found if r["page_id"] == "900"} == {"http://b.example/%0D%0Ax: y"}
    assert {r["url"] for r in found if r["page_id"] is None} == {None}


def test_index_points_at_whole_records(spark, scratch):
    write_archives(spark.createDataFrame(made_up_pages(), SCHEMA), f"{scratch}/warc")
    index = index_archives(spark, f"{scratch}/warc")
    for row in index.where("record_id IN ('urn:page:3', 'urn:page:14')").collect():
        with open(row["path"].removeprefix("file:"), "rb") as file:
            file.seek(row["offset"])
            record = file.read(row["length"])
        assert record.startswith(f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode()) and record.endswith(b"\r\n\r\n") and row["url"].encode() in record
    selected = read_records(index.where("record_id LIKE '%3' OR record_id = 'urn:page:900'"))
    assert {r["page_id"] for r in selected.collect()} == {"900", *[str(i) for i in range(3, 200, 10)]}


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/warc")
    assert read_records(index_archives(spark, f"{scratch}/warc")).collect() == []


def test_repeated_ids_and_one_common_page(spark, scratch):
    page = "<p>" + "again " * 400
    pages = [(i // 2, "u", page, "") for i in range(400)]
    write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/warc")
    found = read_records(index_archives(spark, f"{scratch}/warc")).collect()
    assert len(found) == 400 and sum(r["record_type"] == "response" for r in found) == 2
    assert {r["refers_to"] for r in found} == {None, "199"}
