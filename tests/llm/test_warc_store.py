"""Archives give back what was stored, each payload once."""

import base64
import hashlib

from ratewise.llm.warc_store import archive_pages, read_archive, write_archive
from ratewise.session import JobTables

ROWS = [
    (5, "http://a.example/\r\nx", "<p>one</p>"),
    (3, None, "<p>one</p>"),
    (9, "http://b.example/", None),
    (7, "http://c.example/", ""),
    (1, "http://d.example/", "é" * 3000),
    (None, "http://e.example/", "<p>one</p>"),
]


def _expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in rows:
        body = (html or "").encode()
        target = first.get(html or "")
        revisit = target is not None and page != target
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        out.append((page, len(body), digest, "revisit" if revisit else "response", target if revisit else None))
    return sorted(out, key=str)


def test_records_against_hashlib(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    pages.selectExpr("*", "'x' as payload", "1 as digest").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted((tuple(r) for r in archive_pages(spark, str(tmp_path)).collect()), key=str)
    assert got == _expected(ROWS)


def test_restored_bytes_and_single_storage(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    with JobTables(spark, "test-archive") as tables:
        records, payloads = write_archive(pages, tables)
        assert payloads.count() == 3
        rows = read_archive(records, payloads).collect()
    bodies = {r.page_id: bytes(r.payload).decode() for r in rows}
    assert bodies == {page: html or "" for page, _, html in ROWS}
    for r in rows:
        warc, http, rest = bytes(r.header).split(b"\r\n\r\n")
        assert warc.startswith(b"WARC/1.1\r\n") and http.startswith(b"HTTP/1.1 200 OK") and rest == b""
        block = len(http) + 4 + (len(r.payload) if r.record_type == "response" else 0)
        assert f"Content-Length: {block}".encode() in warc


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_pages(spark, str(tmp_path)).count() == 0
