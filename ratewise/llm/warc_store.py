"""Content-addressed archive of web records.

An archive is two tables. ``payloads`` holds each distinct payload once, under
its SHA-256 digest. ``records`` holds one row per record with its exact header
bytes (WARC header and HTTP header) and the digest of its payload. Joining the
two restores the record as it was captured, byte for byte; the first record of
a payload is a ``response``, later ones are ``revisit`` records that name it.

Everything is a DataFrame expression. A payload that a third of all records
share is reduced map-side before it is stored, and the join that restores the
records is left to adaptive execution, which splits such a digest.

Defined results: a null page body is an empty payload; a null address gives a
record without a target line; empty payloads are shared like any other; a
repeated row is a repeated record of the same type; a page without an id is a
record without one, and is a response only if no page with an id has its
payload; an empty table gives an empty archive; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tables import read_table
from ratewise.session import JobTables

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_FROM = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_TO = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1, as WARC digests are written.

    Ten hexadecimal digits are 40 bits, that is eight base32 digits.
    """
    digest = F.sha1(payload)
    parts = [
        F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(F.concat(*parts), BASE32_FROM, BASE32_TO)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header() -> Column:
    """Exact bytes in front of the payload: WARC header, then HTTP header."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}"),
        _line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(CRLF),
    )
    block_bytes = F.octet_length(http) + F.when(
        F.col("refers_to").isNull(), F.col("payload_bytes")
    ).otherwise(0)
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_name(F.col("page_id"))),
        _line("WARC-Date", F.col("captured_at")),
        _line("WARC-Target-URI", address),
        _line("WARC-Refers-To", _record_name(F.col("refers_to"))),
        _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", block_bytes.cast("string")),
        F.lit(CRLF),
        http,
    ).cast("binary")


def write_archive(
    pages: DataFrame, tables: JobTables, captured_at: str = "1970-01-01T00:00:00Z"
) -> tuple[DataFrame, DataFrame]:
    """Store ``pages`` (page_id, url, html) and return (records, payloads).

    ``captured_at`` is the capture time written to every record header.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload"))
    keyed = captured.withColumn("digest", F.sha2("payload", 256))
    payloads = tables.write(
        keyed.groupBy("digest").agg(
            F.min("page_id").alias("first_page"), F.first("payload").alias("payload")
        ),
        "payloads",
    )
    facts = payloads.select(
        "digest",
        "first_page",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    repeats = (F.col("page_id") != F.col("first_page")) | (
        F.col("page_id").isNull() & F.col("first_page").isNotNull()
    )
    records = (
        keyed.select("page_id", "url", "digest")
        .join(facts, "digest")
        .withColumn("refers_to", F.when(repeats, F.col("first_page")))
        .withColumn("captured_at", F.lit(captured_at))
        .select(_header().alias("header"), "digest")
    )
    return tables.write(records, "records"), payloads


def read_archive(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Restore the records: header fields, exact header bytes and payload.

    A payload that no longer has the digest it is stored under stops the read.
    """
    intact = F.col("digest") == F.sha2("payload", 256)
    checked = payloads.select(
        "digest",
        F.when(intact, F.col("payload"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest")).cast("binary"))
        .alias("payload"),
    )
    text = F.col("header").cast("string")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{pattern}\r\n", 1), F.lit(""))

    return records.join(checked, "digest").select(
        field(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        field(r"WARC-Payload-Digest: sha1:(\w+)").alias("stated_digest"),
        "header",
        "payload",
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe each record."""
    pages = read_table(spark, base_dir, "pages", "page_id", "url", "html")
    with JobTables(spark, "web-archive") as tables:
        restored = read_archive(*write_archive(pages, tables))
        return tables.result(
            restored.select(
                "page_id",
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                sha1_base32(F.col("payload")).alias("payload_digest"),
                "record_type",
                "refers_to",
            )
        )
