"""A content-addressed archive of web pages that gives back exact WARC records.

An archive is a folder of two tables. ``payloads`` holds each distinct payload
once, under its SHA-256 digest. ``headers`` holds every record's own header, byte
for byte, with the SHA-1 digest that readers of WARC files expect. A record is its
header joined with its payload again.

Of the pages with one payload of at least ``MIN_REVISIT`` bytes, the one with the
largest id is stored as a response and the others as revisits that refer to it;
all smaller ones are responses. A null page has an empty payload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import runtime
from feedlens.llm.tables import read_table, saved

#: Payloads of fewer bytes are never replaced by a revisit record.
MIN_REVISIT = 1000

#: The profile of revisit records whose payload is known by its digest.
SAME_DIGEST = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LINE = "\r\n"


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(written_at: dt.datetime) -> Column:
    """The record header: a revisit carries no payload, so its own length is 0."""
    revisit = F.col("page_id") != F.col("refers_to")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(F.col("page_id"))),
        F.lit(f"WARC-Date: {written_at.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.col("url"), r"[\r\n]+", "%0A")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_DIGEST}")),
        digest,
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *fields), F.lit(LINE + LINE)).cast("binary")


def write_archive(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT, written_at: dt.datetime | None = None) -> None:
    """Store ``pages`` (``page_id, url, html``) as a new archive in ``folder``, all dated ``written_at`` (now by default).

    Copies of a payload are reduced to one inside each task before any is
    exchanged. Which page owns a payload is decided on rows without payloads.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", F.sha2(payload, 256).alias("address"), payload.alias("payload"))
    hashed.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    length = F.octet_length("payload").cast("long").alias("payload_bytes")
    known = saved(hashed.select("page_id", "url", "address", F.sha1("payload").alias("digest"), length), "page-digests")
    owners = known.groupBy("address").agg(F.max("page_id").alias("owner"))
    refers_to = F.when(F.col("payload_bytes") >= min_revisit, F.col("owner")).otherwise(F.col("page_id"))
    known.join(owners, "address").withColumn("refers_to", refers_to).select(
        "address", _header(written_at or runtime.load_clock()).alias("header")
    ).write.parquet(f"{folder}/headers")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``(address, payload)`` of an archive; a payload that no longer has its digest fails the read."""
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(broken.cast("binary"))
    return spark.read.parquet(f"{folder}/payloads").select("address", intact.alias("payload"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``(address, header, page_id, record_type, refers_to, payload_digest)``: every record header, parsed."""
    text = F.col("header").cast("string")
    number = lambda field: F.nullif(F.regexp_extract(text, rf"\r\n{field}: <urn:page:(-?\d+)>", 1), F.lit("")).cast("long")
    return spark.read.parquet(f"{folder}/headers").select(
        "address",
        "header",
        number("WARC-Record-ID").alias("page_id"),
        F.regexp_extract(text, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(text, r"\r\nWARC-Payload-Digest: sha1:(\w+)", 1).alias("payload_digest"),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, record_type, record)``: the exact bytes of every WARC record, without the blank lines between records."""
    joined = read_headers(spark, folder).join(read_payloads(spark, folder), "address")
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return joined.select("page_id", "record_type", F.concat("header", block).alias("record"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, then report from the archive what was stored for each."""
    folder = runtime.run_folder(spark, "page-archive")
    write_archive(read_table(spark, base_dir, "pages"), folder)
    payloads = read_payloads(spark, folder).select("address", F.octet_length("payload").cast("long").alias("payload_bytes"))
    return read_headers(spark, folder).join(payloads, "address").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
