"""WARC archives without repeated payloads.

Pages with equal payloads are stored once: the one with the smallest id becomes a
``response`` record, the others ``revisit`` records that refer to it and carry headers
only. Payload digests are aggregated first, so only digests that occur more than once
take part in the join, and a payload shared by very many pages is one row of it.

Spark's text writer writes the archives (a record is text with CRLF line ends), so they
go to any file system Spark knows, and a task that is run again leaves no half-written
file. Files hold at most ``records_per_file`` records; that bounds the memory that
reading one takes.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from datetime import datetime, timezone
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes."""

    def digit(digest: Column, i: Column) -> Column:  # five hex digits hold four of base 32
        part = F.conv(F.substring(digest, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        shifted = F.floor(part / F.element_at(F.array(*[F.lit(1 << s) for s in (15, 10, 5, 0)]), i % 4 + 1))
        return F.substring(F.lit(BASE32), (shifted % 32).cast("int") + 1, F.lit(1))

    spell = lambda digest: F.concat_ws("", F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: digit(digest, i)))
    return F.element_at(F.transform(F.array(F.sha1(text.cast("binary"))), spell), 1)  # hashed once, not per digit


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                     min_bytes: int = 0) -> DataFrame:
    """(id, url, body, n_bytes, digest, refers_to); ``refers_to`` is null for responses.

    A null body is an empty payload. Payloads under ``min_bytes`` are always responses.
    """
    rows = (pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"),
                         F.coalesce(pages[body_col].cast("string"), F.lit("")).alias("body"))
            .withColumn("n_bytes", F.octet_length("body").cast("long")))
    headers = rows.select("id", "n_bytes", sha1_base32(F.col("body")).alias("digest"))
    repeated = (headers.where(F.col("n_bytes") >= min_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    return (rows.withColumn("digest", sha1_base32(F.col("body"))).join(repeated, "digest", "left")
            .withColumn("refers_to", F.expr("CASE WHEN id <> first THEN first END")))


def write_archives(resolved: DataFrame, path: str, date: datetime | None = None, records_per_file: int = 4000) -> None:
    """Write one WARC record per row of ``resolve_revisits`` to gzip files under ``path``."""
    at = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(F.col(c).cast("string")), F.lit("")), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit(CRLF)), F.lit(""))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                     F.col("n_bytes").cast("string"), F.lit(CRLF * 2), F.when(revisit, "").otherwise(F.col("body")))
    url = F.replace(F.replace(F.col("url").cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.lit(at)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, name("refers_to"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(CRLF), F.col("block"), F.lit(CRLF))
    (resolved.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", CRLF).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def records(data: bytes):
    """(headers, HTTP headers, payload) of every record in the bytes of one archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in data[at:end].decode().split(CRLF)[1:])
        start, at = end + 4, end + 4 + int(head["Content-Length"])
        split = data.index(b"\r\n\r\n", start) + 4
        http = dict(x.split(": ", 1) for x in data[start:split - 4].decode().split(CRLF)[1:])
        yield head, http, data[split:at]
        at += 4


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: record, refers_to (ids as text), record_type, url,
    payload_bytes, payload_digest and, if asked for, the payload (null for revisits).

    Raises when a response's payload doesn't match its digest or length.
    """

    def run(batches):
        for b in batches:
            for data in b.column(0):
                rows = {k: [] for k in ("record", "refers_to", "record_type", "url", "payload_bytes", "payload_digest", "payload")}
                for head, http, body in records(zlib.decompress(data.as_py(), 31)):
                    digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
                    response = head["WARC-Type"] == "response"
                    if response and (len(body) != size or base64.b32encode(hashlib.sha1(body).digest()).decode() != digest):
                        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                    ids = [unquote_plus(head.get(k, "")[10:-1]) or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    for k, v in zip(rows, (*ids, head["WARC-Type"], head.get("WARC-Target-URI"), size, digest,
                                           body if payloads and response else None), strict=True):
                        rows[k].append(v)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), (
                    *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()), strict=True)], list(rows))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, "record string, refers_to string, record_type string, url string, "
                                 "payload_bytes long, payload_digest string, payload binary")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as deduplicated archives under ``path`` and read their headers back.

    One row per page, with its id in the id's own type. Null ids come back null, rows
    that repeat both id and payload are all responses, and an empty table writes and
    returns nothing.
    """
    write_archives(resolve_revisits(pages, id_col, url_col, body_col, min_bytes), path)
    kind = pages.schema[id_col].dataType
    back = read_archives(pages.sparkSession, path, payloads=False)
    return back.select(F.col("record").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(kind).alias("refers_to"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every crawled page, repeated payloads as revisits, and list the records."""
    return archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), scratch_path(spark, "archives"))
