"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256 digest.  The exact header
block of every WARC record is kept apart, with the digest of its payload, and
a join puts the original records together again.  Every payload is checked
against its digest when it is read.

Of pages with equal payloads of ``revisit_bytes`` or more, that with the
largest id has the response record and the others are revisits of it; smaller
payloads always have responses of their own.  A null payload is empty, a null
url leaves its header out, and repeated rows of a page get equal records.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
_PAGE = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_PAGE}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  revisit_bytes: int = REVISIT_BYTES, written: datetime | None = None) -> None:
    """Writes the tables ``payloads`` and ``records`` below ``folder``."""
    payload = F.coalesce(F.col(f"`{html}`").cast("binary"), F.lit(b""))
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
    stored.write.mode("errorifexists").parquet(f"{folder}/payloads")

    known = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"),
                         F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"),
                         F.length(payload).alias("size"))
    latest = known.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"))
    revisit = ~F.col("page_id").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull()
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(F.lit(_HTTP), _header("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    # Line breaks and blanks would end the header early.
    uri = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _page_uri(F.col("page_id"))), _header("WARC-Date", F.lit(date)),
        F.coalesce(_header("WARC-Target-URI", uri), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(
            _header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            _header("WARC-Refers-To", _page_uri(F.col("latest"))))).otherwise(F.lit("")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", block.cast("string")), F.lit("\r\n"), http)
    (known.join(latest, "digest", "left").select("digest", head.alias("head"))
     .write.mode("errorifexists").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``record_type``, ``refers_to``,
    ``head`` (the exact header block), ``payload`` (of revisits too),
    ``payload_bytes`` and ``payload_sha1``, measured on the stored payload.
    The original record of a response is ``head``, ``payload`` and two line
    breaks; that of a revisit has no payload.  Fails on a damaged payload."""
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.when(
        F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    measured = payloads.select("digest", "payload", F.length("payload").cast("long").alias("payload_bytes"),
                               F.sha1("payload").alias("payload_sha1"))

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"\r\n{pattern}\r\n", 1), F.lit(""))

    return (spark.read.parquet(f"{folder}/records").join(measured, "digest")
            .select(field(rf"WARC-Record-ID: <{_PAGE}(-?\d*)>").cast("long").alias("page_id"),
                    field(r"WARC-Type: (\w+)").alias("record_type"),
                    field(rf"WARC-Refers-To: <{_PAGE}(-?\d*)>").cast("long").alias("refers_to"),
                    "head", "payload", "payload_bytes", "payload_sha1"))


def original_record() -> Column:
    """The bytes of a record as first written, from the columns of ``read_archive``."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("head").cast("binary"), body, F.lit(b"\r\n\r\n"))
