"""A content-addressed web archive: each payload once, the exact record headers apart.

An archive is a folder with two Parquet tables. ``payloads`` holds the bytes of
every distinct payload under their SHA-256 digest. ``records`` holds one row per
captured page: the exact WARC header, the start of the block (the HTTP header)
and the digest of the payload. Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.scratch import stored

CRLF = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# What ends a header and a record.
_END = CRLF + CRLF

_RECORDS = "page_id long, header string, block_start string, payload_sha256 string"
_PAYLOADS = "payload_sha256 string, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(data)
    eighths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eighths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _stated(field: str) -> Column:
    """A value in the ``header`` of a record, or an empty text."""
    return F.regexp_extract("header", rf"\r\n{field}", 1)


def _fail(message: str, column: str) -> Column:
    return F.raise_error(F.concat(F.lit(message), column)).cast("string")


def write_archive(
    pages: DataFrame, folder: str, *, captured_at: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0
) -> None:
    """Archive the rows of ``pages`` (``page_id``, ``url``, ``html``) in a new folder.

    Of the pages with equal payloads of at least ``revisit_from_bytes`` bytes, the
    one with the largest ``page_id`` becomes a response record and the others
    revisit it. A null ``html`` is an empty payload and a null ``url`` an empty
    address. Rows without a ``page_id`` can't be referred to and are archived as
    responses with the record id ``<urn:page:unknown>``. Rows that repeat a
    ``page_id`` are all kept. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_sha256", F.sha2("payload", 256))
    (
        captured.groupBy("payload_sha256")
        .agg(F.first("payload").alias("payload"))
        .select("payload_sha256", "payload")
        .write.parquet(f"{folder}/payloads")
    )
    light = captured.select(
        "page_id",
        "url",
        "payload_sha256",
        F.octet_length("payload").alias("bytes"),
        base32_sha1(F.col("payload")).alias("sha1"),
    )
    # Stored first: Spark can split a payload with very many copies only in a join that follows no grouping.
    newest = stored(light.groupBy("payload_sha256").agg(F.max("page_id").alias("response_id")), "web-archive-responses")
    revisits = (F.col("page_id") != F.col("response_id")) & (F.col("bytes") >= revisit_from_bytes)
    fields = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "),
        F.coalesce(_record_id(F.col("page_id")), F.lit("<urn:page:unknown>")),
        F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.when(
            revisits,
            F.concat(F.lit(f"{CRLF}WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: "), _record_id(F.col("response_id"))),
        ).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        (F.when(revisits, 0).otherwise(F.col("bytes")) + len(HTTP_HEADER)).cast("string"),
        F.lit(CRLF + CRLF),
    )
    (
        light.join(newest, "payload_sha256")
        .select("page_id", fields.alias("header"), F.lit(HTTP_HEADER).alias("block_start"), "payload_sha256")
        .write.parquet(f"{folder}/records")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per original WARC record of an archive, with what it says.

    ``record`` is put together from the exact header and the payload, and every other
    column is read from it. A revisit has no payload of its own; its ``payload`` is the
    one that it refers to. Reading fails if a payload doesn't have the SHA-256 digest
    that it is stored under, or if a record states another SHA-1 digest or length.
    """
    is_revisit = F.col("header").contains(f"{CRLF}WARC-Type: revisit{CRLF}")
    rebuilt = (
        spark.read.schema(_RECORDS)
        .parquet(f"{folder}/records")
        .join(spark.read.schema(_PAYLOADS).parquet(f"{folder}/payloads"), "payload_sha256")
        .select(
            "payload_sha256",
            F.when(is_revisit, F.col("payload")).alias("referred"),
            F.concat(
                F.col("header").cast("binary"),
                F.col("block_start").cast("binary"),
                F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
                F.lit(_END.encode()),
            ).alias("record"),
        )
    )
    block = F.col("block")
    parsed = (
        rebuilt.withColumn("header", F.substring_index(F.col("record").cast("string"), _END, 1))
        .withColumn("block", F.substring("record", F.octet_length("header") + len(_END) + 1, _stated("Content-Length: (\\d+)").cast("int")))
        .withColumn("own", F.substring("block", F.octet_length(F.substring_index(block.cast("string"), _END, 1)) + len(_END) + 1, F.octet_length("block")))
        .withColumn("payload", F.coalesce("referred", "own"))
        .withColumn("sha1", base32_sha1(F.col("payload")))
    )
    whole = F.octet_length("record") == F.octet_length("header") + F.octet_length("block") + 2 * len(_END)
    right = whole & (_stated("WARC-Payload-Digest: sha1:(\\w+)") == F.col("sha1"))
    refers_to = _stated("WARC-Refers-To: <urn:page:(-?\\d+)>")
    page_id = _stated("WARC-Record-ID: <urn:page:(-?\\d+)>")
    return parsed.select(
        F.when(page_id != "", page_id.cast("long")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) != F.col("payload_sha256"), _fail("damaged payload ", "payload_sha256"))
        .when(~right, _fail("header and payload differ: ", "header"))
        .otherwise(F.col("sha1"))
        .alias("payload_digest"),
        _stated("WARC-Type: (\\w+)").alias("record_type"),
        F.when(refers_to != "", refers_to.cast("long")).alias("refers_to"),
        "payload",
        "record",
    )
