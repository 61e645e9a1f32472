"""A content-addressed web archive: each payload once, every record's exact header on its own.

An archive is a folder with two Parquet tables. ``payloads`` has each distinct payload once, under
its SHA-256 digest. ``headers`` has one row per record: the exact bytes that stand before the payload
in its WARC record, and the payload's digest. Joining the two gives the records back. Reading checks
every payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base32, as WARC headers write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are 20 bits, which are four base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """WARC header lines; a field whose value is null is left out."""
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields))


def write_archive(pages: DataFrame, path: str, captured_at: str) -> None:
    """Store one record per row of ``pages`` (``page_id``, ``url``, ``html``) in the new folder ``path``.

    The payload is the html in UTF-8; a null html is an empty payload. Of pages with equal payloads
    the one with the largest ``page_id`` is a response and the others are revisits that refer to it.
    Rows that repeat that id are responses too. A null id is smaller than any other; line breaks in
    an url are percent-encoded and a null url leaves out its header line.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    pages.groupBy("address").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    light = pages.select("page_id", "url", "address", F.octet_length("payload").alias("n_bytes"), base32_sha1(F.col("payload")).alias("digest"))
    responses = light.groupBy("address").agg(F.max("page_id").alias("response_id"))
    records = light.join(responses, "address")
    is_response = F.col("page_id").eqNullSafe(F.col("response_id"))
    http = F.concat(F.lit(_HTTP), F.col("n_bytes").cast("string"), F.lit("\r\n\r\n"))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat(_lines(
        ("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        ("WARC-Record-ID", name(F.col("page_id"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(~is_response, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(~is_response, name(F.col("response_id")))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(is_response, F.col("n_bytes")).otherwise(0)).cast("string"))), F.lit("\r\n"), http)
    records.select("page_id", F.encode(header, "UTF-8").alias("header"), "address").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``page_id``, ``record_type``, ``refers_to``, ``header``, ``payload``,
    ``payload_bytes`` and ``payload_digest``.

    The payload is the full one for revisits too. Type and reference are read from the header, size
    and digest from the payload. A payload that does not match its digest is an error.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary"))
    payloads = (spark.read.parquet(f"{path}/payloads").withColumn("payload", intact)
                .withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
                .withColumn("payload_digest", base32_sha1(F.col("payload"))))
    text = F.decode("header", "UTF-8")
    refers_to = F.regexp_extract(text, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    headers = spark.read.parquet(f"{path}/headers").select(
        "page_id", "header", "address", F.regexp_extract(text, r"^WARC/1.1\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        F.when(refers_to != "", refers_to).cast("bigint").alias("refers_to"))
    return headers.join(payloads, "address").select(
        "page_id", "record_type", "refers_to", "header", "payload", "payload_bytes", "payload_digest")


def warc_records(records: DataFrame) -> DataFrame:
    """(page_id, record): each record as it stands in a WARC file; a revisit has no payload there."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))
