import base64
import hashlib

import pytest

from reviewscope.llm.web_archive import read_archive, warc_records, write_archive

PAGES = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (5, None, "<p>é</p>"), (5, None, "<p>é</p>"),
         (3, "http://c/\r\nWARC-Type: fake", ""), (4, "http://d/", None), (None, "http://e/", ""), (None, "http://f/", "only"),
         (6, "http://g/", "\r\n\r\nWARC/1.1\r\n" * 3), (7, "http://h/", "x" * 2_000_000)]


def parse(record):
    """Header fields and block of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert version == "WARC/1.1" and rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


def test_records_come_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    write_archive(pages, f"{scratch}/archive", "2024-05-01T00:00:00Z")
    records = read_archive(spark, f"{scratch}/archive")
    found = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records.collect())
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        most = max((p or 0 for p, _, other in PAGES if (other or "") == (html or "")))
        want.append((page_id or 0, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     *(("response", None) if (page_id or 0) == most else ("revisit", most))))
    assert found == sorted(want, key=lambda r: r[:4])
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 5
    html = {p: (h or "").encode() for p, _, h in PAGES}
    for r in warc_records(records.where("page_id is not null")).collect():
        fields, block = parse(bytes(r.record))
        headers, _, payload = block.partition(b"\r\n\r\n")
        assert headers.startswith(b"HTTP/1.1 200 OK")
        assert payload == (html[r.page_id] if fields["WARC-Type"] == "response" else b"")


def test_damaged_payload_is_an_error(spark, scratch):
    write_archive(spark.createDataFrame([(1, "u", "text")], "page_id bigint, url string, html string"), f"{scratch}/a", "2024-05-01T00:00:00Z")
    damaged = spark.read.parquet(f"{scratch}/a/payloads").selectExpr("address", "cast('other' as binary) as payload")
    damaged.write.parquet(f"{scratch}/b/payloads")
    spark.read.parquet(f"{scratch}/a/headers").write.parquet(f"{scratch}/b/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch}/b").collect()


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/e", "2024-05-01T00:00:00Z")
    assert read_archive(spark, f"{scratch}/e").count() == 0
