import gzip
import hashlib

from tessella.llm.warc import archive_pages, page_id, page_records, register
from tessella.session import new_table_path


def test_pages_round_trip(spark):
    long = "é" * 60
    pages = [(5, "http://a.example/x", long), (2, None, long), (9, "http://b.example/\n y", long), (7, "u", "short"), (8, "u", "short"), (3, "u", None), (4, "u", ""), (1, "u", "a\r\n\r\nWARC/1.1\r\n" * 9), (None, "u", long)]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record_type string")
    records = archive_pages(frame)
    got = {r.page: r for r in records.withColumn("page", page_id("record_id")).withColumn("to", page_id("refers_to")).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        body = (html or "").encode()
        first = html != long or page == 2
        r = got[page]
        assert (r.record_type, r.to) == (("response", None) if first else ("revisit", 2))
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (bytes(r.payload) if r.payload is not None else None) == (body if first else None)
    found = records.where("record_type = 'revisit' and payload_bytes > 0")
    assert found.count() == 3
    assert records.where("target_uri = 'u'").count() == 6


def test_empty_table(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_appended_archives_stay(spark):
    register(spark)
    folder = new_table_path(spark, "warc")
    for page in (1, 2):
        page_records(spark.createDataFrame([(page, "u", "text")], "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    assert sorted(r.record_id for r in spark.read.format("warc").load(folder).collect()) == ["<urn:page:1>", "<urn:page:2>"]


def test_archives_of_other_programs(spark, tmp_path):
    """Records as crawlers write them, plain and gzipped one by one. They are made up for the test."""

    def record(kind, body, content, *more):
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", "warc-date: 2026-01-05T10:00:00Z", *more, f"Content-Type: {content}", f"Content-Length: {len(body)}"])
        return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    page = b"<html>\r\n\r\nhello</html>"
    records = [
        record("warcinfo", b"software: crawler\r\nformat: WARC File Format 1.0\r\n", "application/warc-fields", "WARC-Filename: a.warc.gz"),
        record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "application/http; msgtype=request", "WARC-Target-URI: http://a.example/"),
        record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 999\r\n\r\n" + page, "application/http; msgtype=response", "WARC-Target-URI: http://a.example/", "WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"),
        record("metadata", b"", "application/warc-fields"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert sorted(r.record_type for r in rows) == sorted(["warcinfo", "request", "response", "metadata"] * 2)
    found = [r for r in rows if r.record_type == "response"]
    assert [(bytes(r.payload), r.payload_bytes, r.payload_digest) for r in found] == [(page, len(page), hashlib.sha256(page).hexdigest())] * 2
    assert spark.read.format("warc").option("payload", "false").load(str(tmp_path)).where("record_type = 'request'").count() == 2
