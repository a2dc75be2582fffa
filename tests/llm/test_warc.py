"""Archives written by Spark and read back, against a plain recomputation."""

import gzip
import hashlib

from pyspark.sql import functions as F

from recordsmith.llm import warc

LONG = "<p>" + "word " * 40 + "</p>"
# Invented pages: copies, short and missing payloads, and a page that quotes an archive record.
PAGES = [
    (5, "http://a.example/5", LONG), (3, "http://a.example/3", LONG), (9, "http://a.example/9", LONG),
    (1, "http://a.example/1", "short"), (2, "http://a.example/2", "short"), (4, None, None), (6, "http://a.example/x y\n", ""),
    (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + LONG),
    (8, "http://a.example/8", "é" * 50 + "\r\n\r\n\r\n\r\n"), (None, "http://a.example/0", LONG),
]


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")


def read(spark, tmp_path, rows):
    path = str(tmp_path / "archives")
    warc.write_archives(pages(spark, rows).coalesce(2), path)
    return path, warc.read_records(spark, path)


def test_every_page_comes_back_with_its_transaction(spark, tmp_path):
    _, records = read(spark, tmp_path, PAGES)
    assert records.where("not complete").count() == 0
    captures = warc.assemble(records).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response.*",
        F.col("request.record_type").alias("asked"))
    got = {row.page_id: row for row in captures.collect()}
    assert len(got) == len(PAGES)
    for page_id, url, html in PAGES:
        row, payload = got[page_id], (html or "").encode()
        assert row.asked == "request"
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = html == LONG and page_id != 3
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (got[3].record_id if revisit else None)
        assert bytes(row.payload) == (b"" if revisit else payload)
    assert got[6].target_uri == "http://a.example/x%20y" and got[4].target_uri is None


def test_repeated_rows_are_one_capture_and_no_pages_none(spark, tmp_path):
    _, records = read(spark, tmp_path, [PAGES[0], PAGES[0], PAGES[3], PAGES[3]])
    assert warc.assemble(records).count() == 2
    warc.write_archives(pages(spark, []), str(tmp_path / "none"))
    assert warc.assemble(warc.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_archives_of_other_tools(spark, tmp_path):
    """Records as separate gzip members, a capture without request, a request without response, a cut-off end."""
    def record(kind, number, block, **more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x:{number}>", *[f"{k.replace('_', '-')}: {v}" for k, v in more.items()]]
        return ("WARC/1.0\r\n" + "\r\n".join(lines) + f"\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n").encode()

    members = [record("warcinfo", 0, "software: test"), record("resource", 1, "plain"),
               record("request", 2, "GET /", WARC_Concurrent_To="<urn:x:9>"), record("resource", 3, "cut off here")[:-12]]
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    records = warc.read_records(spark, str(tmp_path / "other"))
    assert [(r.record_type, r.complete) for r in records.orderBy("record_id").collect()] == [
        ("warcinfo", True), ("resource", True), ("request", True), ("resource", False)]
    got = {r.capture_id: r for r in warc.assemble(records).collect()}
    assert set(got) == {"<urn:x:1>", "<urn:x:3>", "<urn:x:9>"}
    assert bytes(got["<urn:x:1>"].response.payload) == b"plain" and got["<urn:x:9>"].response is None
