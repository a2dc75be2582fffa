"""Web archives (WARC 1.1): write pages as transactions, read archives back as one row per capture.

A transaction is a ``response`` record, the ``request`` that led to it and a
``metadata`` record; the latter two name the first in ``WARC-Concurrent-To``.
A page whose payload another page already holds is written as a ``revisit``,
which names that page's record instead of repeating the payload.

Archives are written and read by Spark's text source, so they can lie wherever
Spark can write.  Each file is one gzip stream, read record by record by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsmith.llm.text import read_table
from recordsmith.session import materialize, new_step_path

# Payloads shorter than this are written again rather than referred to.
LEAST_SHARED_BYTES = 100
MAIN_TYPES = ("response", "revisit", "resource")
_END = "\r\n\r\n"
_NEXT = _END + "WARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str, *parts: Column) -> Column:
    """A record id that is the same whenever the same row is written."""
    digest = F.md5(F.concat_ws("\0", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("\1")) for p in parts]))
    places = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(digest, *p) for p in places]), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record's text: header lines of the values that are not null, and the block."""
    lines = [F.concat(F.lit(name + ": "), value if isinstance(value, Column) else F.lit(value))
             for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed archives below ``path``.

    Null html is an empty payload.  Of pages with equal payloads of
    ``LEAST_SHARED_BYTES`` or more, the one with the smallest page_id (then url;
    nulls last) is the response and the others revisit it.  A null url leaves
    out the target address; of characters that no address may hold, spaces are
    escaped and controls left out.
    Rows that are equal in all three columns are the same record.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    place = F.struct(F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url")
    # Only payloads that several pages hold are kept, and stored, so that the join knows their size.
    shared = materialize(
        rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
        .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url")),
        "shared-payloads")
    rows = rows.join(shared.withColumn("found", F.lit(True)), "digest", "left")
    revisit = F.col("found").isNotNull() & ~(
        F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("url").eqNullSafe(F.col("first_url")))
    target = F.replace(F.regexp_replace("url", r"[\x00-\x1F\x7F]", ""), F.lit(" "), F.lit("%20"))
    main = _record_id("main", F.col("page_id"), F.col("url"), F.col("digest"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": now, "WARC-Target-URI": target}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(_END))
    only = lambda value: F.when(F.col("revisit"), value)
    response = _record({
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": F.col("main"), **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"), "WARC-Profile": only(F.lit(_PROFILE)),
        "WARC-Refers-To": only(_record_id("main", F.col("first_id"), F.col("first_url"), F.col("digest"))),
        "Content-Type": "application/http;msgtype=response",
    }, F.when(F.col("revisit"), http).otherwise(F.concat(http, "html")))
    request = _record({
        "WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("main")), **common,
        "WARC-Concurrent-To": F.col("main"), "Content-Type": "application/http;msgtype=request",
    }, F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(" HTTP/1.1" + _END)))
    metadata = _record({
        "WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("main")), **common,
        "WARC-Concurrent-To": F.col("main"), "Content-Type": "application/warc-fields",
    }, F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.lit("")))
    (rows.withColumn("revisit", revisit).withColumn("main", main)
     .select(F.explode(F.array(request, response, metadata)).alias("record"))
     .write.mode("errorifexists").option("lineSep", _END).option("compression", "gzip").text(path))


_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("complete", pa.bool_())])
_RECORD_SQL = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
               "date string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary, "
               "complete boolean")


def _named(lines: bytes) -> dict[str, str]:
    """``name: value`` lines; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for line in lines.split(b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def _length(headers: dict[str, str]) -> int | None:
    text = headers.get("content-length", "")
    return int(text) if text.isascii() and text.isdigit() else None


def _columns(text: bytes, with_payload: bool) -> dict:
    """Columns of one record, given without the ``WARC/1.`` before its first line."""
    head, _, block = text.partition(b"\r\n\r\n")
    headers = _named(head)
    length = _length(headers)
    complete = length is not None and len(block) >= length
    block = block[:length]
    kind, content = headers.get("warc-type"), headers.get("content-type", "")
    payload, fields = block, {}
    if content.startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = _named(http.partition(b"\r\n")[2])
    elif content.startswith("application/warc-fields"):
        fields = _named(block)
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        size, digest = _length(fields), headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {"record_id": headers.get("warc-record-id"), "record_type": kind,
            "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"), "fields": list(fields.items()),
            "payload_bytes": size, "payload_digest": digest, "payload": payload if with_payload else None,
            "complete": complete}


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzip-compressed archives below ``path``.

    ``fields`` are the HTTP headers, or a metadata record's own fields, by
    lower-case name.  A revisit has the size and digest of the payload it stands
    for.  A payload may hold archive text itself: a record ends where its length
    says.  One that its file cuts short has ``complete`` false and what is there.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, pieces, missing = None, [], 0

        def finished() -> list[dict]:
            text = _NEXT.encode().join(pieces)
            pieces.clear()
            return [_columns(text, with_payload)] if text.strip() else []

        for batch in batches:
            rows = []
            for text, name in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                if name != file:
                    rows += finished()
                    file, text = name, text.removeprefix(b"WARC/1.")
                if pieces:
                    missing -= len(_NEXT) + len(text)
                else:
                    head, _, block = text.partition(b"\r\n\r\n")
                    missing = (_length(_named(head)) or 0) - len(block)
                pieces.append(text)
                if missing <= 0:
                    rows += finished()
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
        if rows := finished():
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    lines = spark.read.option("lineSep", _NEXT).text(path)
    return lines.select(F.col("value").cast("binary"), F.col("_metadata.file_path")).mapInArrow(parse, _RECORD_SQL)


def assemble(records: DataFrame) -> DataFrame:
    """(capture_id, response, request, metadata): one nested row per capture.

    ``capture_id`` is the id of the response, revisit or resource record that
    the others are concurrent to.  A part that no archive holds is null.  A
    record found twice counts once; of several requests or metadata records of a
    capture, the one with the smallest id counts.
    """
    parts = [c for c in records.columns if c != "concurrent_to"]

    def part(name: str, rows: DataFrame, key: str) -> DataFrame:
        return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("capture_id"))
                .agg(F.min_by(F.struct(*parts), "record_id").alias(name)))

    of = lambda *types: records.where(F.col("record_type").isin(*types))
    return (part("response", of(*MAIN_TYPES), "record_id")
            .join(part("request", of("request"), "concurrent_to"), "capture_id", "full")
            .join(part("metadata", of("metadata"), "concurrent_to"), "capture_id", "full"))


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and return what each capture holds or refers to."""
    path = new_step_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page_id = F.col("metadata.fields")["page-id"].cast("long")
    records = materialize(read_records(spark, path, with_payload=False), "archive-records")
    found = materialize(assemble(records).select(
        "capture_id", page_id.alias("page_id"), "response.target_uri", "response.payload_bytes",
        "response.payload_digest", "response.record_type", F.col("response.refers_to").alias("referred")), "captures")
    firsts = found.join(found.select(F.col("referred").alias("capture_id")).distinct(), "capture_id", "left_semi").select(
        F.col("capture_id").alias("referred"), F.col("page_id").alias("refers_to"))
    return found.join(firsts, "referred", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")
