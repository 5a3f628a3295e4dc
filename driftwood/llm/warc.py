"""Web archives: writing captures as WARC records, and joining records into captures again.

A capture is a request, its response (or a revisit that refers to an earlier
response with the same payload) and a metadata record. Request and metadata name
the response they belong to in WARC-Concurrent-To.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.storage import stored, table
from driftwood.session import scratch_path

LEAST_REVISIT_BYTES = 1000
BROADCAST_REVISITS = 500_000
RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, date string, digest string, head string, fields map<string,string>, payload_bytes long, payload_sha1 string, payload binary"


def _record_id(*parts: Column) -> Column:
    name = F.regexp_replace(F.md5(F.concat_ws(":", *parts).cast("binary")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), name, F.lit(">"))


def _record(kind: Column, record_id: Column, content_type: str, block: Column, **headers: Column) -> Column:
    """A record as text, without the two line ends after it; headers that are null are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), F.regexp_replace(value, "[\\r\\n]+", " ")) for name, value in headers.items()]
    lines += [F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_captures(pages: DataFrame, path: str) -> None:
    """Write a capture for each row (page_id, url, html) into gzip-compressed WARC files.

    Of rows with equal payloads of 1000 bytes or more, the one with the largest
    page_id is a response and the others revisit it. A null html is an empty payload.
    A row that is there twice is written and read back twice.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = stored(large.join(originals, "digest").where("page_id <> original").distinct(), "revisits")
    # 60 bytes a row; if there are too many of them, both sides are shuffled.
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_REVISITS else revisits
    pages = pages.join(revisits, ["page_id", "digest"], "left")

    own, revisit = _record_id(F.lit("response"), F.col("page_id"), F.col("digest")), F.col("original").isNotNull()
    refers = F.when(revisit, _record_id(F.lit("response"), F.col("original"), F.col("digest")))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    request = F.concat(F.lit("GET "), F.regexp_replace(F.coalesce("url", F.lit("/")), "\\s", "%20"), F.lit(" HTTP/1.1\r\n\r\n"))
    shared = {"Date": date, "Target_URI": F.col("url")}
    records = F.array(
        _record(F.lit("request"), _record_id(F.lit("request"), F.col("page_id"), F.col("digest")), "application/http;msgtype=request", request, Concurrent_To=own, **shared),
        _record(
            F.when(revisit, "revisit").otherwise("response"), own, "application/http;msgtype=response",
            F.concat(head, F.when(revisit, "").otherwise(F.col("html"))),
            Payload_Digest=F.concat(F.lit("sha1:"), "digest"), Refers_To=refers,
            Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), **shared,
        ),
        _record(F.lit("metadata"), _record_id(F.lit("metadata"), F.col("page_id"), F.col("digest")), "application/warc-fields", F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), Concurrent_To=own, **shared),
    )
    # A record ends with two line ends, which the text writer puts after each row.
    pages.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _parse(head: dict[str, str], block: bytes) -> dict:
    kind, fields, first = head.get("warc-type"), {}, ""
    payload = block
    if head.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        first, *lines = top.decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    elif head.get("content-type", "").startswith("application/warc-fields"):
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if line)}
        payload = b""
    names = {"record_id": "warc-record-id", "concurrent_to": "warc-concurrent-to", "refers_to": "warc-refers-to", "uri": "warc-target-uri", "date": "warc-date", "digest": "warc-payload-digest"}
    return {name: head.get(key) for name, key in names.items()} | {
        "type": kind, "head": first, "fields": list(fields.items()), "payload_bytes": len(payload), "payload_sha1": sha1(payload).hexdigest(), "payload": payload,
    }


def _records_of(lines: Iterator[tuple[int, bytes]]) -> Iterator[dict]:
    """Put records together from the lines of one file after another, one record in memory at a time."""
    head, block, missing, file = None, [], 0, None
    for source, line in lines:
        if source != file:
            head, block, missing, file = None, [], 0, source
        if missing > 0:
            block.append(line + b"\n")
            missing -= len(line) + 1
        elif head is None:
            head = {} if line.startswith(b"WARC/") else None
        elif line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        else:
            missing = int(head.get("content-length", 0))
            if missing:
                continue
        if head is not None and missing <= 0 and (block or not line.strip()):
            size = int(head.get("content-length", 0))
            yield _parse(head, b"".join(block)[:size])
            head, block, missing = None, [], 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of gzip-compressed WARC files, whose lines Spark reads in order and as a stream."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["record_id", "type", "concurrent_to", "refers_to", "uri", "date", "digest", "head"]
        schema = pa.schema([(f, pa.string()) for f in fields] + [("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_sha1", pa.string()), ("payload", pa.binary())])
        held, size = [], 0
        for record in _records_of(line for batch in batches for line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            held.append(record)
            size += record["payload_bytes"] + 500
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return lines.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: capture_id, response (its record), requests and metadata (lists of records).

    Records that name no response, or one that isn't there, are left out. Without
    a payload column in ``records``, responses have none either.
    """
    names = ["type", "uri", "date", "head", "fields", "refers_to", "digest", "payload_bytes", "payload_sha1", "payload"]
    response, part = F.struct(*[c for c in names if c in records.columns]), F.struct("record_id", "uri", "date", "head", "fields")
    kinds = {"responses": F.col("type").isin("response", "revisit"), "requests": F.col("type") == "request", "metadata": F.col("type") == "metadata"}
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.collect_list(F.when(chosen, response if name == "responses" else part)).alias(name) for name, chosen in kinds.items()]
    )
    return joined.select("capture_id", F.explode("responses").alias("response"), "requests", "metadata")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages as archives in the shared folder, and list the captures read back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, url. A revisit
    takes its size from the response that it refers to.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "archives")
    write_captures(pages, path)
    captures = stored(
        assemble_captures(read_records(spark, path).drop("payload")).select(
            "capture_id", F.col("metadata")[0]["fields"]["page-id"].cast("long").alias("page_id"), F.col("response.type").alias("record_type"),
            "response.payload_bytes", "response.payload_sha1", F.regexp_replace("response.digest", "^sha1:", "").alias("digest"), "response.refers_to", F.col("response.uri").alias("url"),
        ), "captures",
    )
    originals = captures.where("record_type = 'response'").groupBy(F.col("capture_id").alias("refers_to")).agg(F.min("page_id").alias("original"), F.min("payload_bytes").alias("original_bytes"))
    revisit = F.col("record_type") == "revisit"
    return captures.join(originals, "refers_to", "left").select(
        "page_id", F.when(revisit, F.col("original_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.col("payload_sha1")).alias("payload_digest"), "record_type", F.col("original").alias("refers_to"), "url",
    )


def page_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive round trip of the whole ``pages`` table."""
    return archive_round_trip(table(spark, sf_dir, "pages"))
