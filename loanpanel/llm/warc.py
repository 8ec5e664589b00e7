"""Web archives: writing pages as WARC records, and reading them back whole.

Long records are written in segments: the first record holds the start of the
block, `continuation` records the rest, each with its number and the record it
continues; the last one states the block's total length. Reading groups the
segments by the record they belong to, puts them in order, checks the length
and undoes the chunked transfer coding of the HTTP message inside.
"""

from __future__ import annotations

import base64
import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm.marks import mark, with_mark
from loanpanel.llm.words import pieces_of
from loanpanel.plans.sinks import scratch_path, stored

VERSION, RECORD_END = b"WARC/1.1", "\r\n\r\n"
#: Most bytes of a block in one record.
SEGMENT_BYTES = 16_384
#: Most bytes in one chunk of the transfer coding.
CHUNK_BYTES = 8_192
#: Records in one archive file; with the segment size this bounds a file, which a task reads whole.
FILE_RECORDS = 2_000
#: Smallest payload that is stored once for all pages that have it.
REVISIT_BYTES = 1_000
#: Most bytes of records that a reading task hands on at once.
BATCH_BYTES = 1 << 20
#: Bits that stand for the ids of revisits; 8 MB at most.
MARKS = 1 << 26
#: All pages carry one date, as the table has none.
DATE = b"2024-01-01T00:00:00Z"

_RECORD = pa.schema(
    [("type", pa.string()), ("id", pa.string()), ("refers_to", pa.string()), ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
)
RECORD = "type string, id string, refers_to string, origin string, number int, total long, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in the chunked transfer coding."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts]) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in the chunked transfer coding; raises ValueError if it is cut short or malformed."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(out)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError(f"chunk at byte {at} does not end where it says")
        out.append(body[at : at + size])
        at += size + 2


def _uri(page: int | None, digest: str = "") -> str:
    return f"<urn:page:{f'none-{digest}' if page is None else page}>"


def _headers(fields: list[tuple[bytes, bytes]], length: int) -> bytes:
    lines = [VERSION, *[b"%b: %b" % f for f in fields], b"Content-Length: %d" % length]
    return b"\r\n".join(lines) + b"\r\n\r\n"


def page_records(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end a record."""
    target = re.sub(rb"[\x00-\x20\x7f]", lambda c: b"%%%02X" % c[0][0], (url or "").encode())
    name = _uri(page, digest).encode()
    about = [(b"WARC-Date", DATE), (b"WARC-Target-URI", target or b"about:blank"), (b"WARC-Payload-Digest", b"sha1:" + base64.b32encode(bytes.fromhex(digest)))]
    http = [(b"Content-Type", b"application/http; msgtype=response")]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to is not None:
        profile = (b"WARC-Profile", b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        yield _headers([(b"WARC-Type", b"revisit"), (b"WARC-Record-ID", name), *about, profile, (b"WARC-Refers-To", _uri(refers_to).encode()), *http], len(head)) + head
        return
    block = head + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = [(b"WARC-Type", b"response"), (b"WARC-Record-ID", name), *about, *http]
    if len(parts) > 1:
        first.append((b"WARC-Segment-Number", b"1"))
    yield _headers(first, len(parts[0])) + parts[0]
    for number, part in enumerate(parts[1:], 2):
        own = [(b"WARC-Type", b"continuation"), (b"WARC-Record-ID", b"%b#%d>" % (name[:-1], number)), *about[:2], (b"WARC-Segment-Origin-ID", name), (b"WARC-Segment-Number", b"%d" % number)]
        if number == len(parts):
            own.append((b"WARC-Segment-Total-Length", b"%d" % len(block)))
        yield _headers(own, len(part)) + part


def with_revisits(pages: DataFrame) -> DataFrame:
    """`pages` (page_id, url, html) with the payload's digest and, for revisits, the page that holds the payload.

    Of equal payloads of at least `REVISIT_BYTES`, the page of largest id holds it.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size")).where(F.col("size") >= REVISIT_BYTES)
    holders = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(known.join(holders, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct(), "revisits")
    # Only pages whose id may be that of a revisit are joined; all others stay where they are.
    number = F.pmod(F.xxhash64("page_id"), F.lit(MARKS))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    rows = with_mark(rows, number, stored(mark(revisits, number), "revisit-marks"), "marked")
    joined = rows.where("marked").drop("marked").join(revisits, "page_id", "left")
    return rows.where("not marked").drop("marked").withColumn("refers_to", F.lit(None).cast("long")).unionByName(joined)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write `pages` (page_id, url, html) as gzipped archive files into the new folder `folder`.

    A null `html` is an empty payload. Each file is one gzip stream. Repeated
    rows are written like others and read back as one page.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in pieces_of(batch["html"]):
                columns = [c.to_pylist() for c in batch.slice(at, len(part)).columns]
                at += len(part)
                out = [r for page, url, html, digest, to in zip(*columns, strict=True) for r in page_records(page, url, html.encode(), digest, to)]
                # Records are bytes; Spark's text writer puts out what a string column holds, unchanged.
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()).view(pa.string())], ["record"])

    lines = with_revisits(pages).select("page_id", "url", "html", "digest", "refers_to").mapInArrow(records, "record string")
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of an archive file, by the lengths that they state."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        first, *lines = data[at:end].split(b"\r\n")
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no record at byte {at}")
        head = {k.strip().lower(): v.strip().decode() for k, _, v in (x.partition(b":") for x in lines)}
        at = end + 4 + int(head[b"content-length"])
        name = head[b"warc-record-id"]
        yield {
            "type": head[b"warc-type"],
            "id": name,
            "refers_to": head.get(b"warc-refers-to"),
            "origin": head.get(b"warc-segment-origin-id", name),
            "number": int(head.get(b"warc-segment-number", 0)),  # 0: not segmented
            "total": int(x) if (x := head.get(b"warc-segment-total-length")) else None,
            "block": data[end + 4 : at],
        }
        at += len(RECORD_END)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive files in `folder`, plain or gzipped, as it stands there."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (x.as_py() for b in batches for x in b[0]):
            rows, size = [], 0
            for row in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                rows.append(row)
                size += len(row["block"])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def _with_segments(records: DataFrame) -> DataFrame:
    """One row per record that is no continuation: id, type, refers_to, its last segment's number, total length and `parts`."""
    first = F.col("type") != "continuation"
    return records.groupBy(F.col("origin").alias("id")).agg(
        F.max(F.when(first, F.col("type"))).alias("type"),
        F.max("refers_to").alias("refers_to"),
        F.max("total").alias("total"),
        F.max("number").alias("last"),
        F.collect_list(F.struct("number", "block")).alias("parts"),
    )


def _is_complete(length: Column) -> Column:
    """Whether all segments are there and add up to the record's length."""
    all_there = (F.size(F.array_distinct("parts.number")) == F.col("last")) & F.col("total").eqNullSafe(length)
    return F.col("type").isNotNull() & ((F.col("last") == 0) | all_there)


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response, with its transfer coding undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def _joined(parts: Column, only_payload: Column) -> Column:
    """A record's segments joined by number: their `length`, and as `data` the block or only its payload, null if that is malformed."""

    @F.arrow_udf("struct<length: long, data: binary>")
    def join(records: pa.Array, only_payload: pa.Array) -> pa.Array:
        length, data = [], []
        for segments, payload in zip(records, only_payload.to_pylist(), strict=True):  # one record at a time is held twice
            by_number = {p["number"]: p["block"] for p in segments.as_py()}
            block = b"".join([by_number[n] for n in sorted(by_number)])
            length.append(len(block))
            try:
                data.append(payload_of(block) if payload else block)
            except ValueError:
                data.append(None)
        return pa.StructArray.from_arrays([pa.array(length, pa.int64()), pa.array(data, pa.binary())], ["length", "data"])

    return join(parts, only_payload)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per record that is no continuation: id, type, refers_to and its whole block.

    `complete` is false where segments are missing or their lengths do not add up.
    A segment that is delivered twice counts once.
    """
    whole = _with_segments(records).withColumn("whole", _joined(F.col("parts"), F.lit(False)))
    return whole.select("id", "type", "refers_to", F.col("whole.data").alias("block"), _is_complete(F.col("whole.length")).alias("complete"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of an archive: page_id, record_type, refers_to (a page_id) and payload (null for revisits).

    Raises an error if a record is incomplete or its payload malformed.
    """
    is_response = F.coalesce(F.col("type") == "response", F.lit(False))
    whole = _with_segments(read_records(spark, folder)).withColumn("whole", _joined(F.col("parts"), is_response))
    sound = _is_complete(F.col("whole.length")) & F.col("whole.data").isNotNull()
    data = F.when(sound, F.col("whole.data")).otherwise(F.raise_error(F.concat(F.lit("incomplete record "), "id")))
    page = {c: F.expr(f"try_cast(regexp_extract({c}, 'urn:page:(-?[0-9]+)>', 1) as long)").alias(n) for c, n in (("id", "page_id"), ("refers_to", "refers_to"))}
    rows = whole.select(page["id"], F.col("type").alias("record_type"), page["refers_to"], data.alias("data"))
    return rows.select("page_id", "record_type", "refers_to", F.when(F.col("record_type") == "response", F.col("data")).alias("payload"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives, read them back, and give each page's payload size, digest and record type."""
    folder = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"), folder)
    payload = F.col("payload")
    read = read_archive(spark, folder).select(
        "page_id", "record_type", "refers_to", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest")
    )
    pages = stored(read, "archived-pages")
    held = pages.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = pages.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(held, "refers_to")
    return pages.where("record_type = 'response'").unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
