"""Web archives: writing pages as WARC records and reading archives back, damaged ones too.

Archives have the ``.warc.gz`` format with one gzip member per record. Spark's own file
committer writes them to any file system it knows, so a task that is run
again leaves no second copy; it also names them, so they end in ``.txt``. The reader checks each record; after a failed check
it searches for the next member or version line that starts a valid
record, goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.session import scratch_path

# The last byte of a gzip member is the high byte of its data's length: zero
# below 16 MiB. Longer records are written as several members.
MEMBER_BYTES = (1 << 24) - 1
MEMBER_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
RECORDS_PER_FILE = 5000
# Spark reads whole files of up to 2 GiB, so long records go to files of their own, with fewer in each.
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 16

RECORDS = ("archive string, offset long, length long, kind string, record_type string, record_id string, "
           "refers_to string, target string, payload_bytes long, payload_digest string, payload binary, problem string")
RECORDS_ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                           for name, kind in (part.split() for part in RECORDS.split(", "))])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, target: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record. A revisit has the HTTP header only, which still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
             f"Content-Length: {len(block)}"]
    if target is not None:
        lines.append(f"WARC-Target-URI: {quote(target, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(record: bytes) -> bytes:
    return b"".join(gzip.compress(record[i:i + MEMBER_BYTES], 6, mtime=0) for i in range(0, len(record), MEMBER_BYTES))


def headers_of(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int] | None:
    """The record that starts at ``at`` and where it ends; None if it isn't whole and true to its digests."""
    start = VERSION_LINE.match(data, at)
    ends = re.compile(rb"\r?\n\r?\n").search(data, at) if start else None
    if not ends:
        return None
    head = headers_of(data[at:ends.start()])
    length = head.get("content-length", "")
    end = ends.end() + int(length) if length.isdecimal() else -1
    tail = re.compile(rb"\r?\n\r?\n").match(data, end) if 0 <= end <= len(data) else None
    if not tail:
        return None
    block = data[ends.end():end]
    if head.get("warc-block-digest", f"sha1:{sha1_base32(block)}") != f"sha1:{sha1_base32(block)}":
        return None
    http, blank, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = head.get("warc-type") == "revisit"
    size = headers_of(http).get("content-length", "") if revisit else str(len(payload))
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or (None if revisit else sha1_base32(payload))
    if not revisit and digest != sha1_base32(payload):
        return None
    bare = lambda name: head[name].strip("<>") if name in head else None
    return {"record_type": head.get("warc-type"), "record_id": bare("warc-record-id"), "refers_to": bare("warc-refers-to"),
            "target": head.get("warc-target-uri"), "payload_bytes": int(size) if size.isdecimal() else None,
            "payload_digest": digest, "payload": None if revisit else payload}, tail.end()


def read_member(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record in the gzip members from ``at`` on, and where they end; None if there is no valid one."""
    record = b""
    while data.startswith(MEMBER_START, at):
        unpack, parts = zlib.decompressobj(31), [record]
        try:
            # In slices, as the unpacker copies whatever it is given beyond the member's end.
            while not unpack.eof and at < len(data):
                parts.append(unpack.decompress(data[at:at + READ_BYTES]))
                at = min(at + READ_BYTES, len(data))
        except zlib.error:
            return None
        record = b"".join(parts)
        if not unpack.eof or not VERSION_LINE.match(record):
            return None
        at -= len(unpack.unused_data)
        if (found := parse_record(record)) and found[1] == len(record):
            return found[0], at
        if len(record) % MEMBER_BYTES:
            return None
    return None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """(offset, length, record) for each valid record, and (offset, length, None) for each gap between them."""
    at = gap = 0
    while at < len(data):
        found = read_member(data, at) if data.startswith(MEMBER_START, at) else parse_record(data, at)
        if found:
            if gap < at:
                yield gap, at - gap, None
            yield at, found[1] - at, found[0]
            at = gap = found[1]
            continue
        member, line = data.find(MEMBER_START, at + 1), VERSION_LINE.search(data, at + 1)
        at = min([x for x in (member, line.start() if line else -1) if x >= 0], default=len(data))
    if gap < len(data):
        yield gap, len(data) - gap, None


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write rows of (record_id, target, payload, refers_to) as archives under ``path``, beside those already there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name) for name in ("record_id", "target", "payload", "refers_to")))
            packed = [members(record_bytes(i.as_py(), t.as_py(), p.as_py() or b"", r.as_py())) for i, t, p, r in rows]
            # The file writer puts the members' last byte, always zero, back as the end of the line.
            yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in packed], pa.binary())], ["member"])

    rows = pages.select("record_id", "target", F.col("payload").cast("binary").alias("payload"), "refers_to")
    size = F.coalesce(F.octet_length("payload"), F.lit(0))
    short = size <= FILE_BYTES // records_per_file
    longest = rows.where(~short).agg(F.max(size)).first()[0]
    groups = [(rows.where(short), records_per_file)]
    if longest:
        groups.append((rows.where(~short), max(1, FILE_BYTES // longest)))
    for group, per_file in groups:
        (group.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
         .write.mode("append").option("lineSep", "\0").option("maxRecordsPerFile", per_file).text(path))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the archives under ``path``; ``kind`` is ``record`` or ``gap``.

    An empty file has no rows. A gap's row tells its bytes, offset and length.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for offset, length, record in salvage(content.as_py()):
                    row = {"archive": archive, "offset": offset, "length": length, "kind": "record" if record else "gap",
                           "problem": None if record else "no valid record in these bytes", **(record or {})}
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) == 2000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_ARROW)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS_ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, at_least: int = 0) -> DataFrame:
    """Rows to archive: of equal payloads, the smallest id is written in full and the others refer to it.

    Null payloads are empty ones. Of repeated rows one is written in full; rows without an id come last.
    """
    tagged = materialize(pages.select(F.col(id_col).alias("page"), F.col("url").alias("target"), F.col(payload_col).alias("text"),
                                      F.monotonically_increasing_id().alias("_row_id")), "pages")
    payload = F.coalesce("text", F.lit("")).cast("binary")
    name = lambda page, row: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row)
    keys = tagged.select("_row_id", "page", F.sha2(payload, 256).alias("digest"),
                         (F.octet_length(payload) >= at_least).alias("shared")).where("shared")
    first = materialize(keys.groupBy("digest").agg(
        F.min(F.struct(F.col("page").isNull().alias("no_id"), "page", "_row_id")).alias("first"),
        F.count(F.lit(1)).alias("n")).where("n > 1"), "first-payloads")
    revisits = keys.join(first, "digest").where(F.col("_row_id") != F.col("first._row_id")).select(
        "_row_id", name(F.col("first.page"), F.col("first._row_id")).alias("refers_to"))
    return tagged.join(revisits, "_row_id", "left").select(
        name(F.col("page"), F.col("_row_id")).alias("record_id"), "target", payload.alias("payload"), "refers_to")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives and read back: its payload's length and digest, and what it refers to."""
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    path = scratch_path(spark, "archives")
    write_archives(with_revisits(pages, "page_id", "html"), path)
    page_of = lambda name: F.try_element_at(F.split(name, ":"), F.lit(3)).try_cast("long")
    return read_archives(spark, path, with_payload=False).where("kind = 'record'").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"))
