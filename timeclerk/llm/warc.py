"""Write pages as WARC archives, and read archives back even where they are damaged.

Archives hold one gzip member per record.  A page with the same payload as an earlier one
becomes a revisit record that refers to it.  The reader checks every record.  After a
failed check it searches for the next place where a valid member or version line begins,
goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 100
# An archive ends once it has this many bytes: its reader holds all of it in memory.
ARCHIVE_BYTES = 64 << 20
ROWS_PER_ARCHIVE = 256
PAGE_URN = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
RECORD_END = b"\r\n\r\n"
RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, is_gap boolean, reason string, "
    "record_type string, headers map<string,string>, payload binary"
)


def _with_first_copies(pages: DataFrame) -> DataFrame:
    """`pages` with digest, size and first_id: the smallest page_id of the pages with the same, long enough payload."""
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", html.alias("html")).withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    firsts = pages.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    return pages.join(firsts.where("n > 1").drop("n"), "digest", "left")


def _member(page: dict, date: str) -> bytes:
    """The gzip member of one record."""
    block = HTTP_HEAD if page["revisits"] else HTTP_HEAD + page["html"]
    headers = {
        "WARC-Type": "revisit" if page["revisits"] else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or ""),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Payload-Length": page["size"],
        "WARC-Refers-To": f"<{PAGE_URN}{page['first_id']}>" if page["revisits"] else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value != "")
    record = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + RECORD_END
    member = zlib.compress(record, 6, 31)
    # The text writer ends every value with a zero byte, which the length field at a member's end
    # supplies. A record too long for that is followed by an empty member.
    return member[:-1] if member[-1] == 0 else member + NO_RECORD


NO_RECORD = zlib.compress(b"", 6, 31)[:-1]


def _values(members: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Members joined into values of about `size` bytes for the text writer, which counts values and not bytes.

    A value k times as long is followed by k - 1 empty members, so that it counts k times.
    """
    held, length = [], 0
    for member in members:
        held.append(member)
        length += len(member) + 1
        if length >= size:
            yield b"\0".join(held)
            yield from [NO_RECORD] * (length // size - 1)
            held, length = [], 0
    if held:
        yield b"\0".join(held)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of `pages` (page_id, url, html) to archives in the new folder `path`.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id
    is written as a response and the others as revisits that refer to it; all other pages
    are responses.  Rows that repeat that smallest id are responses too.  A null html is an
    empty payload, and a page without an id never serves as the one referred to if another
    has one.  Spark's text writer makes the files, so `path` may be in any store it can reach.
    An archive ends at about `archive_bytes`; only its last record can go beyond.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = _with_first_copies(pages).withColumn("revisits", revisits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                members = (_member(page, date) for page in batch.slice(start, 256).to_pylist())
                raw = pa.array(_values(members, archive_bytes // ROWS_PER_ARCHIVE), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(len(raw), *raw.buffers()[1:])], ["value"])

    members = rows.mapInArrow(encode, "value string")
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", ROWS_PER_ARCHIVE).text(path)


def _parse(record: bytes) -> tuple[dict, bytes, int] | str:
    """Headers, payload and length of the record that `record` begins with, or what is wrong with it."""
    head_end = record.find(RECORD_END)
    if not record.startswith(VERSION) or head_end < 0:
        return "no record header"
    lines = record[:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not length.isdecimal() or not length.isascii() or "warc-type" not in headers:
        return "incomplete record header"
    begin, end = head_end + 4, head_end + 4 + int(length)
    if record[end : end + 4] != RECORD_END:
        return "record length is wrong"
    payload = record[begin:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(RECORD_END)[2]
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha256:") and headers["warc-type"] != "revisit" and hashlib.sha256(payload).hexdigest() != digest[7:]:
        return "payload digest is wrong"
    return headers, payload, end + 4


def _plain_record(data: bytes, at: int) -> tuple[dict, bytes, int] | str:
    """The uncompressed record at `at`, as from _parse; no more than this record is copied."""
    end, head_end = len(data), data.find(RECORD_END, at)
    if head_end >= 0:
        for line in data[at:head_end].split(b"\r\n"):
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length" and value.strip().isdigit():
                end = min(end, head_end + 8 + int(value))
    return _parse(data[at:end])


def _records_at(data: bytes, at: int) -> tuple[list[tuple[dict, bytes] | str], int] | str:
    """The plain record or all records of the gzip member at `at`, with its length in the archive, or what is wrong with it.

    Where a part of a member can't be read, the list says why in its place.
    """
    if data[at : at + 3] != GZIP_MAGIC:
        if data[at : at + len(VERSION)] != VERSION:
            return "neither a member nor a version line"
        parsed = _plain_record(data, at)
        return parsed if isinstance(parsed, str) else ([parsed[:2]], parsed[2])
    unpacker = zlib.decompressobj(31)
    parts, position = [], at
    try:
        while not unpacker.eof and position < len(data):
            parts.append(unpacker.decompress(data[position : position + 65_536]))
            position += 65_536
    except zlib.error:
        return "damaged member"
    if not unpacker.eof:
        return "member is cut off"
    length = min(position, len(data)) - len(unpacker.unused_data) - at
    member = b"".join(parts)
    found, position = [], 0
    while position < len(member):
        parsed = _plain_record(member, position)
        if not isinstance(parsed, str):
            found.append(parsed[:2])
            position += parsed[2]
            continue
        if not found or not isinstance(found[-1], str):
            found.append(parsed)
        following = member.find(VERSION, position + 1)
        position = following if following >= 0 else len(member)
    return found[0] if len(found) == 1 and isinstance(found[0], str) else (found, length)


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and the gaps between them, in order."""
    at = 0
    gap, why = None, None
    while at < len(data):
        found = _records_at(data, at)
        if isinstance(found, str):
            if gap is None:
                gap, why = at, found
            following = [p for p in (data.find(GZIP_MAGIC, at + 1), data.find(VERSION, at + 1)) if p >= 0]
            at = min(following, default=len(data))
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "is_gap": True, "reason": why}
            gap = None
        records, length = found
        for one in records:
            if isinstance(one, str):
                yield {"offset": at, "length": length, "is_gap": True, "reason": one}
                continue
            headers, payload = one
            record = {"record_type": headers["warc-type"], "headers": list(headers.items()), "payload": payload}
            yield {"offset": at, "length": length, "is_gap": False, **record}
        at += length
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "is_gap": True, "reason": why}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records and gaps of all archives in the folder `path`.

    Returns archive, offset and length (bytes in the archive), is_gap, reason (of a gap),
    record_type, headers (names in lower case) and payload.  Records may be plain or in
    gzip members; all records of a member have its offset and length.  Each archive is read by one task, which holds it in memory, so archives should
    be of a moderate size.  Empty archives have no rows.
    """
    schema = pa.schema(
        [
            ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("is_gap", pa.bool_()), ("reason", pa.string()),
            ("record_type", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for row in salvage(content.as_py()):
                    rows.append({"archive": name.as_py(), **row})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)


def page_records(records: DataFrame) -> DataFrame:
    """The pages in `records` (from read_archives): page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest are those of the full payload, also for revisits, which don't hold it.
    """

    def page(header: str) -> Column:
        return F.expr(f"try_cast(substring_index(trim(BOTH '<>' FROM headers['{header}']), ':', -1) AS bigint)")

    return records.where("NOT is_gap").select(
        page("warc-record-id").alias("page_id"),
        F.col("headers")["warc-payload-length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        page("warc-refers-to").alias("refers_to"),
    )
