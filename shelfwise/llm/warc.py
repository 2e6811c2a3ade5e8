"""Web archives in WARC format with a two-level capture index.

Archives are gzip files with one member per record.  Spark's text writer lays
the records down, so a failed task leaves no half-written file behind and any
file system that Spark writes works; an empty gzip member stands between two
records, which readers of such files skip.

The index has two levels.  The first is all captures sorted by key (the URL
with its host reversed, then the page id) in compressed blocks of many lines.  The
second is a sparse directory with the first key of every block.  A lookup
searches the directory by bisection, reads one block by its byte range, and
then reads the record by its own byte range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from .files import list_files, open_file, write_binary
from .frames import whole_text

#: Captures in one compressed index block.
BLOCK_LINES = 1000
#: Bytes of an archive that one task reads, about.
READ_BYTES = 4 << 20
#: An empty gzip member.
SEPARATOR = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)

_RECORD_ID = "urn:page:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """The content of the gzip member at a byte range."""
    return zlib.decompress(file.read_at(length, offset), 31)


def members(file: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each member with content, reading the file once from start to end."""
    size, at, start, rest = file.size(), 0, 0, b""
    while start < size:
        unpack, parts, used = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not rest:
                rest = file.read_at(min(chunk, size - at), at)
                at += len(rest)
                if not rest:
                    raise ValueError("the last member of the file is cut off")
            parts.append(unpack.decompress(rest))
            used += len(rest) - len(unpack.unused_data)
            rest = unpack.unused_data
        if content := b"".join(parts):
            yield start, used, content
        start += used


def capture_key(url: str | None, page_id: int | None) -> str:
    """The sort key of a capture: host parts from the right, then the path, then the page id.

    ``http://www.a.example/x`` gives ``example,a,www)/x``; a null URL gives ``)``.
    """
    m = re.match(r"(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#]*)(.*)", url or "", re.DOTALL)
    host = m[1].rsplit("@", 1)[-1].lower()
    name = ",".join(reversed(host.split("."))) + ")" + m[2]
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", name) + f" {-1 if page_id is None else page_id:020d}"


def _header(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def warc_record(page_id, url, payload: bytes, refers_to, refers_url, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (_HTTP % len(payload)).encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}"]
    lines += [f"WARC-Record-ID: <{_RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>")
        if refers_url is not None:
            lines.append(f"WARC-Refers-To-Target-URI: {_header(refers_url)}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record written by ``warc_record``; the digest of a response is computed from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (fields.get(k, "").strip("<>").removeprefix(_RECORD_ID) for k in ("WARC-Record-ID", "WARC-Refers-To"))
    response = fields["WARC-Type"] == "response"
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else said
    if digest != said:
        raise ValueError(f"the payload of page {page} does not have the digest in its header")
    return {
        "page_id": int(page) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers) if refers else None,
    }


def write_archive(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page to WARC files in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id is a response and the others are revisits of it.
    A null html is an empty payload; pages without an id are always responses.
    """
    payload: Column = whole_text(html)
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        payload.alias("html"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    firsts = (
        rows.filter(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_revisit_bytes))
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
        .checkpoint()
    )
    first_urls = rows.select("page_id", "url").join(firsts, F.col("page_id") == F.col("first_id"), "left_semi")
    named = firsts.join(
        first_urls.select(F.col("page_id").alias("first_id"), F.col("url").alias("first_url")).dropDuplicates(["first_id"]),
        "first_id",
        "left",
    )
    revisit = (F.col("first_id") != F.col("page_id")) & (F.octet_length("html") >= min_revisit_bytes)
    records = rows.join(named, "digest", "left").select(
        "page_id",
        "url",
        "html",
        F.when(revisit, F.col("first_id")).alias("refers_to"),
        F.when(revisit, F.col("first_url")).alias("refers_url"),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to", "refers_url")]
            packed = [gzip_member(warc_record(i, u, h.encode(), r, ru, date)) for i, u, h, r, ru in zip(*columns)]
            yield pa.RecordBatch.from_pydict({"member": pa.array(packed, pa.binary())})

    write_binary(records.mapInArrow(build, "member binary"), "member", path, SEPARATOR)


def build_index(spark: SparkSession, archive: str, path: str) -> None:
    """Index the records of ``archive`` in the folder ``path``: sorted blocks, and their directory as a table."""

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(name) as file:
                rows = []
                for offset, length, record in members(file):
                    fields = parse_record(record)
                    rows.append((capture_key(fields["url"], fields["page_id"]), name.rsplit("/", 1)[-1], offset, length))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
                    names=["key", "file", "offset", "length"],
                )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        for batch in batches:
            lines += map(" ".join, zip(*[batch.column(c).cast(pa.string()).to_pylist() for c in ("key", "file", "offset", "length")]))
            full = len(lines) // BLOCK_LINES * BLOCK_LINES
            packed = [gzip_member("\n".join(lines[i : i + BLOCK_LINES]).encode()) for i in range(0, full, BLOCK_LINES)]
            del lines[:full]
            yield pa.RecordBatch.from_pydict({"member": pa.array(packed, pa.binary())})
        if lines:
            yield pa.RecordBatch.from_pydict({"member": pa.array([gzip_member("\n".join(lines).encode())], pa.binary())})

    found = list_files(spark, archive).mapInArrow(captures, "key string, file string, offset long, length long")
    ordered = found.checkpoint().repartitionByRange("key").sortWithinPartitions("key", "file", "offset")
    write_binary(ordered.mapInArrow(blocks, "member binary"), "member", f"{path}/blocks", SEPARATOR)

    def directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(name) as file:
                rows = [(block.split(b"\n", 1)[0].decode(), offset, length) for offset, length, block in members(file)]
            keys = [" ".join(r[0].split(" ")[:2]) for r in rows]
            yield pa.RecordBatch.from_pydict(
                {"file": [name] * len(rows), "first_key": keys, "offset": [r[1] for r in rows], "length": [r[2] for r in rows]}
            )

    blocks_read = list_files(spark, f"{path}/blocks")
    blocks_read.mapInArrow(directory, "file string, first_key string, offset long, length long").write.parquet(f"{path}/directory")


def look_up(spark: SparkSession, index: str, wanted: DataFrame) -> DataFrame:
    """The archive file and byte range of each capture in ``wanted`` (url, page_id); captures not found are left out.

    Keys are sorted over all index files, so a key belongs to the last file
    that begins at or before it; the first keys of the files are few and go to
    every task.  Each task then bisects the directory of one file.
    """
    directory = spark.read.parquet(f"{index}/directory")
    firsts = sorted((r[1], r[0]) for r in directory.groupBy("file").agg(F.min("first_key")).collect())
    names, starts = [f for _, f in firsts], [k for k, _ in firsts]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [capture_key(u and _header(u), i) for u, i in zip(*[batch.column(c).to_pylist() for c in ("url", "page_id")])]
            held = [(names[at - 1], k) for k in keys if (at := bisect_right(starts, k))]
            yield pa.RecordBatch.from_pydict({"file": pa.array([f for f, _ in held], pa.string()), "key": pa.array([k for _, k in held], pa.string())})

    def search(name: tuple, keys: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("first_key", kind="stable")
        first, offsets, lengths = (blocks[c].tolist() for c in ("first_key", "offset", "length"))
        found, last, lines = [], -1, {}
        with open_file(name[0]) as file:
            for key in sorted(set(keys["key"])):
                at = bisect_right(first, key) - 1
                # Records with one key can run over several blocks; the earlier ones then end with that key.
                while at >= 0:
                    if at != last:
                        lines, last = {}, at
                        for line in read_range(file, offsets[at], lengths[at]).decode().split("\n"):
                            k, target = line.rsplit(" ", 3)[0], line.rsplit(" ", 3)[1:]
                            lines.setdefault(k, []).append((target[0], int(target[1]), int(target[2])))
                    found += lines.get(key, [])
                    if first[at] != key:
                        break
                    at -= 1
        return pd.DataFrame(found, columns=["file", "offset", "length"])

    keys = wanted.select(F.col("url").cast("string").alias("url"), F.col("page_id").cast("long").alias("page_id"))
    return (
        keys.mapInArrow(place, "file string, key string")
        .groupBy("file")
        .cogroup(directory.groupBy("file"))
        .applyInPandas(search, "file string, offset long, length long")
    )


RECORD_FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_records(ranges: DataFrame, archive: str) -> DataFrame:
    """Read records by their byte ranges (file, offset, length) and return their fields."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("file"):
                with open_file(f"{archive}/{name}") as file:
                    rows = [parse_record(read_range(file, int(o), int(n))) for o, n in zip(part["offset"], part["length"])]
                frame = pd.DataFrame(rows)
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    stretch = F.floor(F.col("offset") / READ_BYTES)
    total = ranges.sparkSession.read.format("binaryFile").load(archive).agg(F.sum("length")).first()[0] or 0
    dealt = ranges.repartition(total // READ_BYTES + 1, "file", stretch)
    return dealt.sortWithinPartitions("file", "offset").mapInPandas(fetch, RECORD_FIELDS)


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to archives, index them, look every page up in the index and read its record back.

    Returns the fields of each record.  Archives and index stay in new folders
    under the session's shared folder.
    """
    spark = pages.sparkSession
    archive, index = fresh_path(spark, "warc"), fresh_path(spark, "capture-index")
    write_archive(pages, archive, **options)
    build_index(spark, archive, index)
    return read_records(look_up(spark, index, pages), archive)
