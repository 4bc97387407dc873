"""WARC archives of web pages, with one gzip member per record and an offset index.

``write_archives`` writes pages as WARC records in plain compressed files, one
gzip stream each, as many crawlers do.  Such a file can only be read from its
start.  ``normalise_archives`` inflates each stream once, writes every record
as a gzip member of its own and notes offsets and lengths in a sidecar file, so
that ``read_records`` can fetch any record alone.  All of it streams: a task
holds one record at a time.

Archives lie in any file system that ``pyarrow.fs`` opens from its URI, and
every executor must reach it.  File names are new for each attempt of a task,
and only those of finished tasks are passed on, so a lost executor leaves no
half-written archive in use.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import arrow_type, share_package, written

#: Equal payloads of this many bytes or more are stored once.
REVISIT_BYTES = 1000
#: An archive is closed once its records reach this many bytes, since one task reads it.
ARCHIVE_BYTES = 128 << 20
PAGE_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, record_id string, whole boolean"
RECORDS = ("record_id string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
#: Bytes of archives that one task reads.
READ_BYTES = 128 << 20
_CHUNK = 1 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record (headers without the payload) where ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"{PAGE_ID}{'' if page_id is None else page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'\s', '%20', url) if url else name}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, in pieces."""
    gunzip = zlib.decompressobj(31)
    while chunk := stream.read(_CHUNK):
        while chunk:
            yield gunzip.decompress(chunk)
            chunk = gunzip.unused_data
            if gunzip.eof:
                gunzip = zlib.decompressobj(31)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bool]]:
    """The WARC records of a stream, each with whether it is whole: the last may be cut off by the end of the file."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while len(held) >= max(need, 1):
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(headers(bytes(held[:end]))["content-length"])
            if len(held) >= need:
                yield bytes(held[:need]), True
                del held[:need]
                need = 0
    if held.strip():
        yield bytes(held), False


def payload_digest(field: str) -> str:
    """A digest as WARC headers give it, with SHA-1 brought from base 32 to hexadecimal digits."""
    digits = field.removeprefix("sha1:")
    return base64.b32decode(digits).hex() if field.startswith("sha1:") and len(digits) == 32 else digits


def page_number(record_id: str | None) -> int | None:
    """The page id in the id of a record that ``write_archives`` wrote; null for any other."""
    digits = (record_id or "").strip("<>").removeprefix(PAGE_ID)
    return int(digits) if digits.isdecimal() else None


def _payload_key(page_id: str, html: str) -> list[Column]:
    """What tells payloads apart: ``page_id``, ``digest`` and ``size``."""
    return [F.col(page_id).cast("long").alias("page_id"), F.sha1(F.encode(F.col(html), "UTF-8")).alias("digest"),
            F.octet_length(html).alias("size")]


def revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """``page_id``, ``digest``, ``size`` and ``refers_to`` of payloads that a page with a larger id has too.

    A page id may have several payloads, each judged on its own.  Pages without
    an id are never revisits, nor are payloads under ``REVISIT_BYTES``.
    """
    sums = pages.select(*_payload_key(page_id, html))
    sums = sums.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    last = (sums.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    return sums.join(last, ["digest", "size"]).where("page_id <> refers_to").select(
        "page_id", "digest", "size", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per page to gzip files under ``folder`` and return their paths, ``archive``.

    A null page counts as empty.  Rows that repeat a page id are all written.
    """
    share_package()
    known = written(revisits(pages, page_id, html), "revisits")
    rows = pages.select(*_payload_key(page_id, html), F.col(url).alias("url"), F.col(html).alias("html"))
    rows = rows.join(known, ["page_id", "digest", "size"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        out = name = None
        size = 0
        for batch in batches:
            for page, address, body, target in zip(*batch.columns):
                if out is None:
                    name, size, gzip = f"pages-{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(1, zlib.DEFLATED, 31)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(page.as_py(), address.as_py(), (body.as_py() or "").encode(), target.as_py(), date)
                out.write(gzip.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return written(rows.mapInArrow(write, "archive string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC gzip files with one member per record under ``folder`` and return the index of all records.

    Beside each new file ``x.warc.gz`` lies ``x.warc.gz.idx`` with a line per
    record: offset, length and record id, separated by tabs.  The returned rows
    hold the same, with the path of the archive and ``whole``, which is false
    for a record that the end of its file cut off.
    """
    share_package()
    schema = pa.schema(list(arrow_type(INDEX)))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _opened(folder)
        target.create_dir(root, recursive=True)
        for source in (path.as_py() for batch in batches for path in batch.column(0)):
            system, path = _opened(source)
            name = f"records-{uuid.uuid4().hex}.warc.gz"
            index, offset = [], 0
            with (system.open_input_stream(path, compression=None) as stream,
                  target.open_output_stream(f"{root}/{name}", compression=None) as out):
                for record, whole in split_records(inflated(stream)):
                    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = gzip.compress(record) + gzip.flush()
                    out.write(member)
                    record_id = headers(record[:record.find(b"\r\n\r\n")]).get("warc-record-id")
                    index.append((offset, len(member), record_id, whole))
                    offset += len(member)
            with target.open_output_stream(f"{root}/{name}.idx", compression=None) as side:
                side.write("".join(f"{at}\t{size}\t{record_id}\n" for at, size, record_id, _ in index).encode())
            if index:
                offsets, lengths, ids, whole = zip(*index)
                yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"] * len(index)), pa.array(offsets),
                                                  pa.array(lengths), pa.array(ids, pa.string()), pa.array(whole)],
                                                 schema=schema)

    files = archives.select("archive")
    spread = files.repartitionByRange(max(1, files.count()), "archive")
    return written(spread.mapInArrow(rewrite, INDEX), "archive_index")


def read_records(index: DataFrame) -> DataFrame:
    """The whole records an index names, each fetched by its offset: see ``RECORDS``.

    Archives from elsewhere are read as well; their records have no
    ``page_id``.  Size and digest of a response are those of the payload read;
    a revisit gives the ones noted for the payload it refers to, and a null
    payload.  The payload of a record without HTTP headers is its whole block.
    """
    share_package()
    schema = pa.schema(list(arrow_type(RECORDS)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for archive, offset, length in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            if archive != path:
                system, inner = _opened(archive)
                path, file = archive, system.open_input_file(inner)
            head, _, block = zlib.decompress(file.read_at(length, offset), 31).partition(b"\r\n\r\n")
            fields, http, payload = headers(head), b"", block[:-4]
            if fields.get("content-type", "").startswith("application/http"):
                http, _, payload = payload.partition(b"\r\n\r\n")
            kind, record_id = fields.get("warc-type"), fields.get("warc-record-id")
            if kind == "revisit":
                size = headers(http).get("content-length")
                size, digest, payload = size and int(size), payload_digest(fields.get("warc-payload-digest", "")), None
            else:
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            yield pa.RecordBatch.from_pylist([{
                "record_id": record_id, "page_id": page_number(record_id), "url": fields.get("warc-target-uri"),
                "record_type": kind, "refers_to": page_number(fields.get("warc-refers-to")), "payload_bytes": size,
                "payload_digest": digest, "payload": payload}], schema)

    rows = index.where("whole").select("archive", "offset", "length")
    parts = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                (rows.agg(F.sum("length")).first()[0] or 0) // READ_BYTES)
    spread = rows.repartitionByRange(parts, "archive", "offset").sortWithinPartitions("archive", "offset")
    return spread.mapInArrow(read, RECORDS)
