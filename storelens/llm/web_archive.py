"""Web pages as WARC records in ZIP-packaged archives, and a reader that fetches records by byte range.

An archive is a ZIP file with two stored (not compressed) members: ``archive/data.warc.gz``, one gzip
member per record, and ``indexes/index.cdxj``, a line per record with its offset and length. Because the
members are stored, a record's bytes sit at a known place of the ZIP file: the reader parses the central
directory (ZIP64 fields included), finds the members, reads the index and then only the ranges it needs.
Nothing is unpacked to disk.

Tasks write archives in the cluster's shared folder, each under a name of its own attempt, and report them
in a manifest table. A task that is run again writes new files; only those of the attempt that succeeded
are in the manifest.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.text import table
from storelens.storage import RoundTables

LEAST_REVISITED = 100
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 4 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LOCAL_HEADER = struct.Struct("<4s5H3I2H")
CENTRAL_HEADER = struct.Struct("<4s6H3I5H2I")
END = struct.Struct("<4s4H2IH")
END_64 = struct.Struct("<4sQ2H2I4Q")
LOCATOR_64 = struct.Struct("<4sIQI")
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF


class ArchiveError(ValueError):
    """An archive that cannot be read as it should be."""


def pack(members: list[tuple[str, bytes]], zip64: bool = False) -> list[bytes]:
    """The parts of a ZIP file with all members stored. ZIP64 fields are used when sizes need them, or always."""
    parts, central, at = [], [], 0
    for name, data in members:
        crc, size, path = zlib.crc32(data), len(data), name.encode()
        wide = zip64 or size >= FULL_32 or at >= FULL_32
        shown, place, version = (FULL_32, FULL_32, 45) if wide else (size, at, 20)
        extra = struct.pack("<2H2Q", 1, 16, size, size) if wide else b""
        head = LOCAL_HEADER.pack(b"PK\x03\x04", version, 0x800, 0, 0, 0x21, crc, shown, shown, len(path), len(extra)) + path + extra
        extra = struct.pack("<2H3Q", 1, 24, size, size, at) if wide else b""
        central.append(
            CENTRAL_HEADER.pack(b"PK\x01\x02", version, version, 0x800, 0, 0, 0x21, crc, shown, shown, len(path), len(extra), 0, 0, 0, 0, place)
            + path
            + extra
        )
        parts += [head, data]
        at += len(head) + size
    directory = b"".join(central)
    wide = zip64 or at >= FULL_32 or len(members) >= FULL_16
    if wide:
        n = len(members)
        end = END_64.pack(b"PK\x06\x06", END_64.size - 12, 45, 45, 0, 0, n, n, len(directory), at)
        directory += end + LOCATOR_64.pack(b"PK\x06\x07", 0, at + len(directory), 1)
    counts = (FULL_16, FULL_16, FULL_32, FULL_32) if wide else (len(members), len(members), len(directory), at)
    return [*parts, directory, END.pack(b"PK\x05\x06", 0, 0, *counts, 0)]


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace the size, compressed size and offset that are too large for 32 bits by those of the ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == FULL_32 else v for v in values]
        at += 4 + size
    return values


def locate(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's data begins in a ZIP file, and its length. Reads only directories and headers."""
    size = file.size()
    tail_at = max(0, size - END.size - LONGEST_COMMENT - LOCATOR_64.size)
    tail = file.read_at(size - tail_at, tail_at)
    found = tail.rfind(b"PK\x05\x06")
    if found < 0:
        raise ArchiveError("no end of central directory")
    *_, length, start, _ = END.unpack_from(tail, found)
    if tail[found - LOCATOR_64.size : found].startswith(b"PK\x06\x07"):
        _, _, end_at, _ = LOCATOR_64.unpack_from(tail, found - LOCATOR_64.size)
        *_, length, start = END_64.unpack(file.read_at(END_64.size, end_at))
    directory, members, at = file.read_at(length, start), {}, 0
    while at + CENTRAL_HEADER.size <= length and directory[at : at + 4] == b"PK\x01\x02":
        _, _, _, _, method, _, _, _, packed, full, names, extras, comments, _, _, _, place = CENTRAL_HEADER.unpack_from(directory, at)
        at += CENTRAL_HEADER.size
        name = directory[at : at + names].decode("utf-8", "replace")
        full, packed, place = _wide(directory[at + names : at + names + extras], [full, packed, place])
        at += names + extras + comments
        if method == 0:
            *_, names, extras = LOCAL_HEADER.unpack(file.read_at(LOCAL_HEADER.size, place))
            members[name] = (place + LOCAL_HEADER.size + names + extras, full)
    return members


def _record(row: dict, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit has the HTTP headers of its page, but no payload."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else (row["html"] or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id(row['page_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
    }
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_id(row['refers_to'])}>"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + http + payload + b"\r\n\r\n") + packer.flush()


#: In place of a page's number where it has none; numbers have 64 bits.
NO_ID = 1 << 64


def record_id(page_id: int | None) -> str:
    """A record name that holds the page's number."""
    return uuid.UUID(int=NO_ID if page_id is None else page_id & (2**64 - 1)).urn


def _page_of(name: str) -> int | None:
    value = uuid.UUID(name.strip("<>")).int
    return None if value == NO_ID else value - 2**64 if value >> 63 else value


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line), rest


def parse_record(data: bytes) -> dict:
    """A record's page, type and payload; the payload of a response is checked against its digest."""
    head, rest = _headers(data)
    http, payload = _headers(rest[: int(head["Content-Length"])])
    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = head["WARC-Type"] == "revisit"
    if not revisit and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != int(http["Content-Length"])):
        raise ArchiveError(f"record {head['WARC-Record-ID']} does not have the payload it names")
    return {
        "page_id": _page_of(head["WARC-Record-ID"]),
        "url": head["WARC-Target-URI"],
        "payload_bytes": int(http["Content-Length"]),
        "payload_digest": digest,
        "record_type": head["WARC-Type"],
        "refers_to": _page_of(head["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def _open_store(root: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a Hadoop address. Hadoop writes local paths with one slash and names its S3 clients ``s3a`` or ``s3n``."""
    root = root.replace("file:/", "file:///", 1) if root.startswith("file:/") and not root.startswith("file://") else root
    root = "s3" + root[3:] if root.startswith(("s3a:", "s3n:")) else root
    return arrow_fs.FileSystem.from_uri(root)


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """``page_id, payload_digest, refers_to`` of pages whose payload a page with a smaller id has too."""
    large = pages.where(F.col("payload_bytes") >= least).select("page_id", "payload_digest")
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return large.join(first, "payload_digest").where(F.col("page_id") > F.col("refers_to")).distinct()


def write_archives(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES, zip64: bool = False
) -> DataFrame:
    """Write a record per page and return the manifest ``path, records, bytes`` of the archives.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id keeps the payload
    and the others refer to it. NULL html is an empty payload. Ids must be 64-bit integers; a page whose id is NULL
    keeps its payload and reads back with a NULL id. Repeated rows give repeated records. An archive is closed once its records reach ``archive_bytes``.
    """
    tables = RoundTables(pages.sparkSession, "web-archives")
    body = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
        F.octet_length(body).alias("payload_bytes"),
        F.sha2(body, 256).alias("payload_digest"),
    )
    revisits = tables.keep_fixed(_revisits(rows, LEAST_REVISITED), "revisits")
    records = rows.join(revisits, ["page_id", "payload_digest"], "left")
    root, date = f"{tables.root}/files", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open_store(root)
        attempt, done = TaskContext.get().taskAttemptId(), []
        held, lines, size = [], [], 0

        def close() -> None:
            nonlocal held, lines, size
            path = f"{folder}/pages-{attempt}-{len(done):05d}.wacz"
            store.create_dir(folder, recursive=True)
            with store.open_output_stream(path) as out:
                for part in pack([(DATA, b"".join(held)), (INDEX, "".join(lines).encode())], zip64):
                    out.write(part)
            done.append((f"{root}/{path.rsplit('/', 1)[1]}", len(lines), size))
            held, lines, size = [], [], 0

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                record = _record(row, date)
                place = {"offset": size, "length": len(record), "digest": row["payload_digest"]}
                lines.append(f"{record_id(row['page_id'])} {json.dumps(place)}\n")
                held.append(record)
                size += len(record)
                if size >= archive_bytes:
                    close()
        if lines:
            close()
        columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["path", "records", "bytes"])

    return tables.keep_fixed(records.mapInArrow(run, "path string, records long, bytes long"), "manifest")


RECORD_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload", pa.binary()),
]
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def ranges(entries: list[tuple[int, int]], most: int = READ_BYTES) -> Iterator[list[tuple[int, int]]]:
    """Group neighbouring (offset, length) entries into reads of at most ``most`` bytes, or of one longer record."""
    group: list[tuple[int, int]] = []
    for offset, length in sorted(entries):
        if group and (offset != sum(group[-1]) or offset + length - group[0][0] > most):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, read by byte range; ``payload`` is NULL for revisits.

    Without ``with_payload`` payloads are still read and checked, but not returned.
    """
    archives = max(1, manifest.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = _open_store(path)
            with store.open_input_file(name) as file:
                members = locate(file)
                if DATA not in members or INDEX not in members:
                    raise ArchiveError(f"{path} lacks its records or their index")
                (data_at, _), (index_at, index_size) = members[DATA], members[INDEX]
                places = [json.loads(line.split(" ", 1)[1]) for line in file.read_at(index_size, index_at).decode().splitlines()]
                for group in ranges([(p["offset"], p["length"]) for p in places]):
                    start = group[0][0]
                    block = file.read_at(sum(group[-1]) - start, data_at + start)
                    found = [parse_record(zlib.decompress(block[o - start : o - start + n], 31)) for o, n in group]
                    if not with_payload:
                        for record in found:
                            record["payload"] = None
                    yield pa.RecordBatch.from_pylist(found, pa.schema(RECORD_FIELDS))

    return manifest.select("path").repartition(min(archives, 10_000), "path").mapInArrow(run, RECORD_SCHEMA)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page and list the records as they are read back."""
    manifest = write_archives(table(spark, data_dir, "pages"))
    return read_archives(manifest, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
