"""WARC archives: write crawls, make monolithic ones seekable, read records back.

Some crawlers compress a whole archive as one gzip stream, which can only be
read from its beginning.  ``normalise`` inflates each such stream once, in
chunks, rewrites every record as a gzip member of its own and writes a sidecar
index of offsets; ``read_records`` then starts anywhere in an archive.

Archives live in a shared folder given as a URI (any store that Arrow can
open).  Every task attempt writes under a name of its own, and only the names
that a stored listing returns are read, so a repeated task leaves no doubles.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.text import saved

GZIP = 31                     # zlib's window setting for gzip members
CHUNK = 1 << 20
READ_BYTES = 16 << 20         # compressed bytes that one read task covers
LEAST_SHARED = 1000           # smaller payloads are always stored
URN = "urn:record:"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI."""
    uri = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not (
        folder.startswith("file://")) else folder
    return fs.FileSystem.from_uri(uri)


def with_revisits(pages: DataFrame, key: str, payload: Column,
                  least: int = LEAST_SHARED) -> DataFrame:
    """Add digest, payload_bytes and refers_to, the record that holds an equal payload.

    Of equal payloads of at least ``least`` bytes, the record with the largest
    key is stored and the others refer to it, those with a NULL key too.  If no
    key is known, all are stored.  NULL payloads are empty.
    """
    rows = pages.withColumn("payload", F.encode(F.coalesce(payload, F.lit("")), "UTF-8"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= least).groupBy("digest")
              .agg(F.max(key).alias("_holder"), F.count("*").alias("_n")).where("_n > 1")
              .select("digest", "_holder"))
    refers = F.when(~F.col(key).eqNullSafe(F.col("_holder")), F.col("_holder"))
    return rows.join(shared, "digest", "left").withColumn("refers_to", refers).drop("_holder")


def record(key, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{URN}{'' if key is None else key}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{URN}{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_monolithic(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write key, url, payload, digest, refers_to rows as one gzip stream a task; list the archives."""
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, count, packer = f"{uuid.uuid4().hex}.whole.warc.gz", 0, zlib.compressobj(1, zlib.DEFLATED, GZIP)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(i) for i in range(5))):
                    out.write(packer.compress(record(*(value.as_py() for value in row), date)))
                    count += 1
            out.write(packer.flush())
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

    return saved(records.select("key", "url", "payload", "digest", "refers_to")
                 .mapInArrow(write, "archive string, records long"))


class Inflated:
    """Reads a gzip stream of any number of members once, a chunk at a time."""

    def __init__(self, source) -> None:
        self.source, self.stream, self.held = source, zlib.decompressobj(GZIP), bytearray()

    def _more(self) -> bool:
        data = self.stream.unused_data if self.stream.eof else self.stream.unconsumed_tail
        data = data or self.source.read(CHUNK)
        if not data:
            return False
        if self.stream.eof:
            self.stream = zlib.decompressobj(GZIP)
        self.held += self.stream.decompress(data, CHUNK)
        return True

    def header(self) -> bytes:
        """Up to and with the next empty line; empty at the end of the stream."""
        seen = 0
        while (end := self.held.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.held)
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record's header")
                return b""
        return self._cut(end + 4)

    def _cut(self, size: int) -> bytes:
        part = bytes(self.held[:size])
        del self.held[:size]
        return part

    def body(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in parts."""
        while size:
            if not self.held and not self._more():
                raise ValueError("the archive ends within a record")
            part = self._cut(min(size, len(self.held)))
            size -= len(part)
            yield part


def fields(header: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def rewrite(source, out) -> Iterator[tuple[int, int, str]]:
    """Copy a stream's records to members of their own; yield each one's offset, length and id."""
    inflated, offset = Inflated(source), 0
    while header := inflated.header():
        known = fields(header)
        packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        size = out.write(packer.compress(header)) or 0
        for part in inflated.body(int(known["content-length"]) + 4):
            size += out.write(packer.compress(part)) or 0
        size += out.write(packer.flush()) or 0
        yield offset, size, known["warc-record-id"]
        offset += size


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each listed monolithic archive with a member a record and a sidecar index.

    Returns archive (the new name) and records.  An archive is a unit of work:
    its stream can only be inflated in order.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for whole in batch.column(0).to_pylist():
                name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                with (store.open_input_stream(f"{path}/{whole}", compression=None) as source,
                      store.open_output_stream(f"{path}/{name}", compression=None) as out,
                      store.open_output_stream(f"{path}/{name}.index", compression=None) as index):
                    for offset, length, key in rewrite(source, out):
                        index.write(f"{name}\t{offset}\t{length}\t{key}\n".encode())
                        count += 1
                yield pa.RecordBatch.from_pydict(
                    {"archive": [name], "records": pa.array([count], pa.int64())})

    several = archives.select("archive").repartition(max(1, archives.count()))
    return saved(several.mapInArrow(work, "archive string, records long"))


def read_index(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """archive, offset, length and record id of all records in the listed archives."""
    if archives.isEmpty():
        return spark.createDataFrame([], "archive string, offset long, length long, record string")
    lines = (spark.read.schema("archive string, offset long, length long, record string")
             .csv(f"{folder}/*.index", sep="\t", quote=""))
    return lines.join(archives.select("archive"), "archive", "left_semi")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the indexed records: key, record_type, url, refers_to, payload_bytes, payload_digest.

    Size and SHA-1 of a stored payload are measured from the bytes read; a
    revisit gives those of the payload it refers to.  Tasks read neighbouring
    records of an archive one after the other.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, source = None, None
        for batch in batches:
            out = []
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    name, source = archive, store.open_input_file(f"{path}/{archive}")
                source.seek(offset)
                head, _, block = zlib.decompress(source.read(length), GZIP).partition(b"\r\n\r\n")
                known = fields(head)
                http, _, payload = block[:int(known["content-length"])].partition(b"\r\n\r\n")
                stored = known["warc-type"] == "response"
                out.append({
                    "key": known["warc-record-id"][len(URN) + 1:-1] or None,
                    "record_type": known["warc-type"], "url": known.get("warc-target-uri"),
                    "refers_to": known.get("warc-refers-to", "")[len(URN) + 1:-1] or None,
                    "payload_bytes": len(payload) if stored else int(fields(http)["content-length"]),
                    "payload_digest": hashlib.sha1(payload).hexdigest() if stored
                    else known["warc-payload-digest"].partition(":")[2],
                    "payload": payload if stored and with_payload else None})
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    kinds = pa.schema([("key", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                       ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("payload", pa.binary())])
    stretch = F.floor(F.col("offset") / READ_BYTES)
    return (index.select("archive", "offset", "length").repartition("archive", stretch)
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(read, "key string, record_type string, url string, refers_to string, "
                              "payload_bytes long, payload_digest string, payload binary"))
