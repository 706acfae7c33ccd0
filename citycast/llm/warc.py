"""Web archives as seekable Zstandard bundles.

Records are grouped into independent frames of about a megabyte, so any record
is read by decompressing its frame alone. Each bundle ends with a seek table of
its frames in the Zstandard seekable format, which ordinary decompressors skip.
The index maps each record to its bundle, frame and place in the frame.

Pages with equal payloads are stored once: the one with the largest id is a
response record, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycast.llm.store import stored
from citycast.session import new_work_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 1000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id long, bundle string, frame int, frame_at long, frame_bytes long, at long, bytes long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a URI or a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_bytes(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of record ``refers_to`` with headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record made by :func:`record_bytes`; ``payload`` is None for revisits."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers = fields.get("WARC-Refers-To")
    number = lambda urn: int(n) if (n := urn[len("<urn:page:"):-1]) else None
    return {"record_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"), "refers_to": number(refers) if refers else None,
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][len("sha1:"):]).hex(),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if fields["WARC-Type"] == "response" else None}


class BundleWriter:
    """Writes records into one bundle file; ``close`` adds the seek table and returns index rows."""

    def __init__(self, folder: str):
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = system.open_output_stream(f"{root}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.rows: list[tuple] = []
        self.pending: list[tuple[int, bytes]] = []
        self.size = self.written = 0

    def add(self, record_id: int, record: bytes) -> None:
        self.pending.append((record_id, record))
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if not self.pending:
            return
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, r in self.pending))
        at = 0
        for record_id, record in self.pending:
            self.rows.append((record_id, self.name, len(self.frames), self.written, len(packed), at, len(record)))
            at += len(record)
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.pending, self.size = [], 0

    def close(self) -> list[tuple]:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return self.rows


def seek_table(bundle: pa.NativeFile) -> list[tuple[int, int, int]]:
    """Each frame's place, packed size and full size, read from the end of an open bundle."""
    size = bundle.size()
    bundle.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    bundle.seek(size - 9 - 8 * count)
    sizes, at, out = struct.iter_unpack("<II", bundle.read(8 * count)), 0, []
    for packed, full in sizes:
        out.append((at, packed, full))
        at += packed
    return out


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` into bundles under ``folder`` and return the index.

    Ids are whole numbers; a null id is written as an empty one. A null page is an empty payload; a null
    url is left out. ``date`` is when the pages were fetched, such as 2026-06-01T00:00:00Z; by default it is
    the time of this call. Payloads of at least ``min_revisit_bytes`` are compared by SHA-256;
    rows that repeat the largest id of their group are all responses.
    Each attempt of a task writes files of its own and only finished attempts
    enter the index, so retried tasks leave no wrong records.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= min_revisit_bytes, F.sha2("html", 256))
    groups = stored(rows.select("id", digest.alias("same")).filter("same is not null").groupBy("same")
                    .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
                    .select("same", "kept"), "page_copies")
    linked = (rows.withColumn("digest", digest).join(groups, F.col("digest") == F.col("same"), "left")
              .select("id", "url", "html", F.when(~F.col("kept").eqNullSafe(F.col("id")), F.col("kept")).alias("refers_to")))

    def write(batches):
        writer, rows = None, []
        for batch in batches:
            for page in zip(*(batch.column(i) for i in range(4))):
                record_id, url, html, refers_to = (x.as_py() for x in page)
                writer = writer or BundleWriter(folder)
                writer.add(record_id, record_bytes(record_id, url, html.encode("utf-8", "surrogatepass"), refers_to, date))
                if writer.written >= BUNDLE_BYTES:
                    yield _index_rows(writer.close())
                    writer = None
        if writer:
            yield _index_rows(writer.close())

    return stored(linked.mapInArrow(write, INDEX), "archive_index")


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in INDEX.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[x.split()[1]] for x in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _record_places(frame: bytes):
    """Id, place and length of each record of an unpacked frame."""
    at = 0
    while at < len(frame):
        head = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in frame[at:head].split(b"\r\n")[1:])
        end = head + 4 + int(fields[b"Content-Length"]) + 4
        number = fields[b"WARC-Record-ID"][len("<urn:page:"):-1]
        yield int(number) if number else None, at, end - at
        at = end


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The index of an archive whose own index is lost, made anew from the bundles' seek tables.

    It lists every closed bundle of the folder, so records of a task that was repeated
    after closing a bundle are listed twice. A bundle that was never closed fails the job.
    """
    def find(batches):
        system, root = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{root}/{name}") as f:
                    for number, (start, packed, _) in enumerate(seek_table(f)):
                        f.seek(start)
                        frame = zstandard.ZstdDecompressor().decompress(f.read(packed))
                        yield _index_rows([(i, name, number, start, packed, at, n) for i, at, n in _record_places(frame)])

    bundles = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return bundles.select(F.element_at(F.split("path", "/"), -1)).mapInArrow(find, INDEX)


def read_archive(index: DataFrame, folder: str, task_bytes: int = 32 << 20) -> DataFrame:
    """Read the records that ``index`` lists, each frame once.

    Filter the index to read single records. Returns ``record_id``,
    ``record_type``, ``url``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (SHA-1 in hexadecimal, computed anew for responses) and ``payload``.
    """
    frames = index.groupBy("bundle", "frame_at", "frame_bytes").agg(F.collect_list(F.struct("at", "bytes")).alias("records"))
    total = index.select("bundle", "frame_at", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    fields = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches):
        system, root = open_folder(folder)
        for batch in batches:
            for bundle, at, size, records in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{root}/{bundle}") as f:
                    f.seek(at)
                    frame = zstandard.ZstdDecompressor().decompress(f.read(size))
                found = [parse_record(frame[r["at"]:r["at"] + r["bytes"]]) for r in records]
                for r in found:
                    if r["payload"] is not None:
                        r["payload_digest"] = hashlib.sha1(r["payload"]).hexdigest()
                yield pa.RecordBatch.from_pylist(found, schema)

    parts = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))
    return (frames.repartition(parts, "bundle", "frame_at")
            .mapInArrow(read, "record_id long, record_type string, url string, refers_to long, payload_bytes long, "
                              "payload_digest string, payload binary").select(*fields))


def archive_folder(spark) -> str:
    """A new folder for bundles, under the cluster's shared folder."""
    return new_work_path(spark, "llm/archive")
