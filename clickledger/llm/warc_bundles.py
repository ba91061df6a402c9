"""WARC archives that can be read from the middle.

Records are grouped into independent Zstandard frames.  A seek table in the archive's footer
lists the frames' sizes, and an index maps every record to its frame and its offset in it, so
one record costs one frame.  Any Zstandard reader still reads the archive from front to back.

Pages with equal payloads are stored once: the others become ``revisit`` records that refer
to the stored one.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import saved

FRAME_BYTES = 1 << 20  # a frame is closed at this size before compression; a larger record has its own
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http; msgtype=response"
_INDEX = "record_id string, archive string, frame int, position long"


def _record(row: dict) -> bytes:
    """A ``response`` record, or a ``revisit`` without payload.  Pages carry no HTTP status, so responses get 200."""
    revisit = row["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    if not revisit:
        block += row["payload"]
    uri = (row["uri"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['record_id']}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{row['digest']}",
            f"X-Payload-Length: {row['payload_bytes']}", f"Content-Type: {_HTTP}", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, position: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the record that starts at ``position``."""
    end = data.index(b"\r\n\r\n", position)
    head = dict(line.split(": ", 1) for line in data[position:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(head["Content-Length"])
    payload = data.index(b"\r\n\r\n", end + 4) + 4  # behind the HTTP headers
    return head, data[payload:stop], stop + 4


class BundleWriter:
    """Writes records to a stream as independent frames, then the seek table."""

    def __init__(self, out, level: int = 3):
        self._out, self._packer = out, zstandard.ZstdCompressor(level=level)
        self._open, self._sizes = io.BytesIO(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Store a record; returns its frame and its offset in the unpacked frame."""
        if self._open.tell() and self._open.tell() + len(record) > FRAME_BYTES:
            self._close_frame()
        place = len(self._sizes), self._open.tell()
        self._open.write(record)
        return place

    def _close_frame(self) -> None:
        packed = self._packer.compress(self._open.getvalue())
        self._out.write(packed)
        self._sizes.append((len(packed), self._open.tell()))
        self._open = io.BytesIO()

    def finish(self) -> None:
        if self._open.tell():
            self._close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self._sizes) + struct.pack("<IBI", len(self._sizes), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


def frame_offsets(source) -> list[tuple[int, int]]:
    """(start, packed size) of every frame, from the seek table of a random-access file."""
    source.seek(source.size() - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the archive has no seek table")
    source.seek(source.size() - 9 - 8 * count)
    sizes = [size for size, _ in struct.iter_unpack("<II", source.read(8 * count))]
    return [(start, size) for start, size in zip(accumulate(sizes, initial=0), sizes)]


def _frames(archive: str) -> Iterator[bytes]:
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_file(path) as source:
        for start, size in frame_offsets(source):
            source.seek(start)
            yield zstandard.ZstdDecompressor().decompress(source.read(size))


def read_record(archive: str, frame: int, position: int) -> tuple[dict[str, str], bytes]:
    """One record by its place in the index; unpacks only its frame."""
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_file(path) as source:
        start, size = frame_offsets(source)[frame]
        source.seek(start)
        return parse_record(zstandard.ZstdDecompressor().decompress(source.read(size)), position)[:2]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_shared_bytes: int = 1000) -> DataFrame:
    """Write a record per page under ``folder`` and return the index: record_id, archive, frame, position.

    ``folder`` is a URI that all executors share.  Null html is an empty payload.  Among
    pages with equal payloads of at least ``min_shared_bytes`` bytes, the one with the
    largest id stores it.  Pages without an id are stored in full under an empty id; rows
    that repeat an id get a record each.  The index lists only the files of tasks that
    succeeded, so a retried task leaves at most an unlisted file.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    digests = pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where("id is not null")
    shared = digests.where(F.col("bytes") >= min_shared_bytes)
    stored = shared.groupBy("digest").agg(F.max("id").alias("stored"), F.min("id").alias("least")).where("least < stored")
    refers = shared.join(stored, "digest").where("id < stored").select("id", F.col("digest").alias("shared_digest"), "stored").distinct()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest")).join(
        refers, "id", "left")
    revisit = F.col("shared_digest").eqNullSafe(F.col("digest"))
    records = rows.select(F.col("id").cast("string").alias("record_id"), "uri", "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          F.when(revisit, F.col("stored").cast("string")).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))

    def write(batches):
        archive = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(archive)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            bundle = BundleWriter(out)
            for batch in batches:
                names = ["" if pd.isna(i) else i for i in batch["record_id"]]
                batch = batch.assign(record_id=names).astype(object).where(batch.notna(), None)
                places = [bundle.add(_record(row)) for row in batch.to_dict("records")]
                yield pd.DataFrame({"record_id": names, "archive": archive, "frame": [f for f, _ in places], "position": [p for _, p in places]})
            bundle.finish()

    return saved(records.mapInPandas(write, _INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the indexed archives: record_id, record_type, refers_to, uri, payload_digest, payload_bytes, payload."""

    def read(batches):
        for batch in batches:
            for archive in batch["archive"]:
                for data in _frames(archive):
                    at, rows = 0, []
                    while at < len(data):
                        head, payload, at = parse_record(data, at)
                        name = lambda key: head[key][len("<urn:page:"):-1] if key in head else None
                        rows.append((name("WARC-Record-ID"), head["WARC-Type"], name("WARC-Refers-To"),
                                     head["WARC-Target-URI"], head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["X-Payload-Length"]), payload))
                    yield pd.DataFrame(rows, columns=names)

    schema = ("record_id string, record_type string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary")
    names = [part.split()[0] for part in schema.split(", ")]
    archives = index.select("archive").distinct()
    return archives.repartition("archive").mapInPandas(read, schema)
