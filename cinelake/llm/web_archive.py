"""Web archives: WARC records in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames. A bundle ends with a seek table of its frames in a skippable
frame, so any Zstandard reader can unpack the whole bundle, and a record is read by unpacking one frame alone.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import new_folder, stored

#: The seekable format's numbers: its skippable frame and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, record_id string, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, record_id string, record_type string, refers_to long, url string, payload binary, payload_bytes long, payload_digest string"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least_bytes: int = 100) -> DataFrame:
    """``pages`` as ``page_id, url, payload, payload_digest, refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, ``refers_to`` names the one with the smallest id in all
    others. Only digests are grouped; a digest shared by many pages is split by adaptive skew joins.
    """
    url = pages["url"].cast("string") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), url.alias("url"), F.coalesce(pages[payload_col].cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("payload_digest", "first")
    )
    return rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    text = (name or "")[len("<urn:page:") : -1]
    return int(text) if text else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record. A revisit keeps the payload's digest and size but not the payload."""
    block = _HTTP % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records to one bundle; a frame ends when it holds ``frame_bytes``."""

    def __init__(self, url: str, frame_bytes: int):
        system, path = fs.FileSystem.from_uri(url)
        self._out = system.open_output_stream(path, compression=None)
        self._frame_bytes, self._compress = frame_bytes, zstandard.ZstdCompressor(level=3).compress
        self._records: list[bytes] = []
        self._held, self._frames = 0, []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame and the offset inside it at which the record will lie."""
        if self._held >= self._frame_bytes:
            self._end_frame()
        place = len(self._frames), self._held
        self._records.append(record)
        self._held += len(record)
        return place

    def _end_frame(self) -> None:
        data = self._compress(b"".join(self._records))
        self._out.write(data)
        self._frames.append((len(data), self._held))
        self.written += len(data)
        self._records, self._held = [], 0

    def close(self) -> None:
        if self._records:
            self._end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self._frames) + struct.pack("<IBI", len(self._frames), 0, SEEKABLE)
        self._out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self._out.close()


class BundleReader:
    """Unpacks single frames of a bundle by its seek table."""

    def __init__(self, url: str):
        system, path = fs.FileSystem.from_uri(url)
        self._file = system.open_input_file(path)
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{url} has no seek table")
        table = np.frombuffer(self._file.read_at(8 * frames, size - 9 - 8 * frames), "<u4").reshape(frames, 2)
        self.sizes = table[:, 1]
        self.ends = np.cumsum(table[:, 0], dtype=np.int64)
        self._starts = self.ends - table[:, 0]

    def frame(self, i: int) -> bytes:
        data = self._file.read_at(int(self.ends[i] - self._starts[i]), int(self._starts[i]))
        return zstandard.ZstdDecompressor().decompress(data, max_output_size=int(self.sizes[i]))

    def close(self) -> None:
        self._file.close()


def write_bundles(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = 1 << 20, bundle_bytes: int = 256 << 20) -> DataFrame:
    """Writes a WARC record for each row of ``mark_revisits`` and returns the index: where each record lies.

    Bundles go to the shared folder. A repeated task writes new bundles; the stored index names only those that
    counted. A null payload is an empty one; null and repeated page ids are written like others; an empty table
    gives an empty index. ``date`` is the capture time, which the table does not hold.
    """
    folder = new_folder(pages.sparkSession, "web-archive")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        bundle, url = None, ""
        for batch in batches:
            rows = []
            for columns in zip(*batch.columns, strict=True):
                page, *rest = (x.as_py() for x in columns)
                if bundle is None:
                    url = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(url, frame_bytes)
                record = warc_record(page, *rest, date)
                rows.append((page, record_id(page), url, *bundle.add(record), len(record)))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            if rows:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])
        if bundle:
            bundle.close()

    return stored(pages.select("page_id", "url", "payload", "payload_digest", "refers_to").mapInArrow(write, INDEX), "web-archive-index")


def parse_record(data: bytes) -> tuple:
    """``record_id``, type, referred page, URL, payload (None in revisits), payload size and digest of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    response = fields["WARC-Type"] == "response"
    if response and len(payload) != size:
        raise ValueError(f"{fields['WARC-Record-ID']} is cut off")
    return fields["WARC-Record-ID"], fields["WARC-Type"], page_of(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"], payload if response else None, size, fields["WARC-Payload-Digest"].removeprefix("sha256:")


def read_records(spark: SparkSession, index: DataFrame) -> DataFrame:
    """The records that rows of the index name: all of them, or a selection. Each frame needed is unpacked once.

    The digest of a response is taken from the payload as read; that of a revisit is the one it declares.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for url, in_bundle in groupby(places, lambda x: x[0]):
                bundle = BundleReader(url)
                for frame, in_frame in groupby(in_bundle, lambda x: x[1]):
                    data = bundle.frame(frame)
                    rows = [parse_record(data[offset : offset + length]) for _, _, offset, length in in_frame]
                    name, kind, refers, target, payload, size, digest = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_pydict({
                        "page_id": pa.array(map(page_of, name), pa.int64()), "record_id": name, "record_type": kind, "refers_to": pa.array(refers, pa.int64()),
                        "url": target, "payload": pa.array(payload, pa.binary()), "payload_bytes": pa.array(size, pa.int64()), "payload_digest": digest,
                    })
                bundle.close()

    bundles = index.select(F.countDistinct("bundle")).first()[0]
    places = index.select("bundle", "frame", "offset", "length").repartition(max(1, bundles), "bundle").sortWithinPartitions("bundle", "frame", "offset")
    records = places.mapInArrow(read, RECORDS)
    return records.withColumn("payload_digest", F.coalesce(F.sha2("payload", 256), "payload_digest"))
