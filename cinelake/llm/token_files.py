"""Token files: the ids of documents end to end, with document boundaries as Elias-Fano lists.

A file holds the ids as little-endian unsigned 16-bit numbers (32-bit for vocabularies beyond 65,536), then the
documents' first positions, then their identifiers less the smallest, then a footer.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import elias_fano
from cinelake.llm.common import new_folder, stored
from cinelake.llm.elias_fano import EliasFano
from cinelake.llm.tokens import text_encoder, tokenizer_definition

MAGIC = b"TOKENEF1"
#: Bytes of an id, ids, documents without an identifier, smallest identifier, sizes of both lists.
FOOTER = struct.Struct("<BQIqQQ8s")
FILES = "part int, piece int, file string, documents long, tokens long"
ROWS = "doc_id long, start long, n_tokens long, ids binary"


class TokenFile:
    """One token file, opened for direct access to any document."""

    def __init__(self, url: str):
        system, path = fs.FileSystem.from_uri(url)
        self._file = system.open_input_file(path)
        size = self._file.size()
        self.width, self.tokens, self.unnamed, self.least, starts, names, magic = FOOTER.unpack(self._file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{url} is no token file")
        data = self._file.read_at(starts + names, size - FOOTER.size - starts - names)
        self.starts, self._names = EliasFano(data[:starts]), EliasFano(data[starts:])

    def __len__(self) -> int:
        return len(self.starts)

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self._names.values() + self.least).tolist()

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids at positions ``first`` to ``end``."""
        return np.frombuffer(self._file.read_at(self.width * (end - first), self.width * first), f"<u{self.width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        """Ids of the ``i``-th document; only its own bytes are read."""
        return self.ids(self.starts.select(i), self.starts.select(i + 1) if i + 1 < len(self) else self.tokens)

    def close(self) -> None:
        self._file.close()


def _write(url: str, chunks: list[bytes], lengths: list[int], names: list[int | None], width: int) -> None:
    system, path = fs.FileSystem.from_uri(url)
    ends = np.cumsum(np.array(lengths, np.int64))
    known = np.array([x for x in names if x is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    starts, ids = elias_fano.encode(ends - lengths), elias_fano.encode(known - least)
    with system.open_output_stream(path, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
        out.write(starts)
        out.write(ids)
        out.write(FOOTER.pack(width, int(ends[-1]), len(names) - len(known), least, len(starts), len(ids), MAGIC))


def write_token_files(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", file_tokens: int = 16_000_000
) -> DataFrame:
    """Writes all documents in ascending order of ``id_col`` and returns the list of files, in order.

    Each task writes its range of documents as files of about ``file_tokens`` ids to the shared folder. A
    repeated task writes new files; the returned list, itself stored, names those of the tasks that counted.
    A null or empty text is one end id; rows without an identifier come first; repeated ones are all kept.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))
    folder = new_folder(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, piece = text_encoder(definition.value), TaskContext.get().partitionId(), 0
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        width = 2 if encode.vocabulary <= 1 << 16 and end_id < 1 << 16 else 4
        chunks, lengths, names, tokens = [], [], [], 0

        def flush() -> pa.RecordBatch:
            url = f"{folder}/{part:06d}-{piece:04d}-{uuid.uuid4().hex}.tokens"
            _write(url, chunks, lengths, names, width)
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "piece": pa.array([piece], pa.int32()), "file": [url], "documents": [len(names)], "tokens": [tokens]})

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(np.frombuffer(encode(text.as_py() or ""), "<u4"), end_id)
                chunks.append(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
                names.append(name)
                tokens += len(ids)
                if tokens >= file_tokens:
                    yield flush()
                    chunks, lengths, names, tokens, piece = [], [], [], 0, piece + 1
        if names:
            yield flush()

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES), "token-file-list")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit). One task reads one file, a few million ids at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                source = TokenFile(url)
                starts, names = np.append(source.starts.values(), source.tokens), source.doc_ids()
                first = 0
                while first < len(names):
                    end = max(first + 1, int(np.searchsorted(starts, starts[first] + (1 << 21), "right")) - 1)
                    at = starts[first : end + 1]
                    offsets = pa.py_buffer(((at - at[0]) * 4).astype("<i4"))
                    ids = pa.Array.from_buffers(pa.binary(), end - first, [None, offsets, pa.py_buffer(source.ids(int(at[0]), int(at[-1])))])
                    yield pa.RecordBatch.from_arrays([pa.array(names[first:end], pa.int64()), pa.array(at[:-1] + before), pa.array(np.diff(at)), ids], names=["doc_id", "start", "n_tokens", "ids"])
                    first = end
                source.close()

    in_order = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, ROWS)
