"""Zip archives held as bytes in a file listing.

Spark has no zip reader, and a zip cannot be split, so each archive is opened by
one task with Python's ``zipfile`` on the executors; that step only lists and
inflates members. Parsing the member bytes then runs on the same built-in CSV
path as landed files. CSV members are inflated in pieces that end where a line ends, so
a member may be larger than a task's memory.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

MEMBER_SCHEMA = "path string, member string, size bigint, content binary"
# Members are emitted in Arrow batches of about this many bytes.
_BATCH_BYTES = 64 * 1024 * 1024
#: Bytes of a CSV member that are inflated and parsed at a time.
PIECE_BYTES = 16 * 1024 * 1024


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    data = archive.read(info)
                    rows.append((path, info.filename, info.file_size, data))
                    size += len(data)
                    if size >= _BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=["path", "member", "size", "content"])
                        rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["path", "member", "size", "content"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive: path, member, size (uncompressed) and content."""
    return archives.select("path", "content").mapInPandas(_members, MEMBER_SCHEMA)


def csv_pieces(archives: DataFrame, size: int = PIECE_BYTES) -> DataFrame:
    """Members whose name ends in ``.csv`` in pieces of about ``size`` bytes; notes and other members are skipped.

    Each piece holds whole lines. With it come the member's ``header`` line and ``first_line``, the number of its first line.
    """
    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                with zipfile.ZipFile(io.BytesIO(memoryview(content.as_buffer()))) as archive:
                    for info in archive.infolist():
                        if info.filename.endswith(".csv"):
                            for header, first_line, piece in _pieces(archive, info, size):
                                yield pa.RecordBatch.from_pydict({"path": [path], "member": [info.filename], "header": [header],
                                                                  "first_line": [first_line], "content": [piece]})

    return archives.select("path", "content").mapInArrow(inflate, "path string, member string, header binary, first_line long, content binary")


def _pieces(archive: zipfile.ZipFile, info: zipfile.ZipInfo, size: int) -> Iterator[tuple[bytes, int, bytes]]:
    with archive.open(info) as member:
        header, line = member.readline().removesuffix(b"\n"), 2
        while piece := member.read(size):
            piece += member.readline()
            yield header, line, piece
            line += piece.count(b"\n")
