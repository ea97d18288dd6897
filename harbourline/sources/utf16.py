"""UTF-16 separated files with a header, read in parallel ranges.

Spark's own text readers look for line ends byte by byte, but in UTF-16 the
two bytes of a line end also occur across two neighbouring letters.  This
source searches whole code units instead, so one large file can be cut
anywhere and read by many tasks.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Bytes that a task decodes at a time.
BLOCK = 4 << 20
#: Bytes of a file that one task reads, like Spark's own ``maxPartitionBytes``.
RANGE_BYTES = 128 << 20


@dataclass
class FileRange(InputPartition):
    """The lines of a file that start in ``[start, end)``; both are even."""

    path: str
    start: int
    end: int


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def data_files(path: str) -> list[fs.FileInfo]:
    """The files that a path names, less hidden ones and markers, in order of their names."""
    system, inner = file_system(path)
    found = system.get_file_info(inner)
    if found.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    files = [found] if found.is_file else system.get_file_info(fs.FileSelector(inner, recursive=True))
    return sorted((f for f in files if f.is_file and f.size and f.base_name[0] not in "._"), key=lambda f: f.path)


def byte_order(file: pa.NativeFile) -> str:
    """``<`` or ``>`` by the file's mark; big-endian without one, as the standard says."""
    file.seek(0)
    return "<" if file.read(2) == codecs.BOM_UTF16_LE else ">"


def line_start(file: pa.NativeFile, offset: int, order: str) -> int:
    """Where the first line at or after ``offset`` starts; the file's end if there is none."""
    if offset == 0:
        return 0
    offset -= 2
    file.seek(offset)
    while len(block := file.read(BLOCK)) > 1:
        ends = np.flatnonzero(np.frombuffer(block, order + "u2", len(block) // 2) == ord("\n"))
        if len(ends):
            return offset + 2 * int(ends[0]) + 2
        offset += len(block) // 2 * 2
    return offset


def text_lines(file: pa.NativeFile, start: int, end: int, order: str) -> Iterator[list[str]]:
    """The lines between two line starts, a block at a time, without their line ends."""
    decoder = codecs.getincrementaldecoder("utf-16-le" if order == "<" else "utf-16-be")(errors="replace")
    file.seek(start)
    rest = ""
    while start < end:
        block = file.read(min(BLOCK, end - start))
        start += len(block)
        *lines, rest = (rest + decoder.decode(block, start >= end)).split("\n")
        yield [line.removesuffix("\r") for line in lines]
    yield [rest.removesuffix("\r")]


class Utf16Table(DataSource):
    """``spark.read.format("utf16_table")``; options ``sep`` and ``rangeBytes``."""

    @classmethod
    def name(cls) -> str:
        return "utf16_table"

    def schema(self) -> T.StructType:
        files = data_files(self.options["path"])
        if not files:
            raise ValueError(f"no file with a header under {self.options['path']}")
        with file_system(self.options["path"])[0].open_input_file(files[0].path) as file:
            order = byte_order(file)
            header = "\n".join(line for lines in text_lines(file, 0, line_start(file, 2, order), order) for line in lines)
        names = header.removeprefix("\ufeff").rstrip("\n").split(self.options.get("sep", "\t"))
        return T.StructType([T.StructField(name, T.StringType()) for name in names])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return Utf16Reader(self.options["path"], schema, self.options.get("sep", "\t"), int(self.options.get("rangeBytes", RANGE_BYTES)))


class Utf16Reader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType, sep: str, range_bytes: int):
        self.path, self.names, self.sep = path, schema.names, sep
        self.range_bytes = max(range_bytes // 2 * 2, 2)

    def partitions(self) -> list[FileRange]:
        step = self.range_bytes
        return [FileRange(f.path, start, min(start + step, f.size // 2 * 2)) for f in data_files(self.path) for start in range(0, f.size, step)]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        with file_system(self.path)[0].open_input_file(partition.path) as file:
            order = byte_order(file)
            start = line_start(file, partition.start or 2, order)  # the first line is the header
            end = line_start(file, partition.end, order)
            for lines in text_lines(file, start, end, order):
                rows = [self.fields(line) for line in lines if line]
                if rows:
                    yield pa.record_batch([pa.array(column, pa.string()) for column in zip(*rows)], names=self.names)

    def fields(self, line: str) -> list[str]:
        found = line.split(self.sep, len(self.names) - 1)
        return found + [""] * (len(self.names) - len(found))


def utf16_tsv_scan(spark: SparkSession, path: str, sep: str = "\t", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """UTF-16 separated, unquoted files with a header: every field as text, kept exactly.

    The first file's header names the columns; every file has one.  Quotes,
    commas and edge spaces stay, and an empty or missing field is ''.  A line
    with more separators than the header keeps its remainder in the last
    column.  Blank lines are skipped.  ``path`` is a file or a folder, local
    or at an address that Arrow can open.
    """
    spark.dataSource.register(Utf16Table)
    return spark.read.format("utf16_table").option("sep", sep).option("rangeBytes", range_bytes).load(path)
