"""Read raw files as numbered lines.

Spark's JSON and CSV readers silently drop or repair some malformed lines, and its text reader
strips a leading byte order mark and cannot number lines. Loads therefore use this module to read
files byte for byte, and leave line validation to `records`.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.sources.files import HadoopFileSystem, resolve_task_filesystem
from reelmood.sources.listing import BYTES_PER_TASK, FileSplits, list_files

_BLOCK_BYTES = 4 << 20
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4")


def read_lines(
    spark: SparkSession, path: str, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read a file or folder with `read_file_lines`, naming a folder's files by relative path."""
    uri = HadoopFileSystem(spark, path).qualify(path)
    name = F.coalesce(F.nullif(relative_path_column(uri), F.lit("")), "file_name")
    return read_file_lines(
        list_files(spark, [uri]).withColumn("file_name", name), bytes_per_task
    )


def relative_path_column(folder_uri: str) -> Column:
    """Return the `uri` column as a path relative to `folder_uri`."""
    return F.substr("uri", F.lit(len(folder_uri) + 2))


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a listing of files as they land. Micro-batches can be passed to `read_file_lines`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    name = F.substring_index("path", "/", -1)
    return (
        reader.load(folder)
        .select("path", name, "length")
        .toDF("uri", "file_name", "size")
    )


def read_file_lines(
    files_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read the listed files (`uri`, `size`, `file_name`) into `file_name`, `line_no` and `line`.

    Lines are split on line feeds only, and invalid UTF-8 is replaced with U+FFFD. Numbering starts
    at 1, or at `first_line` if that column is present. Large uncompressed files are split across
    tasks, which first count their lines; each compressed file is streamed by a single task.
    """
    if "first_line" not in files_df.columns:
        files_df = files_df.withColumn("first_line", F.lit(1))
    splits = FileSplits(
        files_df.select("uri", "size", "file_name", "first_line"), bytes_per_task
    )
    df = splits.rows
    if splits.any_file_is_split:
        n_lines = F.arrow_udf(_count_lines, "long")(F.struct(*df.columns))
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("uri").orderBy("share")
        )
        first_line = F.col("first_line") + cumulative_lines - F.col("n_lines")
        df = splits.dealt(
            df.withColumn("n_lines", n_lines).withColumn("first_line", first_line)
        )
    raw_df = df.mapInArrow(_read_splits, "file_name string, line_no long, line binary")
    return raw_df.withColumn("line", F.make_valid_utf8(F.col("line").cast("string")))


@contextmanager
def open_share(share: dict) -> Iterator[tuple[BinaryIO, int]]:
    """Yield an uncompressed file at the first line starting in a split, and the split's end offset."""
    fs, path = resolve_task_filesystem(share["uri"])
    start, end = (
        share["size"] * (share["share"] + step) // share["shares"] for step in (0, 1)
    )
    with io.BufferedReader(
        fs.open_input_file(path), min(share["size"] + 1, 1 << 20)
    ) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        yield file, end


def read_line_blocks(share: dict) -> Iterator[bytes]:
    """Yield the complete lines that start within a file split, in blocks of a few megabytes."""
    if not share["uri"].endswith(_COMPRESSED_SUFFIXES):
        with open_share(share) as (file, end):
            while (remaining_bytes := end - file.tell()) > 0:
                block = (
                    file.read(min(remaining_bytes, _BLOCK_BYTES) - 1) + file.readline()
                )
                if not block:
                    raise EOFError(f"{share['uri']} has shrunk since it was listed")
                yield block
    elif share["share"] == 0:
        fs, path = resolve_task_filesystem(share["uri"])
        with io.BufferedReader(fs.open_input_stream(path)) as file:
            while block := file.read(_BLOCK_BYTES) + file.readline():
                yield block


def _count_lines(shares: pa.Array) -> pa.Array:
    def count_split_lines(share: dict) -> int:
        is_last = share["share"] == share["shares"] - 1 or share["uri"].endswith(
            _COMPRESSED_SUFFIXES
        )
        return (
            0
            if is_last
            else sum(block.count(b"\n") for block in read_line_blocks(share))
        )

    return pa.array(map(count_split_lines, shares.to_pylist()), pa.int64())


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        first_line = split["first_line"]
        for block in read_line_blocks(split):
            lines = pc.split_pattern(
                pa.array([block.removesuffix(b"\n")]), b"\n"
            ).flatten()
            file_names = pa.repeat(split["file_name"], len(lines))
            line_numbers = first_line + np.arange(len(lines))
            yield pa.record_batch(
                [file_names, line_numbers, lines], ["file_name", "line_no", "line"]
            )
            first_line += len(lines)
