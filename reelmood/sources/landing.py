"""Write and list downloaded archives in the landing folder, which has one subfolder per source."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.errors import MissingLandingError
from reelmood.runtime import materialize, scratch_folder
from reelmood.sources.files import (
    HadoopFileSystem,
    make_temp_path,
    resolve_task_filesystem,
)
from reelmood.sources.lines import relative_path_column
from reelmood.sources.listing import (
    BYTES_PER_TASK,
    FileSplits,
    list_files,
    name_sidecar_path,
)
from reelmood.sources.members import is_gzip

_MAX_NAME_BYTES = 255
_LINES_PER_FILE = 20_000


def land_downloads(downloads: DataFrame, folder: str) -> None:
    """Write each download's `content` to `<folder>/<source>/<archive_id>/<file_name>`.

    A download without content is written as an empty file so that the load reports it. A file name
    over the length limit is stored in a sidecar file, from which `list_archives` restores it.
    """
    hadoop_fs = HadoopFileSystem(downloads.sparkSession, folder)
    hadoop_fs.make_folder(folder)
    uri = hadoop_fs.qualify(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_task_filesystem(uri)
        for batch in batches:
            for source, archive_id, name, content in zip(
                *batch.to_pydict().values(), strict=True
            ):
                archive_dir = posixpath.join(
                    root, _encode_path_segment(source), str(archive_id)
                )
                fs.create_dir(archive_dir)
                path = posixpath.join(archive_dir, _encode_path_segment(name))
                if len(_encode_path_segment(name).encode()) > _MAX_NAME_BYTES:
                    path = posixpath.join(
                        archive_dir, "download.gz" if is_gzip(name) else "download"
                    )
                    with fs.open_output_stream(name_sidecar_path(path)) as sidecar:
                        sidecar.write(name.encode())
                temp_path = make_temp_path(path)
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(content or b"")
                fs.move(temp_path, path)
        yield from ()

    files_df = downloads.select("source", "archive_id", "file_name", "content")
    files_df.mapInArrow(write_files, "path string").write.save(
        format="noop", mode="append"
    )


@contextmanager
def landed(downloads: DataFrame, sources: Sequence[str] | None = None) -> Iterator[str]:
    """Yield a temporary landing folder containing the downloads for `sources` (default: all)."""
    if sources is not None:
        downloads = downloads.filter(F.col("source").isin(*sources))
    with scratch_folder(downloads.sparkSession, "landing") as folder:
        land_downloads(downloads, folder)
        yield folder


def land_feed(feed_lines: DataFrame, folder: str, gzipped: bool = False) -> DataFrame:
    """Write feed lines to files unchanged and return a listing for `lines.read_file_lines`.

    Large files are written in chunks by multiple tasks. The listing includes each chunk's
    `file_name` and `first_line`, so lines keep their original file name and number when read back.
    """
    hadoop_fs = HadoopFileSystem(feed_lines.sparkSession, folder)
    hadoop_fs.make_folder(folder)
    folder_uri = hadoop_fs.qualify(folder)

    def write_chunk(chunk: pa.Table) -> pa.Table:
        lines = dict(
            zip(chunk["line_no"].to_pylist(), chunk["line"].to_pylist(), strict=True)
        )
        uri = f"{folder_uri}/{uuid.uuid4().hex}{'.gz' * gzipped}"
        fs, path = resolve_task_filesystem(uri)
        with fs.open_output_stream(path) as file:
            line_numbers = range(min(lines), max(lines) + 1)
            file.write(
                b"".join(lines.get(line_no, b"") + b"\n" for line_no in line_numbers)
            )
        entry = {
            "uri": uri,
            "size": fs.get_file_info(path).size,
            "first_line": line_numbers[0],
        }
        return pa.Table.from_pylist(
            [entry | {"file_name": chunk["file_name"][0].as_py()}]
        )

    lines_df = feed_lines.select("file_name", "line_no", F.col("line").cast("binary"))
    chunks = lines_df.groupBy(
        "file_name", F.call_function("div", "line_no", F.lit(_LINES_PER_FILE))
    )
    listing_schema = "uri string, size long, first_line long, file_name string"
    return materialize(chunks.applyInArrow(write_chunk, listing_schema))


def extract_archive_id(archive: Column | str = "archive") -> Column:
    """Extract `archive_id` from the relative path of an archive written by `land_downloads`."""
    return F.substring_index(archive, "/", 1).cast("bigint").alias("archive_id")


def list_archives(
    spark: SparkSession,
    folder: str,
    sources: Sequence[str] | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """List the archives for `sources` (default: all), distributed across tasks by file size.

    `archive` is the file's path relative to its source folder. A large file has one row per split
    (index `share` out of `shares`), so that multiple tasks can process its members in parallel.
    """
    hadoop_fs = HadoopFileSystem(spark, folder)
    if not hadoop_fs.exists(folder):
        raise MissingLandingError(f"no landing folder at {folder}")
    uri = hadoop_fs.qualify(folder)
    source_dirs = [
        name for name in hadoop_fs.names_in(uri) if sources is None or name in sources
    ]
    files_df = list_files(spark, [f"{uri}/{source}" for source in source_dirs])
    path_parts = F.split(relative_path_column(uri), "/", 2)
    files_df = files_df.withColumns(
        {"source": F.get(path_parts, 0), "archive": F.get(path_parts, 1)}
    )
    return FileSplits(files_df.filter(F.isnotnull("archive")), bytes_per_task).rows


def _encode_path_segment(text: str) -> str:
    """Percent-encode `text` so that it forms exactly one non-empty, non-hidden path segment."""
    return re.sub(r"^[._]|[/%\x00]", lambda match: f"%{ord(match[0]):02X}", text) or "%"
