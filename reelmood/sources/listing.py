"""List folders on the executors and distribute the files across tasks by size."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.operators.frames import total
from reelmood.runtime import materialize
from reelmood.sources.files import resolve_task_filesystem

BYTES_PER_TASK = 64 << 20

_FILES_PER_TASK = 1000

# An entry with a null size is a folder that has not been listed yet.
_ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "file_name": pa.string(), "size": pa.int64()}
)


def list_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Materialize the `uri`, `file_name` and `size` of all files at or under fully qualified `uris`.

    Each root's top level is listed by one task, then its subfolders are listed in parallel. Names
    starting with `_` or `.` are skipped, as in Spark's binary file source. That source is not used
    here because it skips empty files and collects the entire listing on the driver.
    """
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    roots_df = spark.createDataFrame(
        pa.Table.from_pylist([{"uri": uri} for uri in uris], _ENTRY_SCHEMA)
    )
    top_level_df = roots_df.mapInArrow(
        partial(_expand_folders, recursive=False), schema
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "uri"
    )
    return materialize(
        repartitioned_df.mapInArrow(partial(_expand_folders, recursive=True), schema)
    )


def name_sidecar_path(path: str) -> str:
    """Return the path of the sidecar that holds a file name too long for the filesystem."""
    return posixpath.join(posixpath.dirname(path), f"_{posixpath.basename(path)}.name")


class FileSplits:
    """Splits files by `size`. `rows` has one row per split (zero-based `share` out of `shares`).

    The rows are partitioned so that each task processes about `bytes_per_task`.
    """

    def __init__(self, files_df: DataFrame, bytes_per_task: int = BYTES_PER_TASK):
        n_files, total_size, max_size = files_df.agg(
            F.count("*"), total("size"), F.max("size")
        ).first()
        cores = files_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            math.ceil(total_size / bytes_per_task + n_files / _FILES_PER_TASK), cores
        )
        self.any_file_is_split = (max_size or 0) > bytes_per_task
        n_splits = F.greatest(F.ceil(F.col("size") / bytes_per_task), F.lit(1))
        split_idx = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        self.rows = self.dealt(
            files_df.withColumn("shares", n_splits).withColumn("share", split_idx)
        )

    def dealt(self, splits_df: DataFrame) -> DataFrame:
        return splits_df.repartition(self._tasks, "uri", "share")


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            entries += (
                [entry]
                if entry["size"] is not None
                else _entries(entry["uri"], recursive)
            )
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _entries(uri: str, recursive: bool) -> Iterator[dict]:
    fs, root = resolve_task_filesystem(uri)
    entries = [fs.get_file_info(root)]
    if not entries[0].is_file:
        entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=recursive))
    paths = {entry.path for entry in entries}
    for entry in entries:
        relative_path = entry.path.removeprefix(root)
        if "/_" in relative_path or "/." in relative_path:
            continue
        if entry.is_file:
            name = unquote(entry.base_name)
            if name_sidecar_path(entry.path) in paths:
                with fs.open_input_stream(name_sidecar_path(entry.path)) as sidecar:
                    name = sidecar.read().decode()
            yield {"uri": uri + relative_path, "file_name": name, "size": entry.size}
        elif not recursive:
            yield {"uri": uri + relative_path}
