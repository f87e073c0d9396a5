"""Incremental line deduplication: remove lines that occur in many documents."""

from __future__ import annotations

import math
import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmood.llm.lines import (
    hashed_lines,
    text_lines,
    trimmed_and_lowered,
    remove_lines,
)
from reelmood.llm.rows import restore_columns, row_key, alias_passthrough_columns
from reelmood.operators.joins import skew_join
from reelmood.runtime import materialize, materialized, scratch_folder
from reelmood.sources.buckets import BucketSpec
from reelmood.sources.files import HadoopFileSystem

LINES_PER_BUCKET = 500_000

_RUN_SCHEMA = "line_hash binary, n_docs long"
_RUN_MARKER = re.compile(r"(level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+)\.complete")


def remove_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4, runs_per_level: int = 3
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least `min_docs` documents.

    The corpus is loaded into a temporary `LineHashStore` in `batches` batches to reduce the size
    of each shuffle, then cleaned against that store. The result does not depend on the number of
    batches. See `LineHashStore.clean` for the output.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = docs.sparkSession
    lines = hashed_lines(docs, trimmed_and_lowered)
    lines = lines.withColumn("batch", F.pmod(F.hash(_document_key()), F.lit(batches)))
    with scratch_folder(spark, "line-dedup") as folder:
        lines.write.partitionBy("batch").parquet(f"{folder}/lines")
        lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
        min_buckets = math.ceil(lines.count() / LINES_PER_BUCKET)
        buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
        store = LineHashStore(
            spark, f"{folder}/runs", min_docs, runs_per_level, buckets
        )
        for batch_id in range(batches):
            store.add_lines(lines.filter(F.col("batch") == batch_id), batch_id)
        return _drop_lines(docs, materialize(store.common_lines(lines)))


class Run(NamedTuple):
    """A stored, sorted run of line hashes and document counts for batches `first` to `last`."""

    name: str
    level: int
    first: int
    last: int
    buckets: int


class LineHashStore:
    """LSM-style store of document counts per line hash, persisted as sorted runs in `folder`.

    Lines are compared after ASCII whitespace trimming and ASCII lowercasing; blank lines are never
    removed. Runs are bucketed and sorted by hash, so a batch can be sort-merge joined to them
    without shuffling the stored data. Each batch adds a run at level 0. When a level reaches
    `runs_per_level` runs, they are compacted into one run at the next level. Both the rewrites per
    hash and the joins per batch therefore grow as O(log(batches)).

    A run is committed by its marker file, so interrupted writes have no effect. Concurrent writers
    are not supported, and a store must not be reopened with a larger `min_docs`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = 10,
        runs_per_level: int = 3,
        buckets: int = 256,
    ):
        if min_docs < 1 or runs_per_level < 2 or buckets < 1:
            raise ValueError(
                "min_docs and buckets must be at least 1, runs_per_level at least 2"
            )
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._folder = self._files.qualify(folder)
        self._min_docs = min_docs
        self._runs_per_level = runs_per_level
        self._made_here: set[str] = set()
        self._layout = BucketSpec(
            "line_hash", next((run.buckets for run in self.runs()), buckets)
        )

    def runs(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        markers = filter(
            None, map(_RUN_MARKER.fullmatch, self._files.names_in(self._folder))
        )
        committed_runs = (
            Run(marker[1], *map(int, marker.groups()[1:])) for marker in markers
        )
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a batch of new documents and return it cleaned against the updated store.

        Batch IDs must increase. A batch with an ID at or below the last committed one is not
        counted again, so retries from a job or a streaming `foreachBatch` are idempotent.
        """
        with materialized(hashed_lines(batch, trimmed_and_lowered)) as lines:
            self.add_lines(lines, batch_id)
            return _drop_lines(batch, materialize(self.common_lines(lines)))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from `text` and add the `n_lines` and `n_dropped` columns.

        A null or empty text counts as one empty line and is unchanged; a text with all its lines
        removed becomes empty. Within a batch, rows with the same `doc_id` count as one document,
        and rows with a null ID count as one document per distinct text.
        """
        with materialized(hashed_lines(docs, trimmed_and_lowered)) as lines:
            return _drop_lines(docs, materialize(self.common_lines(lines)))

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Store the counts for a batch's `hashed_lines`, skipping lines already common in a run."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            line_doc_pairs = lines.select("line_hash", _document_key()).distinct()
            counts = line_doc_pairs.groupBy("line_hash").agg(
                F.count("*").alias("n_docs")
            )
            new_counts = self._layout.arrange(counts)
            for run in runs:
                already_common = self._read(run).filter(
                    F.col("n_docs") >= self._min_docs
                )
                new_counts = new_counts.join(
                    already_common.hint("merge"), "line_hash", "left_anti"
                )
            self._write(new_counts, 0, batch_id, batch_id)
        self._compact()

    def common_lines(self, lines: DataFrame) -> DataFrame:
        """Return the numbers of the common lines per `row_key`, in a `dropped` column.

        `lines` is the output of `hashed_lines`. Keys with no common lines are omitted.
        """
        counts = self._layout.arrange(lines.select("line_hash").distinct())
        counts = counts.withColumn("seen", F.lit(0))
        for run in self.runs():
            counts = counts.join(self._read(run).hint("merge"), "line_hash", "left")
            running_total = F.col("seen") + F.coalesce("n_docs", F.lit(0))
            counts = counts.select("line_hash", running_total.alias("seen"))
        common_hashes = counts.filter(F.col("seen") >= self._min_docs).select(
            "line_hash"
        )
        lines_to_drop = skew_join(lines, common_hashes, "line_hash")
        return lines_to_drop.groupBy("row_key").agg(
            F.collect_set("line_no").alias("dropped")
        )

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            levels = (
                [other for other in runs if other.level == run.level] for run in runs
            )
            to_merge = next(
                (level for level in levels if len(level) >= self._runs_per_level), None
            )
            if to_merge is None:
                return
            folders = (f"{self._folder}/{run.name}" for run in to_merge)
            counts = self._layout.arrange(
                self._spark.read.schema(_RUN_SCHEMA).parquet(*folders)
            )
            merged = counts.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))
            self._write(
                merged, to_merge[0].level + 1, to_merge[0].first, to_merge[-1].last
            )
            for name in self._made_here.intersection(run.name for run in to_merge):
                self._files.release_folder(f"{self._folder}/{name}")

    def _read(self, run: Run) -> DataFrame:
        schema = StructType.fromDDL(_RUN_SCHEMA)
        return self._layout.read(self._spark, schema, f"{self._folder}/{run.name}")

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        name = f"level{level}-batches{first}to{last}-buckets{self._layout.count}-{uuid.uuid4().hex}"
        self._files.claim_folder(f"{self._folder}/{name}")
        self._made_here.add(name)
        self._layout.save(self._spark, counts.write, f"{self._folder}/{name}")
        self._files.write_text(f"{self._folder}/{name}.complete", "")


def _document_key() -> Column:
    return F.coalesce("row_key.doc_id", "row_key.text_hash").alias("document")


def _drop_lines(docs: DataFrame, common_lines: DataFrame) -> DataFrame:
    df = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "row_key", row_key()
    )
    df = df.join(common_lines, "row_key", "left").withColumns(
        {
            "n_lines": F.size(text_lines("text")).cast("long"),
            "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
            "text": remove_lines(F.col("text"), F.col("dropped")),
        }
    )
    return restore_columns(df, docs, "n_lines", "n_dropped")
