"""Versioned Parquet tables that support overwrite, append and upsert with concurrent readers.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and a job cannot
overwrite its own input. Each write therefore goes to a new `version-N` directory and becomes
visible only once its commit file is written. A failed write leaves the table unchanged. Spark does
not treat these directories as partitions, so reading the table root directly fails instead of
mixing versions; `Table.register` exposes the current snapshot to other readers through the catalog.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmood.errors import MissingTableError
from reelmood.operators.frames import union_all
from reelmood.sources.buckets import BucketSpec
from reelmood.sources.files import HadoopFileSystem

COMMIT_FILE = "_commit.json"

_VERSION = "version"
_LINKED_COMMITS_KEY = "committed together with"

# A single film's facts compress so well that a normal-sized file could hold billions of rows.
_MAX_ROWS_PER_FILE = 10_000_000

CommitMetadata = dict[str, Any]


class Commit(NamedTuple):
    """A table snapshot: its version directories, schema, commit metadata and bucket spec."""

    parts: list[int]
    schema: dict
    notes: CommitMetadata
    buckets: Sequence | None = None


class PendingWrite(NamedTuple):
    """A staged write whose data is complete but not yet visible to readers."""

    table: Table
    commit: Commit

    def rows(self) -> DataFrame:
        """Return the rows staged by this write."""
        return self.table._read_parts(self.commit.parts[-1:], self.commit.schema)

    def publish(self, linked_writes: Sequence[PendingWrite] = ()) -> None:
        """Commit this write, then each of the `linked_writes`.

        The linked writes are recorded in this commit, so `Table.publish_followers` can complete
        them after a crash.
        """
        commit = self.commit
        if linked_writes:
            linked_commits = {
                pending.table.path: pending.commit for pending in linked_writes
            }
            commit = commit._replace(
                notes=commit.notes | {_LINKED_COMMITS_KEY: linked_commits}
            )
        self.table._publish(commit.parts[-1], commit)
        for pending in linked_writes:
            pending.publish()


class Table:
    """A versioned table. Metadata (`notes`) is committed with the data, so jobs can track progress.

    Each append adds a part. Beyond `max_parts`, the latest parts of similar size are compacted, so
    each row is rewritten only a logarithmic number of times as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        max_parts: int = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = list(partition_by)
        self._max_parts = max_parts
        self._files = HadoopFileSystem(spark, self.path)
        self._made_here: set[int] = set()

    def exists(self) -> bool:
        return self._last_commit() is not None

    @property
    def notes(self) -> CommitMetadata:
        commit = self._last_commit()
        return commit.notes if commit else {}

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec of the last overwrite, or None if rows have been appended since."""
        bucket_spec = self._required_commit().buckets
        return bucket_spec and BucketSpec(*bucket_spec)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        commit = self._required_commit()
        return self._read_parts(commit.parts, commit.schema)

    def read_bucketed(self) -> DataFrame:
        """Read a bucketed table so that joins on the bucket key avoid a shuffle."""
        commit = self._required_commit()
        schema = StructType.fromJson(commit.schema)
        uri = self._uri(commit.parts[0])
        return BucketSpec(*commit.buckets).read(self.spark, schema, uri)

    def replace(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from it, and return the written rows.

        If `df` is already partitioned according to `buckets`, it is stored bucketed.
        """
        pending = self.draft_replacement(df, metadata, buckets)
        pending.publish()
        return pending.rows()

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append `df`, creating the table if it does not exist."""
        self.draft_addition(df, metadata).publish()

    def draft_replacement(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        buckets: BucketSpec | None = None,
    ) -> PendingWrite:
        version = self._write(df, buckets)
        return PendingWrite(
            self, Commit([version], df.schema.jsonValue(), metadata or {}, buckets)
        )

    def draft_addition(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> PendingWrite:
        latest = self._last_commit() or Commit([], df.schema.jsonValue(), {})
        schema = StructType.fromJson(latest.schema)
        df = df.select(schema.names)
        if df.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"{self.path} holds {schema.simpleString()}, not {df.dtypes}"
            )
        parts = (
            latest.parts
            if len(latest.parts) < self._max_parts
            else self._merge_newest(latest)
        )
        parts = [*parts, self._write(df)]
        return PendingWrite(
            self, Commit(parts, latest.schema, latest.notes | (metadata or {}))
        )

    def register(self, name: str) -> None:
        """Register the current snapshot as `name` for all sessions that share the catalog.

        Uses a permanent view over the files, because a session that has read an external table
        keeps a stale file listing when the table's location changes.
        """
        commit = self._required_commit()
        schema = StructType.fromJson(commit.schema)
        dtypes = {f"`{field.name}`": field.dataType.simpleString() for field in schema}
        columns = ", ".join(
            f"CAST({col} AS {dtype}) {col}" for col, dtype in dtypes.items()
        )
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) {col}" for col, dtype in dtypes.items()
        )
        data_uris = [self._uri(part) for part in commit.parts if self._has_data(part)]
        selects = [
            f"SELECT {columns} FROM parquet.`{uri.replace('`', '``')}`"
            for uri in data_uris
        ]
        query = " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {name} AS {query}")

    def publish_followers(self) -> None:
        """Commit any pending writes linked to this table's latest commit."""
        for path, fields in self.notes.get(_LINKED_COMMITS_KEY, {}).items():
            table = Table(self.spark, path)
            commit = Commit(*fields)
            latest = table._last_commit()
            version = commit.parts[-1]
            if version in table._versions() and (
                latest is None or latest.parts[-1] < version
            ):
                PendingWrite(table, commit).publish()

    def superseded_folders(self) -> list[str]:
        """List directories of superseded or incomplete writes for a retention policy to expire."""
        parts = self._required_commit().parts
        return [
            self._folder(v)
            for v in self._versions()
            if v < parts[-1] and v not in parts
        ]

    def discard_own_superseded(self, keep_writes: int) -> None:
        """Delete versions written by this instance that its recent commits no longer reference.

        Versions from earlier runs are never deleted.
        """
        if len(self._made_here) <= keep_writes:
            return
        recent_commits = map(self._commit_of, sorted(self._made_here)[-keep_writes:])
        commits = filter(None, [*recent_commits, self._last_commit()])
        referenced_versions = {part for commit in commits for part in commit.parts}
        for version in self._made_here - referenced_versions:
            self._files.release_folder(self._folder(version))
        self._made_here &= referenced_versions

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}-{version}"

    def _uri(self, version: int) -> str:
        return self._files.qualify(self._folder(version))

    def _versions(self) -> list[int]:
        split_names = (name.partition("-") for name in self._files.names_in(self.path))
        return sorted(
            int(number) for prefix, _, number in split_names if prefix == _VERSION
        )

    def _has_data(self, version: int) -> bool:
        return self._files.has_match(self._folder(version), "[!_.]*")

    def _commit_of(self, version: int) -> Commit | None:
        commit_path = f"{self._folder(version)}/{COMMIT_FILE}"
        if not self._files.exists(commit_path):
            return None
        return Commit(**json.loads(self._files.read_text(commit_path)))

    def _last_commit(self) -> Commit | None:
        return next(
            filter(None, map(self._commit_of, reversed(self._versions()))), None
        )

    def _required_commit(self) -> Commit:
        commit = self._last_commit()
        if commit is None:
            raise MissingTableError(f"no finished table at {self.path}")
        return commit

    def _write(self, df: DataFrame, buckets: BucketSpec | None = None) -> int:
        version = max(self._versions(), default=0) + 1
        self._files.claim_folder(self._folder(version))
        self._made_here.add(version)
        writer = df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
        if buckets:
            buckets.save(self.spark, writer, self._uri(version))
        else:
            writer.parquet(self._folder(version), "append", self._partition_by or None)
        return version

    def _publish(self, version: int, commit: Commit) -> None:
        commit_path = f"{self._folder(version)}/{COMMIT_FILE}"
        self._files.write_text(commit_path, json.dumps(commit._asdict()))

    def _merge_newest(self, commit: Commit) -> list[int]:
        """Compact the last two parts, plus each preceding part no larger than the running total."""
        sizes = [self._files.bytes_in(self._folder(part)) for part in commit.parts]
        start = max(len(sizes) - 2, 0)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        merged = self._read_parts(commit.parts[start:], commit.schema)
        return [
            *commit.parts[:start],
            self._write(merged.hint("rebalance", *self._partition_by)),
        ]

    def _read_parts(self, parts: list[int], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        reader = self.spark.read.schema(schema)
        paths = map(self._folder, parts)
        if self._partition_by:
            return union_all(map(reader.parquet, paths)).select(schema.names)
        return reader.parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where updates write only the changed rows.

    Upserts append their rows, and reads return the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_parts: int = 32,
    ):
        super().__init__(spark, path, partition_by, max_parts)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Insert `df`, replacing existing rows with matching keys. Keys must be unique in `df`."""
        self.append(df, metadata)

    def _read_parts(self, parts: list[int], schema_json: dict) -> DataFrame:
        read = super()._read_parts
        if len(parts) == 1:
            return read(parts, schema_json)
        df = union_all(
            read([part], schema_json).withColumn("_part", F.lit(part)) for part in parts
        )
        columns = df.columns[:-1]
        latest = (
            F.max_by(name, "_part").alias(name)
            for name in columns
            if name not in self.keys
        )
        return df.groupBy(self.keys).agg(*latest).select(columns)
