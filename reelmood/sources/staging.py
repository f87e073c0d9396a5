"""Staging tables: one source's typed records, stored together with its quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.errors import RejectedLinesError
from reelmood.runtime import tidy_run
from reelmood.schemas import STAGING, SourceSpec
from reelmood.sources import records
from reelmood.sources.archives import UNREADABLE, UNSAFE
from reelmood.sources.lines import read_lines
from reelmood.sources.stored import PendingWrite, Table

_MAX_REPORTED_REJECTS = 5
_LINEAGE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
    "reason": "string",
}


class StagingTable:
    """Stores accepted records and rejected lines as two partitions of one table.

    This lets a load parse each line once and keeps the quarantine consistent with the loaded rows.
    """

    def __init__(self, spark: SparkSession, path: str, spec: SourceSpec):
        self.spec = spec
        self._table = Table(spark, path, partition_by=["status"])

    def load(self, lines_df: DataFrame, strict: bool = False) -> None:
        """Overwrite the table. If `strict`, fail on any rejected line and keep the existing data."""
        self.draft_load(lines_df, strict).publish()

    def load_files(self, path: str, strict: bool = False) -> None:
        """Run `load` on the uncompressed or gzipped JSON Lines or TSV files under `path`."""
        with tidy_run(self._table.spark):
            self.load(read_lines(self._table.spark, path), strict)

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with records that are already typed."""
        null_lineage = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMNS.items()
        }
        output_df = df.select(*self.spec.columns).withColumns(null_lineage)
        self._table.replace(output_df.withColumn("status", F.lit(records.ACCEPTED)))

    def draft_load(self, lines_df: DataFrame, strict: bool = False) -> PendingWrite:
        """Prepare the same overwrite as `load` without publishing it to readers."""
        pending_write = self._table.draft_replacement(self._parsed(lines_df))
        if strict:
            self._refuse_rejects(pending_write.rows())
        return pending_write

    def draft_addition(self, lines_df: DataFrame) -> PendingWrite:
        """Return a pending write that appends the records and rejected lines from `lines_df`."""
        return self._table.draft_addition(self._parsed(lines_df))

    def rows(self, *passthrough_cols: str) -> DataFrame:
        """Return the accepted records, including any `passthrough_cols` from their source lines."""
        return records.accepted(self._table.read(), self.spec, *passthrough_cols)

    def quarantine(self) -> DataFrame:
        return records.rejected(self._table.read())

    def counts(self, key: str) -> DataFrame:
        """Return one row with the counts of loaded rows, rejected rows and distinct `key` values."""
        return self._table.read().agg(
            F.count_if(F.col("status") == records.ACCEPTED).alias("rows_loaded"),
            F.count_if(F.col("status") == records.REJECTED).alias("rows_rejected"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    def _parsed(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = records.clear_non_rejected_lines(
            records.parse_lines(lines_df, self.spec)
        )
        return parsed_df.filter(F.col("status") != records.SKIPPED)

    def _refuse_rejects(self, pending_df: DataFrame) -> None:
        sample_rejects = records.rejected(pending_df).take(_MAX_REPORTED_REJECTS)
        if sample_rejects:
            details = "; ".join(
                f"{r.reason} in {r.file_name}: {r.line[:80]!r} (line {r.line_no})"
                for r in sample_rejects
            )
            raise RejectedLinesError(
                f"{self._table.path} cannot take lines such as {details}"
            )


class StagingArea:
    """The four staging tables in one folder, with the manifest of their source archives.

    `deliveries` tracks the files appended to the tables since the last full load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest = Table(spark, f"{self.path}/manifest")
        self.deliveries = Table(spark, f"{self.path}/deliveries")

    def table(self, source: str) -> StagingTable:
        return StagingTable(self.spark, f"{self.path}/{source}", STAGING[source])

    def forgetting_deliveries(self) -> list[PendingWrite]:
        """Return writes that clear `deliveries`. Publish with a full load to allow re-ingestion."""
        if not self.deliveries.exists():
            return []
        return [self.deliveries.draft_replacement(self.deliveries.read().limit(0))]

    def quarantined_archives(self) -> DataFrame:
        """Return the unreadable archives and unsafe members quarantined by the last load."""
        quarantined_df = self.manifest.read().filter(
            F.col("status").isin(UNREADABLE, UNSAFE)
        )
        return quarantined_df.select("source", "uri", "member_name", "status")

    @property
    def films(self) -> DataFrame:
        return self.table("films").rows()

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews").rows()

    @property
    def credits(self) -> DataFrame:
        return self.table("credits").rows()

    @property
    def people(self) -> DataFrame:
        return self.table("people").rows()
