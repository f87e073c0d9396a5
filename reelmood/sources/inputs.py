"""Input tables delivered by the collectors, stored as Parquet files or folders under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmood.schemas import STAGING

INPUT_SCHEMAS = {
    "films": f"{STAGING['films'].ddl}, fetched_at timestamp_ntz",
    "reviews": f"{STAGING['reviews'].ddl}, fetched_at timestamp_ntz",
    "credits": STAGING["credits"].ddl,
    "people": STAGING["people"].ddl,
    "labelled_reviews": "row_id bigint, text string, sentiment int",
    "feed_lines": (
        "file_name string, line_no bigint, source string, landed_at timestamp_ntz, line string"
    ),
    "archives": (
        "archive_id bigint, source string, file_name string, due_date date, "
        "landed_at timestamp_ntz, content binary"
    ),
}

BATCH_BYTES_PER_CORE = 512 << 20


class InputTables:
    """Reads `<folder>/<table>.parquet` lazily, so only the tables a job uses need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table as a file stream, with micro-batches sized to the cluster."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        # File streams only accept a single file via a glob pattern, which also matches a folder.
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            self.path(f"{{{table}}}")
        )

    @cached_property
    def films(self) -> DataFrame:
        return self.read("films")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @cached_property
    def credits(self) -> DataFrame:
        return self.read("credits")

    @cached_property
    def people(self) -> DataFrame:
        return self.read("people")

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        return self.read("labelled_reviews")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.read("feed_lines")

    @cached_property
    def archives(self) -> DataFrame:
        return self.read("archives")
