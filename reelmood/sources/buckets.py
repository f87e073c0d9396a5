"""Parquet folders bucketed and sorted by a key to avoid shuffles in joins.

Spark reads bucketing metadata only from its catalog. These helpers register a folder as an external
table just long enough to write or open it, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """A layout of `count` buckets, hashed on column `key`."""

    key: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so each bucket is written as a single file."""
        return df.repartition(self.count, self.key)

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        """Write bucketed files to `folder`, which must be new or empty."""
        with _temporary_table(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
            bucketed_writer.saveAsTable(table_name, format="parquet", path=folder)

    def read(self, spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
        """Read the bucketed files at the fully qualified URI `folder`.

        Do not union these reads: Spark 4.1 can group the union incorrectly, treating it as bucketed
        after disabling bucketing on the underlying scans.
        """
        bucket_clause = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_clause} "
                f"LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelmood_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
