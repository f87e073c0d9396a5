"""Predefined queries over the raw deliveries in a folder of input tables.

Queries that write output do so at `location`, which defaults to a new working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.operators.frames import union_labelled
from reelmood.runtime import tidy_run, new_work_folder
from reelmood.schemas import STAGING
from reelmood.sources import archives, landing, profiling, records
from reelmood.sources.corpus import TRAINING_SOURCE, filter_valid_records, read_corpus
from reelmood.sources.inputs import InputTables
from reelmood.sources.lines import read_file_lines
from reelmood.sources.staging import StagingTable
from reelmood.sources.stored import Table


def expand_archives(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Unpack every downloaded archive, and list its members with their size and checksum."""
    with landing.landed(InputTables(spark, data_dir).archives) as folder:
        files_df = landing.list_archives(spark, folder)
        manifest_df = archives.unpack_archives(
            files_df, location or new_work_folder(spark, "unpacked")
        )
    return manifest_df.filter(F.col("status") != archives.NO_MEMBERS).select(
        landing.extract_archive_id(), "member_name", "status", "size_bytes", "sha256"
    )


def read_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the downloaded training corpus."""
    with landing.landed(
        InputTables(spark, data_dir).archives, [TRAINING_SOURCE]
    ) as folder:
        corpus_df = read_corpus(spark, folder)
    return filter_valid_records(corpus_df).select(
        landing.extract_archive_id(), "text", "sentiment"
    )


def load_films_json(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the films staging table from the feed's JSON Lines files, mapping fields by name."""
    return _load_feed(InputTables(spark, data_dir), "films", location, strict)


def load_reviews_json(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the reviews staging table from the feed's JSON Lines files, mapping fields by name."""
    return _load_feed(InputTables(spark, data_dir), "reviews", location, strict)


def load_credits_tsv(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the credits staging table from the feed's TSV files, mapping fields by position."""
    return _load_feed(InputTables(spark, data_dir), "credits", location, strict)


def load_people_tsv(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the people staging table from the feed's TSV files, mapping fields by position."""
    return _load_feed(InputTables(spark, data_dir), "people", location, strict)


def load_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine every feed line that would fail a strict load, with its rejection reason."""
    lines_df = InputTables(spark, data_dir).feed_lines
    rejects = {
        source: records.rejected(records.parse_feed(lines_df, source))
        for source in STAGING
    }
    quarantine = Table(spark, location or new_work_folder(spark, "quarantine"))
    return quarantine.replace(union_labelled("source", rejects))


def infer_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types present in the JSON feeds."""
    return profiling.infer_fields(InputTables(spark, data_dir).feed_lines)


def preview_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each source in the feed."""
    return profiling.preview(InputTables(spark, data_dir).feed_lines)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery delays against the morning deadline, per source and due date."""
    return profiling.summarize_delivery_delays(InputTables(spark, data_dir).archives)


def _load_feed(
    data: InputTables, source: str, location: str | None, strict: bool
) -> DataFrame:
    spark, spec = data.spark, STAGING[source]
    table = StagingTable(
        spark, location or new_work_folder(spark, f"staging-{source}"), spec
    )
    with tidy_run(spark):
        lines_df = data.feed_lines.filter(F.col("source") == source)
        folder = new_work_folder(spark, "feed")
        files_df = landing.land_feed(
            lines_df, folder, gzipped=spec.file_format == "tsv"
        )
        table.load(read_file_lines(files_df), strict)
    return table.rows()
