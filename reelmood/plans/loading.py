"""Load archives from the landing directory into the four staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.frames import total, union_all, union_labelled
from reelmood.operators.star import StagingSource
from reelmood.runtime import run_concurrently, tidy_run, new_work_folder
from reelmood.schemas import STAGING
from reelmood.sources import archives
from reelmood.sources.landing import list_archives
from reelmood.sources.lines import read_file_lines
from reelmood.sources.staging import StagingArea
from reelmood.sources.stored import PendingWrite

_SOURCE_KEYS = {"films": "id", "reviews": "id", "credits": "tconst", "people": "nconst"}


def load_staging(
    landing: str, area: StagingArea, strict: bool = False, run_id: str | None = None
) -> None:
    """Overwrite the staging tables from the archives, unless `run_id` has already loaded them.

    Unreadable archives, unsafe members and invalid lines are quarantined. With `strict`, an invalid
    line fails the load instead and leaves all four tables unchanged. Archives are extracted first
    because plain text, unlike ZIP or gzip, is splittable: one large member is parsed in parallel.
    """
    area.manifest.publish_followers()
    if run_id and area.manifest.notes.get("run_id") == run_id:
        return
    spark = area.spark
    with tidy_run(spark):
        pending_archives = list_archives(spark, landing, list(STAGING))
        manifest = archives.extract_archives(
            pending_archives, new_work_folder(spark, "unpacked")
        )

        def prepare_staging_write(source: str) -> PendingWrite:
            files = archives.list_member_files(manifest).filter(
                F.col("source") == source
            )
            if STAGING[source].file_format == "json":
                files = files.filter(F.col("file_name").endswith(".json"))
            return area.table(source).draft_load(read_file_lines(files), strict)

        def prepare_manifest_write() -> PendingWrite:
            manifest_entries = manifest.drop("path", "draft")
            return area.manifest.draft_replacement(manifest_entries, {"run_id": run_id})

        tasks = [
            prepare_manifest_write,
            *(partial(prepare_staging_write, source) for source in STAGING),
        ]
        manifest_write, *staging_writes = run_concurrently(spark, tasks)
    manifest_write.publish([*staging_writes, *area.forgetting_deliveries()])


def store_staging(staged: StagingSource, area: StagingArea) -> None:
    """Overwrite the staging tables with the already loaded DataFrames in `staged`."""
    tasks = (
        partial(area.table(source).store, getattr(staged, source)) for source in STAGING
    )
    run_concurrently(area.spark, tasks)
    for pending_write in area.forgetting_deliveries():
        pending_write.publish()


def summarize_load(area: StagingArea) -> DataFrame:
    """Return archive and line counts by load outcome for each source, from the stored tables."""
    is_unreadable = F.col("status") == archives.UNREADABLE
    by_source = area.manifest.read().groupBy("source")
    archive_counts = by_source.agg(
        F.count_distinct(F.when(~is_unreadable, F.col("uri"))).alias("archives_read"),
        F.count_if(is_unreadable).alias("archives_unreadable"),
    )
    line_counts = union_labelled(
        "source",
        {
            source: area.table(source).counts(key)
            for source, key in _SOURCE_KEYS.items()
        },
    )
    counts = union_all([archive_counts, line_counts])
    return counts.groupBy("source").agg(
        *(total(name).alias(name) for name in counts.columns[1:])
    )
