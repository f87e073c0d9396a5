"""Streaming ingestion of raw review lines, with per-file metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.models.base import SentimentModel
from reelmood.operators import star
from reelmood.operators.frames import total
from reelmood.operators.joins import count_by_key, skew_join
from reelmood.runtime import cached
from reelmood.schemas import CLASS_COLUMN, STAGING
from reelmood.sources import records
from reelmood.sources.lines import read_file_lines, stream_files
from reelmood.sources.stored import Table
from reelmood.streaming.batches import MicroBatch, StreamRunner


class ReviewIngest:
    """Parses, scores and appends reviews. Invalid lines are quarantined and never fail the query."""

    def __init__(self, spark: SparkSession, path: str):
        self.facts = Table(spark, f"{path}/facts")
        self.quarantine = Table(spark, f"{path}/quarantine")
        self._entries = Table(spark, f"{path}/account_entries")

    def start(
        self,
        lines: DataFrame,
        dim_films: DataFrame,
        model: SentimentModel,
        runner: StreamRunner,
    ) -> StreamingQuery:
        """Ingest a stream with `file_name`, `line_no` and `line` columns."""
        lines = lines.select("file_name", "line_no", "line")
        return runner.start(
            lines, lambda batch: self._take(batch, batch.rows, dim_films, model)
        )

    def start_on_folder(
        self,
        input_dir: str,
        dim_films: DataFrame,
        model: SentimentModel,
        runner: StreamRunner,
    ) -> StreamingQuery:
        """Ingest plain or gzipped JSON Lines files as they land in `input_dir`."""

        def process_batch(batch: MicroBatch) -> None:
            self._take(batch, read_file_lines(batch.rows), dim_films, model)

        return runner.start(stream_files(self.facts.spark, input_dir), process_batch)

    def accounts(self) -> DataFrame:
        """Return ingestion metrics per file, summed across all batches."""
        metrics = self._entries.read()
        return metrics.groupBy("file_name").agg(
            *(F.sum(c).alias(c) for c in metrics.columns[1:])
        )

    def _take(
        self,
        batch: MicroBatch,
        lines: DataFrame,
        dim_films: DataFrame,
        model: SentimentModel,
    ) -> None:
        with cached(_score_lines(lines, model)) as scored:
            batch.append(self.quarantine, records.rejected(scored))
            batch.append(self.facts, star.film_facts(dim_films, scored))
            batch.append(self._entries, _compute_file_metrics(scored, dim_films))


def _score_lines(lines: DataFrame, model: SentimentModel) -> DataFrame:
    """Parse and score each line into a narrow row.

    Only accepted lines have a film ID, and only rejected lines keep their raw text.
    """
    parsed = records.clear_non_rejected_lines(
        records.parse_lines(lines, STAGING["reviews"])
    )
    return model.classify(
        star.build_review_dimension(parsed, *lines.columns, "status", "reason")
    )


def _compute_file_metrics(scored: DataFrame, dim_films: DataFrame) -> DataFrame:
    status = F.col("status")
    fact_count = F.col("film_rows")
    joined = skew_join(
        scored, count_by_key(dim_films, "film_id", "film_rows"), "film_id", "left"
    )
    return joined.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(status == records.SKIPPED).alias("skipped"),
        F.count_if(status == records.REJECTED).alias("rejected"),
        F.count_if(status == records.ACCEPTED).alias("accepted"),
        F.count_if((status == records.ACCEPTED) & fact_count.isNull()).alias(
            "unmatched"
        ),
        total(fact_count).alias("fact_rows"),
        total(fact_count * F.col(CLASS_COLUMN)).alias("sentiment"),
    )
