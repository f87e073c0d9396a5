"""Profile raw deliveries before loading: schema inference, record previews and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.strict_json import json_fields, json_names
from reelmood.operators.frames import evaluate_once, top_n_per_group
from reelmood.operators.joins import skew_join
from reelmood.schemas import STAGING
from reelmood.sources.lines import read_lines

DEADLINE_HOUR = 7


def infer_fields(feed_lines: DataFrame) -> DataFrame:
    """Infer each top-level field's type per JSON source, with its occurrence and null counts.

    Unlike Spark's schema inference, this reports type conflicts as 'mixed' instead of widening to
    string. The per-field counts help identify rare and misspelt fields.
    """
    fields_df = _filter_by_format(feed_lines, "json").select(
        "source", F.inline(json_fields(F.col("line"))).alias("field_name", "kind")
    )
    type_counts_df = fields_df.groupBy("source", "field_name", "kind").agg(
        F.count("*").alias("rows")
    )
    observed_types = F.sort_array(F.collect_set(F.nullif("kind", F.lit("null"))))
    inferred_type = (
        F.when(
            F.size(observed_types) <= 1,
            F.coalesce(F.get(observed_types, 0), F.lit("null")),
        )
        .when(observed_types == F.array(F.lit("integer"), F.lit("number")), "number")
        .otherwise("mixed")
    )
    return type_counts_df.groupBy("source", "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("rows").alias("present_rows"),
        F.sum(F.when(F.col("kind") == "null", F.col("rows")).otherwise(0)).alias(
            "null_rows"
        ),
    )


def preview(feed_lines: DataFrame, records: int = 5) -> DataFrame:
    """Return each source's first well-formed records, with the field names found in the files."""
    key_cols = ["source", "file_name", "line_no"]
    parsed_df = evaluate_once(
        _filter_by_format(feed_lines, "json"), "names", json_names(F.col("line"))
    )
    valid_json_df = parsed_df.filter(F.isnotnull("names"))

    headers_df = feed_lines.filter(F.col("line_no") == 1).select(
        "file_name", F.split("line", "\t").alias("names")
    )
    tsv_df = _filter_by_format(feed_lines, "tsv").filter(
        (F.col("line_no") > 1) & (F.col("line") != "")
    )
    valid_tsv_df = skew_join(tsv_df, headers_df, "file_name").filter(
        F.size(F.split("line", "\t")) == F.size("names")
    )

    valid_df = valid_json_df.unionByName(valid_tsv_df).select(
        *key_cols, "names", "line"
    )
    return top_n_per_group(valid_df, "source", key_cols[1:], records).select(
        "source",
        "position",
        *key_cols[1:],
        F.sort_array("names").alias("field_names"),
        "line",
    )


def preview_files(
    spark: SparkSession, path: str, source: str, records: int = 5
) -> DataFrame:
    """Run `preview` on one source's uncompressed or gzipped files."""
    return preview(read_lines(spark, path).withColumn("source", F.lit(source)), records)


def summarize_delivery_delays(
    archives: DataFrame, deadline_hour: int = DEADLINE_HOUR
) -> DataFrame:
    """Count late deliveries and compute the maximum delay per source and due date."""
    deadline = F.col("due_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(deadline_hour)
    )
    late_count = F.count_if(F.col("landed_at") > deadline)
    delay_seconds = (F.max("landed_at") - deadline).cast("bigint")
    return archives.groupBy("source", "due_date").agg(
        F.count("*").alias("deliveries"),
        late_count.alias("late_count"),
        F.max("landed_at").alias("last_landed_at"),
        F.greatest(delay_seconds, F.lit(0)).alias("max_delay_seconds"),
        (late_count > 0).alias("alert"),
    )


def _filter_by_format(feed_lines: DataFrame, file_format: str) -> DataFrame:
    sources = (
        name for name, spec in STAGING.items() if spec.file_format == file_format
    )
    return feed_lines.filter(F.col("source").isin(*sources))
