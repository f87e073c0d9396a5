"""From raw documents to training batches: filter, deduplicate, balance and pack.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve their input columns and update `n_chars` when a text is shortened. Null ids,
sources and languages pass through every stage, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.encoders import token_count
from reelmood.llm.line_dedup import remove_common_lines
from reelmood.llm.mixing import balance_corpus
from reelmood.llm.near_dedup import drop_near_duplicates
from reelmood.llm.packing import pack_in_length_buckets
from reelmood.llm.quality import apply_quality_rules
from reelmood.llm.queries import read_documents
from reelmood.llm.rows import WORD_PATTERN, restore_columns, alias_passthrough_columns
from reelmood.runtime import materialize, scratch_folder, tidy_run, new_work_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop low-quality documents.

    Drops texts that are short, repetitive, boilerplate-heavy, null or empty.
    """
    return _apply_stage(docs, lambda df: apply_quality_rules(df).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and drop documents left with no words.

    Texts that were already null or blank are kept unchanged.
    """
    should_keep = (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _apply_stage(docs, lambda df: remove_common_lines(df).filter(should_keep))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle overlap).

    Duplicate rows are reduced to one. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the corpus by word count, balancing sources, languages and topics.

    Null counts as a separate source or language. Duplicate rows are kept or dropped together.
    """
    return _apply_stage(docs, lambda df: balance_corpus(df).filter("kept"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch. A null or empty text gets a row but no batch."""
    return pack_in_length_buckets(docs, token_count("text"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batches made from `documents.parquet`.

    Each stage's result is written as Parquet and read back, and is removed once the next is safe.
    """
    docs = read_documents(spark, sf_dir)

    def materialize_stage(
        stage: Callable[..., DataFrame], df: DataFrame, folder: str
    ) -> DataFrame:
        with tidy_run(spark):
            return materialize(stage(spark, df, sf_dir), f"{folder}/rows")

    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            with stack.pop_all():
                docs = materialize_stage(
                    stage, docs, stack.enter_context(scratch_folder(spark, name))
                )
        return materialize_stage(last_stage, docs, new_work_folder(spark, last_name))


def _apply_stage(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator`, recompute `n_chars` and return only the original columns of `docs`."""
    result_df = operator(
        alias_passthrough_columns(docs, "doc_id", "text", "lang", "source", "n_chars")
    )
    return restore_columns(
        result_df.withColumn("n_chars", F.length("text").cast("long")), docs
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the batches")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with tidy_run(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
