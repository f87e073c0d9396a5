"""Queries that run each corpus operator over a full table with production settings.

Every query takes a session and a directory containing `documents.parquet` or `embeddings.parquet`.
Queries that rewrite text return counts and a digest for auditing and comparing runs; call the
operators directly to get the rewritten text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.encoders import token_count
from reelmood.llm.line_dedup import remove_common_lines
from reelmood.llm.mixing import balance_corpus
from reelmood.llm.near_dedup import NearDedupSettings, group_near_duplicates
from reelmood.llm.neighbours import build_index, search_index
from reelmood.llm.packing import pack_in_length_buckets
from reelmood.llm.quality import METRICS, apply_quality_rules
from reelmood.llm.secret_scan import BASE_RULES, BlobLedger
from reelmood.llm.substring_dedup import remove_repeated_passages
from reelmood.llm.suffix_dedup import remove_repeated_bytes
from reelmood.llm.token_counts import context_limit_table, length_histogram
from reelmood.runtime import materialize, spread, new_work_folder

CONTEXT_LIMITS = [2**power for power in range(7, 18)]


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of three-word shingles."""
    settings = NearDedupSettings(shingle_words=3, min_percent=85)
    return group_near_duplicates(spread(_read_texts(spark, sf_dir)), settings)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, per-source boilerplate counts and quality flags."""
    docs = spread(read_documents(spark, sf_dir).select("doc_id", "text", "source"))
    result_cols = [
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "boilerplate_chars",
        "depleted",
    ]
    return apply_quality_rules(docs).select("doc_id", *METRICS, *result_cols)


def length_bucket_batches(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign sequences of up to 2,048 tokens to batches and slots in 16 optimal length buckets."""
    return pack_in_length_buckets(
        spread(_read_texts(spark, sf_dir)), token_count("text", vocabulary)
    )


def token_length_histogram(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the documents and tokens that fit each document length and common context limit."""
    histogram = length_histogram(
        spread(_read_texts(spark, sf_dir)), token_count("text", vocabulary)
    )
    return context_limit_table(histogram, CONTEXT_LIMITS)


def balanced_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sampling probabilities and `kept` flags that balance sources, languages and topics."""
    balanced = balance_corpus(read_documents(spark, sf_dir))
    metadata_cols = ["doc_id", "source", "lang", "topic", "n_tokens"]
    return balanced.select(*metadata_cols, "probability", "kept", "fit_error")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    index = materialize(build_index(embeddings))
    return search_index(index, embeddings.filter(F.col("vec_id") % 100 == 0))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word passages that occur in earlier documents."""
    deduplicated = remove_repeated_passages(_read_texts(spark, sf_dir))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _retained_text_digest(single_spaced)
    )


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing lines that occur in ten or more documents."""
    cleaned = remove_common_lines(_read_texts(spark, sf_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _retained_text_digest(F.col("text"))
    )


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing every repeated 200-byte substring."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, sf_dir))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def secret_findings(
    spark: SparkSession, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secrets by kind and span. Reuse a `ledger` for incremental reruns."""
    ledger = BlobLedger(spark, ledger or new_work_folder(spark, "secret-ledger"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text")


def _retained_text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias("kept_sha256")
