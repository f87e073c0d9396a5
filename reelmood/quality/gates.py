"""Data quality gates that run as part of a job and can fail it in strict mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.errors import QualityError
from reelmood.operators.frames import (
    materialize_locally,
    total,
    union_all,
    union_labelled,
)
from reelmood.operators.star import StagingSource, StarSchema
from reelmood.quality import constraints, coverage
from reelmood.quality.reconciliation import reconcile

_MAX_REPORTED_IDS = 20


def get_failed_checks(results_df: DataFrame) -> list[dict]:
    """Collect the failed checks from a DataFrame with one row per check."""
    return [
        row.asDict()
        for row in results_df.filter(~F.col("passed")).drop("passed").collect()
    ]


def require_passed(results_df: DataFrame) -> None:
    """Raise a `QualityError` listing every failed check, if there are any."""
    if failed_checks := get_failed_checks(results_df):
        raise QualityError("failed checks: " + "; ".join(map(str, failed_checks)))


def run_gates(star: StarSchema, strict: bool = False) -> DataFrame:
    """Run the two pre-report quality gates using `run_id_checks`."""
    return run_id_checks(coverage.get_gate_keys(star), strict)


def run_id_checks(
    checks: dict[str, coverage.KeySets], strict: bool = False
) -> DataFrame:
    """Eagerly count the missing IDs for each named check.

    If `strict` is set and any are missing, raise a `QualityError` listing the first few.
    """
    counts = {
        name: coverage.summarize_missing_keys(*keys) for name, keys in checks.items()
    }
    results_df = materialize_locally(union_labelled("check_name", counts))

    def format_failure(check_name: str, missing_ids: int, **_: int) -> str:
        missing_df = coverage.find_missing_keys(*checks[check_name])
        sample_rows = missing_df.orderBy(missing_df.columns).take(_MAX_REPORTED_IDS)
        sample_ids = [row[0] if len(row) == 1 else tuple(row) for row in sample_rows]
        return f"{check_name} misses {missing_ids} ids: {sample_ids}"

    if strict and (failed_checks := get_failed_checks(results_df)):
        raise QualityError(
            "; ".join(format_failure(**check) for check in failed_checks)
        )
    return results_df


def run_acceptance(
    staging: StagingSource, star: StarSchema, strict: bool = False
) -> DataFrame:
    """Eagerly run all ten row count, coverage and domain checks.

    If `strict` is set, failures are raised only after every check has run.
    """
    count_checks = reconcile(staging, star).select(
        F.concat(F.lit("count_"), "check_name").alias("check_name"),
        F.abs(F.col("source_count") - F.col("target_count")).alias("violations"),
    )
    coverage_checks = coverage.count_uncovered_rows(star).select(
        F.concat(F.lit("covered_"), "kind").alias("check_name"),
        F.col("rows").alias("violations"),
    )
    domain_check = constraints.check_class_domain(
        star.film_facts, star.cast_fact_classes
    ).select(
        F.lit("class_domain").alias("check_name"),
        (~F.col("passed")).cast("int").alias("violations"),
    )
    violations = total("violations")
    results_df = materialize_locally(
        union_all([count_checks, coverage_checks, domain_check])
        .groupBy("check_name")
        .agg(violations.alias("violations"), (violations == 0).alias("passed"))
    )
    if strict:
        require_passed(results_df)
    return results_df
