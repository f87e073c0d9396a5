"""Read-only reconciliation of the current snapshots of two stored warehouses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmood.operators.frames import union_labelled
from reelmood.plans.warehouse import Warehouse
from reelmood.quality.coverage import KeySets, missing_key_counts
from reelmood.quality.gates import run_id_checks
from reelmood.schemas import DIMENSION_BY_KEY, STAR


def find_missing_target_keys(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    key_queries: Mapping[str, tuple[str, str]],
    strict: bool = False,
) -> DataFrame:
    """Return the distinct source keys missing from the target, with their `source_rows` counts.

    `key_queries` maps each `check_name` to the SQL queries that select the source and target keys.
    Keys are compared on all columns using null-safe equality. With `strict`, any missing key
    raises an error that shows the first of the missing keys.
    """
    source = Warehouse(spark, source_path).star()
    target = Warehouse(spark, target_path).star()
    checks = {
        name: KeySets(source.sql(source_sql), target.sql(target_sql))
        for name, (source_sql, target_sql) in key_queries.items()
    }
    if strict:
        run_id_checks(checks, strict=True)
    missing_keys = {
        name: missing_key_counts(*key_sets) for name, key_sets in checks.items()
    }
    return union_labelled("check_name", missing_keys)


def find_missing_star_keys(
    spark: SparkSession, source_path: str, target_path: str, strict: bool = False
) -> DataFrame:
    """Run `find_missing_target_keys` on each star table's primary key, labelled by `table_name`."""
    key_queries = {
        name: (f"SELECT {', '.join(spec.primary_key)} FROM {name}",) * 2
        for name, spec in STAR.items()
    }
    missing_keys = find_missing_target_keys(
        spark, source_path, target_path, key_queries, strict
    )
    return missing_keys.select(
        missing_keys["check_name"].alias("table_name"), *DIMENSION_BY_KEY, "source_rows"
    )
