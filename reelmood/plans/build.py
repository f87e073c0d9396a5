"""The end-to-end warehouse job, from downloaded archives to the published report."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmood.functions.sentiment import REPORT_SCALE
from reelmood.models.store import load_model
from reelmood.operators.frames import union_labelled
from reelmood.plans.loading import load_staging
from reelmood.plans.report import ReportSql, with_position, publish_report, section
from reelmood.plans.training import Settings, train_from_archives
from reelmood.plans.warehouse import Warehouse
from reelmood.quality.census import row_counts
from reelmood.quality.gates import get_failed_checks, run_gates
from reelmood.runtime import run_concurrently

_log = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession,
    landing: str,
    model_path: str,
    warehouse_path: str,
    report_folder: str,
    as_of: datetime,
    strict_gates: bool = False,
    strict_load: bool = False,
    run_id: str | None = None,
    one_pass: bool = False,
    database: str | None = None,
    scale: float = REPORT_SCALE,
    statements: ReportSql = ReportSql(),
) -> DataFrame:
    """Load staging, build and score the star schema, run quality gates and publish the report.

    A failed gate always blocks the report. With `strict_gates` it also fails the run, as a
    rejected line does with `strict_load`. Pass the `run_id` of an interrupted run to resume it.
    `one_pass` writes the facts already scored, which is cheaper than updating them but leaves the
    old facts in place until scoring is done. The tables are registered in `database`, if given.
    `scale` and `statements` are passed to `publish_report`.

    Returns rows in the report's schema: section 'table' with row counts, section 'gate' with
    missing id counts, and the report's own sections if it was published.
    """
    model = load_model(spark, model_path)
    warehouse = Warehouse(spark, warehouse_path, database)
    load_staging(landing, warehouse.staging, strict_load, run_id)
    build = warehouse.build_in_one_pass if one_pass else warehouse.build
    build(warehouse.staging, model, run_id)

    star = warehouse.star()
    gate_results = run_gates(star, strict_gates)
    summary = union_labelled(
        "section",
        {
            "table": section(
                with_position(row_counts(star), "table_name"),
                label="table_name",
                value="row_count",
            ),
            "gate": section(
                with_position(gate_results, "check_name"),
                label="check_name",
                value="missing_ids",
            ),
        },
    )
    if failed_checks := get_failed_checks(gate_results):
        _log.warning("the report is withheld because of %s", failed_checks)
        return summary
    return summary.unionByName(
        publish_report(star, report_folder, as_of, scale, statements)
    )


def train_and_build(
    spark: SparkSession,
    landing: str,
    model_path: str,
    warehouse_path: str,
    report_folder: str,
    as_of: datetime,
    settings: Settings,
    strict_load: bool = False,
    run_id: str | None = None,
    **build_options: object,
) -> DataFrame:
    """Train and save a classifier, then run `build_warehouse` with the reloaded model.

    The staging load needs no model, so it runs concurrently on the cores that training leaves
    idle, and the build resumes from there. The star tables are not modified unless both succeed.
    """
    run_id = run_id or uuid.uuid4().hex
    staging = Warehouse(spark, warehouse_path).staging
    train = partial(train_from_archives, spark, landing, model_path, settings)
    run_concurrently(
        spark, [train, partial(load_staging, landing, staging, strict_load, run_id)]
    )
    paths = landing, model_path, warehouse_path, report_folder
    return build_warehouse(
        spark, *paths, as_of, strict_load=strict_load, run_id=run_id, **build_options
    )
