"""CLI entry point: `python -m reelmood <command>` or `spark-submit reelmood/__main__.py ...`."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reelmood.catalog import all_queries
from reelmood.errors import ReelmoodError
from reelmood.functions.sentiment import REPORT_SCALE
from reelmood.models.recurrent_training import RecurrentSettings
from reelmood.models.rmsprop import RMSprop
from reelmood.models.store import load_model
from reelmood.models.word_training import WordSettings
from reelmood.plans.backfill import backfill, runs_table
from reelmood.plans.build import build_warehouse
from reelmood.plans.increment import ingest_delivery
from reelmood.plans.report import ReportSql, publish_report
from reelmood.plans.training import train_from_archives
from reelmood.plans.warehouse import Warehouse
from reelmood.quality.census import profile_growth
from reelmood.quality.comparison import find_missing_star_keys
from reelmood.quality.coverage import KeySets
from reelmood.quality.gates import run_acceptance, run_id_checks
from reelmood.runtime import tidy_run
from reelmood.sources.inputs import InputTables

Handler = Callable[[SparkSession, Namespace], DataFrame]

_MODEL_KINDS = {"word": WordSettings, "recurrent": RecurrentSettings}
_TRAINING_SETTINGS = {
    **dict.fromkeys(
        ["max_length", "vocab_size", "max_iterations", "dimensions", "units"], int
    ),
    **dict.fromkeys(
        ["batch_size", "epochs", "replicas", "max_local_batches", "seed"], int
    ),
    **dict.fromkeys(["penalty", "dropout", "learning_rate"], float),
}
_LOCATIONS = {
    "landing": "folder of downloaded archives, with one subfolder per source",
    "model": "location of the saved classifier",
    "warehouse": "folder of the star tables",
    "target": "folder of the star tables that should hold all keys of the warehouse",
    "delivery": "table <name>.parquet of feed lines, or folder of unpacked files by source",
    "reports": "folder of the dated reports",
    "data": "folder of input tables, one <name>.parquet each",
    "folder": "where this stream keeps its tables and its checkpoint",
}
_SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on a `ReelmoodError`, such as a failed check."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmood").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"reelmood {options.command}").getOrCreate()
    try:
        with tidy_run(spark):
            result_df = options.handler(spark, options)
            if options.output:
                result_df.write.parquet(options.output)
            else:
                result_df.show(_SHOWN_ROWS, truncate=60)
    except ReelmoodError as error:
        print(f"reelmood: {error}", file=sys.stderr)
        return 1
    return 0


def _get_provided_options(
    options: Namespace, names: Iterable[str], supported: Collection[str]
) -> dict:
    """Return the options in `names` that were set. Raise if any of them is unsupported."""
    provided = {
        name: vars(options)[name] for name in names if vars(options)[name] is not None
    }
    if unsupported := [name for name in provided if name not in supported]:
        raise ReelmoodError(
            f"these settings do not apply here: {', '.join(unsupported)}"
        )
    return provided


def _get_report_sql(options: Namespace) -> ReportSql:
    return ReportSql(options.films_sql, options.years_sql, options.cast_sql)


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """train a classifier on the downloaded corpus and save it"""
    settings_cls = _MODEL_KINDS[options.kind]
    supported = [
        field.name.replace("optimizer", "learning_rate")
        for field in fields(settings_cls)
    ]
    settings = _get_provided_options(options, _TRAINING_SETTINGS, supported)
    if "learning_rate" in settings:
        settings["optimizer"] = RMSprop(settings.pop("learning_rate"))
    return train_from_archives(
        spark, options.landing, options.model, settings_cls(**settings)
    )


def _build(spark: SparkSession, options: Namespace) -> DataFrame:
    """load the archives, build, score and validate the star schema, and publish the report"""
    return build_warehouse(
        spark,
        landing=options.landing,
        model_path=options.model,
        warehouse_path=options.warehouse,
        report_folder=options.reports,
        as_of=options.as_of,
        strict_gates=not options.lenient_gates,
        strict_load=options.strict_load,
        run_id=options.run_id,
        one_pass=options.one_pass,
        database=options.database,
        scale=options.scale,
        statements=_get_report_sql(options),
    )


def _increment(spark: SparkSession, options: Namespace) -> DataFrame:
    """ingest a delivery into an existing warehouse, scoring only the delivered texts"""
    warehouse = Warehouse(spark, options.warehouse)
    star_before = warehouse.star()
    ingest_delivery(
        spark, options.warehouse, options.delivery, options.model, options.database
    )
    return profile_growth(star_before, warehouse.star()).orderBy("table_name", "year")


def _compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """list the warehouse keys that are missing from the target warehouse"""
    return find_missing_star_keys(
        spark, options.warehouse, options.target, options.strict
    )


def _run_acceptance_checks(spark: SparkSession, options: Namespace) -> DataFrame:
    """run the ten acceptance checks on an existing warehouse"""
    warehouse = Warehouse(spark, options.warehouse)
    return run_acceptance(warehouse.staging, warehouse.star(), options.strict)


def _check_ids(spark: SparkSession, options: Namespace) -> DataFrame:
    """fail if any key returned by the first SQL query is missing from the second"""
    expected_df = Warehouse(spark, options.warehouse).sql(options.statements[0])
    actual_df = Warehouse(spark, options.target or options.warehouse).sql(
        options.statements[1]
    )
    return run_id_checks(
        {"the second query": KeySets(expected_df, actual_df)}, strict=True
    )


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """publish the report for an existing warehouse, ignoring quality gates"""
    star = Warehouse(spark, options.warehouse).star()
    return publish_report(
        star, options.reports, options.as_of, options.scale, _get_report_sql(options)
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """run SQL over the star tables"""
    return Warehouse(spark, options.warehouse).sql(options.statement)


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """backfill the totals of past daily runs"""
    inputs = InputTables(spark, options.data)
    runs = runs_table(spark, f"{options.warehouse}/daily_runs")
    model = load_model(spark, options.model)
    backfill(inputs.films, inputs.reviews, model, runs, options.first, options.last)
    return runs.read().orderBy("run_date")


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """run a built-in query on a folder of input tables"""
    return _run_catalog_query(spark, options, "location")


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """run a built-in streaming query on the files that arrived since its last run"""
    return _run_catalog_query(spark, options, "folder", "state_partitions", "salts")


def _run_catalog_query(
    spark: SparkSession, options: Namespace, *option_names: str
) -> DataFrame:
    query = all_queries()[options.name]
    query_kwargs = _get_provided_options(
        options, option_names, inspect.signature(query).parameters
    )
    return query(spark, options.data, **query_kwargs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelmood")
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Handler, *locations: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        return command

    train = add_command("train", _train, "landing", "model")
    train.add_argument("--kind", choices=_MODEL_KINDS, default="word")
    for name, arg_type in _TRAINING_SETTINGS.items():
        train.add_argument(f"--{name.replace('_', '-')}", type=arg_type)

    build = add_command("build", _build, "landing", "model", "warehouse", "reports")
    build.add_argument(
        "--strict-load", action="store_true", help="fail on any rejected line"
    )
    build.add_argument(
        "--lenient-gates", action="store_true", help="only withhold the report"
    )
    build.add_argument("--run-id", help="name the run; the same name again resumes it")
    build.add_argument(
        "--one-pass", action="store_true", help="write the facts already scored"
    )

    report = add_command("report", _report, "warehouse", "reports")
    for command in (build, report):
        now = datetime.now(timezone.utc)
        command.add_argument("--as-of", type=datetime.fromisoformat, default=now)
        command.add_argument(
            "--scale", type=float, default=REPORT_SCALE, help="the neutral score"
        )
        for part in ReportSql._fields:
            command.add_argument(
                f"--{part}-sql", help=f"your own SQL for the totals of the {part}"
            )

    increment = add_command("increment", _increment, "warehouse", "delivery", "model")
    for command in (build, increment):
        command.add_argument(
            "--database", help="publish the tables by name in this database"
        )

    add_command("accept", _run_acceptance_checks, "warehouse").add_argument(
        "--strict", action="store_true"
    )
    add_command("sql", _sql, "warehouse").add_argument("statement")
    add_command("compare", _compare, "warehouse", "target").add_argument(
        "--strict", action="store_true"
    )
    check_ids = add_command("check-ids", _check_ids, "warehouse")
    check_ids.add_argument("statements", nargs=2, metavar="sql")
    check_ids.add_argument(
        "--target", help="run the second query on this other warehouse"
    )

    backfill_command = add_command("backfill", _backfill, "data", "model", "warehouse")
    backfill_command.add_argument("--first", type=date.fromisoformat)
    backfill_command.add_argument("--last", type=date.fromisoformat)

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--location", help="keep what the query stores here")

    stream = add_command("stream", _stream, "data", "folder")
    stream.add_argument(
        "name", choices=[n for n in all_queries() if n.startswith("stream_")]
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed by the stream's first run"
    )
    stream.add_argument(
        "--salts", type=int, help="partitions of state for one film's reviews"
    )
    commands.add_parser("list", help="list the ready-made queries")
    return parser
