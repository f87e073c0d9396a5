"""Spark session utilities for all jobs: shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import NamedTuple, TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelmood.errors import ReelmoodError
from reelmood.sources.files import HadoopFileSystem

T = TypeVar("T")

MAX_MODEL_BYTES = 1 << 30

_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. On a cluster such a folder
    would be private to one machine, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{checkpoint_dir} must be mounted on every machine of the cluster",
                stacklevel=1,
            )
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ReelmoodError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmood-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, cleaned up by the enclosing `tidy_run`, if any."""
    return (
        f"{_RUN_FOLDER.get() or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit."""
    folder = new_work_folder(spark, purpose)
    fs = HadoopFileSystem(spark, folder)
    fs.claim_folder(folder)
    try:
        yield folder
    finally:
        fs.release_folder(folder)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Delete every work folder created within this context on exit.

    Lazy results may depend on these folders, so write or collect them before exiting.
    """
    with scratch_folder(spark, "run") as folder:
        token = _RUN_FOLDER.set(folder)
        try:
            yield
        finally:
            _RUN_FOLDER.reset(token)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to shared storage once and read them back, so they survive executor loss."""
    path = path or new_work_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTables(NamedTuple):
    """Temporary storage for the intermediate results of one unit of work."""

    folder: str

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self.new_path())


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchTables]:
    """Provide scratch storage to `materialize` any number of results, all deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield ScratchTables(folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit."""
    with scratch_tables(rows.sparkSession, "scratch") as scratch:
        yield scratch.store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition `rows` to the default parallelism so that every core is used.

    Intended for steps that cost far more than the shuffle. Streams and inputs with more
    partitions than cores are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same catalog and configuration, but no temporary views."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
        return [future.result() for future in futures]


def broadcast_model(spark: SparkSession, weights: object, n_bytes: int) -> Broadcast:
    """Validate a model's size and broadcast its `weights` to every executor."""
    validate_model_size(n_bytes)
    return spark.sparkContext.broadcast(weights)


def validate_model_size(n_bytes: int) -> None:
    """Raise `ReelmoodError` if the model is too large for each task to hold in memory."""
    if n_bytes > MAX_MODEL_BYTES:
        raise ReelmoodError(
            f"a model of {n_bytes} bytes is over the limit of {MAX_MODEL_BYTES}"
        )
