"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scrapledger.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default 100-entry cache can retain for the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

T = TypeVar("T")
K = TypeVar("K")

# Intermediate directories created within the innermost scratch_space().
_SCRATCH: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and cluster sizing come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors can access.

    If no checkpoint directory is set, local mode falls back to a temporary directory. On a
    cluster this raises ``RuntimeError``, because node-local files are lost if the node fails.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scrapledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[..., Any]]:
    """On exit, delete the files that :func:`materialize` and :func:`stored` wrote in the block.

    Yields a function that runs a callable in the outer context, for results that must be kept.
    """
    scratch_paths, outer_context = [], copy_context()
    token = _SCRATCH.set(scratch_paths)
    try:
        yield outer_context.run
    finally:
        _SCRATCH.reset(token)
        for path in scratch_paths:
            folders.remove(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_paths := _SCRATCH.get()) is not None:
        scratch_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Unlike :func:`materialize`, this gives downstream steps a columnar scan of known size. AQE can
    split skewed keys in a join with that scan, but not in a join adjacent to an aggregate.
    """
    path = work_folder(rows.sparkSession, purpose)
    if (scratch_paths := _SCRATCH.get()) is not None:
        scratch_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe(
    rows: DataFrame, write: Callable[[DataFrame], T], aggregates: Mapping[K, Column]
) -> tuple[T, dict[K, Any]]:
    """Call ``write`` on ``rows`` and return its result with the aggregates observed as it ran."""
    observation = Observation()
    metric_columns = [
        column.alias(f"_{i}") for i, column in enumerate(aggregates.values())
    ]
    result = write(rows.observe(observation, *metric_columns))
    metrics = observation.get
    return result, {name: metrics[f"_{i}"] for i, name in enumerate(aggregates)}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a block; lost partitions are recomputed and no files are left behind."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that short ones don't leave executors idle.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor() as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
