"""Spark session setup, shared scratch storage, and checkpointing and caching of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from typing import TypeVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet stores no statistics for the default timestamp type, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Journal responses can exceed 100 KB each, and the default batch size would hold 4096 of them in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Serialize checkpoints with Kryo, and clean them up once they are no longer referenced.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch generates the same code. These two settings keep the compiled code cached, even across query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fillbook").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any storage that Spark supports."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any storage that Spark supports."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    scratch_path = new_scratch_path(spark, label)
    try:
        yield scratch_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that later reads are consistent and survive executor loss."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute an integer aggregate (the row count by default) in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, (F.count("*") if agg_expr is None else agg_expr).alias("value")
        )
    )
    return materialized_df, observation.get.get("value") or 0


def write_and_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it, plus the row count.

    Intended for iterative joins. A checkpoint inherits the optimizer's size estimate, which every join
    multiplies until planning spends minutes on numbers with millions of digits. Files report their actual size.
    """
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        path
    ), observation.get.get("rows", 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, which may be unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is not None and (
        configured_dir is None or urlparse(configured_dir).path in current_dir
    ):
        return current_dir
    if configured_dir is None and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is kept for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="fillbook-", ignore_cleanup_errors=True)
