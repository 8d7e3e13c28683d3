"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from growthmart.sources import folders

_STAGING_SCOPE: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="growthmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is kept until the application ends."""
    folder, _ = folders.create_temp_folder(spark, get_checkpoint_dir(spark))
    return folder


def stage(rows: DataFrame, partition_by: str | list[str] | None = None) -> DataFrame:
    """Materialize ``rows`` in scratch space and read them back, truncating their lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate sizes for later joins.
    The files are kept until the enclosing `staging_scope` exits or, without one, until the application ends.
    """
    spark = rows.sparkSession
    folder, cleanup = folders.create_temp_folder(spark, get_checkpoint_dir(spark))
    if scope := _STAGING_SCOPE.get():
        scope.callback(cleanup)
    path = f"{folder}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the DataFrame returned by ``build_fn`` and delete all of its intermediate files.

    Tables staged by ``build_fn`` are deleted once the result is staged. Shuffle files are deleted after each
    step; by default Spark would keep them until the next garbage collection.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with staging_scope():
            return outer_context.run(stage, build_fn())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged within a block or decorated function on exit. Results must be written before then."""
    with ExitStack() as scope:
        scope.callback(_STAGING_SCOPE.reset, _STAGING_SCOPE.set(scope))
        yield
