"""Intermediate tables materialized in the cluster's shared checkpoint folder.

These tables survive executor loss. Each application gets its own folder under
``spark.checkpoint.dir``, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tablemend.session import run_together
from tablemend.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_home", default=None
)


def application_folder(spark: SparkSession) -> str:
    """Return this application's dedicated scratch folder."""
    return _application_folder(
        spark.sparkContext.applicationId, _get_checkpoint_root(spark)
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the active ``short_lived_scratch``, or else the application."""
    scratch_root = _scoped_scratch_root.get() or application_folder(spark)
    return files.child(scratch_root, files.unique_name(label))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block, e.g. for a micro-batch."""
    temp_dir = files.TemporaryFolder(spark, application_folder(spark), "short-lived")
    token = _scoped_scratch_root.set(temp_dir.path)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        temp_dir.remove()


def output_folder(spark: SparkSession, input_dir: str, output_dir: str | None) -> str:
    """Resolve a job's output path: ``output_dir``, or a scratch path for a dry run without one."""
    if output_dir is None:
        return scratch_folder(spark, "output")
    files.require_distinct_dirs(spark, input_dir, output_dir)
    return str(output_dir)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    writer = rows.write.option("compression", files.PARQUET_CODEC)
    writer.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_together(dfs[0].sparkSession, [partial(materialize, df) for df in dfs])


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablemend-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(application_id: str, root: str) -> str:
    return files.TemporaryFolder(
        SparkSession.active(), root, f"tablemend-{application_id}"
    ).path
