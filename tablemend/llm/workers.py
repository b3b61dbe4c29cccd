"""Utilities for running NumPy code in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from functools import cache, cached_property, partial
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import tablemend
from tablemend.llm.arrays import slices
from tablemend.sources import files
from tablemend.sources.scratch import application_folder

T = TypeVar("T")

MEGABYTE = 1 << 20

# Several copies of each batch are held off-heap, and Spark's default size assumes short rows.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * MEGABYTE

# Arrow's default allocator retains freed memory, and each task has only one core for tokenization.
_WORKER_ENVIRONMENT = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "TOKENIZERS_PARALLELISM": "false",
}


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = 2 * MEGABYTE,
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF, passing about ``slice_size`` bytes or list elements per call.

    This keeps its working memory independent of the session's Arrow batch size.
    """
    prepare_workers(spark)

    def apply(values):
        return pa.concat_arrays(
            [func(values[rows]) for rows in slices(values, slice_size)]
        )

    return arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per worker.

    The arguments are broadcast, so their size must not depend on the data.
    """
    prepare_workers(spark)
    broadcast = spark.sparkContext.broadcast(_LazyValue(partial(factory, *args)))
    return lambda: broadcast.value.built


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to all executors and reduce Python worker memory usage.

    Existing session and ``spark.executorEnv`` settings are not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    for name, value in _WORKER_ENVIRONMENT.items():
        spark.sparkContext.environment.setdefault(name, value)
    _distribute_package(application_folder(spark))


class _LazyValue:
    def __init__(self, factory: Callable):
        self._build = factory

    @cached_property
    def built(self):
        return self._build()


@cache
def _distribute_package(folder: str) -> None:
    spark = SparkSession.active()
    package = Path(tablemend.__file__).parent
    buffer = io.BytesIO()
    if not package.is_dir():
        # The package was imported from an archive that spark-submit already sent to the executors.
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = files.child(folder, f"{files.unique_name(package.name)}.zip")
    files.write_bytes_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
