"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# The subfolder of an output folder that holds backups of output replaced by reruns.
REPLACED_FOLDER = "_replaced"

# The codec for all Parquet output. It compresses better than Spark's default.
PARQUET_CODEC = "zstd"


def child(folder: str, name: str) -> str:
    """Return the path of ``name`` within ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}"


def unique_name(label: str) -> str:
    """Generate a unique file name prefixed with ``label``."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    _move(fs, temp_path, hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder in ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = child(parent, unique_name(label))
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise OSError(f"could not create {self.path}")
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Remove the folder now."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to; its content is available at ``path`` once the block exits.

    Existing data stays at ``path`` until the new content is fully staged, so a failed write
    leaves it readable. It is then moved to a sibling ``REPLACED_FOLDER`` and never deleted.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        yield str(path)
        return
    folder = hadoop_path.getParent().toString()
    name = hadoop_path.getName()
    staging_dir = TemporaryFolder(spark, folder, "_draft")
    try:
        yield child(staging_dir.path, name)
        backup_dir = child(folder, REPLACED_FOLDER)
        backup_dir = child(
            backup_dir, unique_name(f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
        )
        _move(fs, hadoop_path, _to_hadoop_path(spark, child(backup_dir, name)))
        _move(fs, _to_hadoop_path(spark, child(staging_dir.path, name)), hadoop_path)
    finally:
        staging_dir.remove()


def require_distinct_dirs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Raise ``ValueError`` if the output folder is the input folder, to avoid overwriting input."""
    input_fs, input_path = _get_filesystem_and_path(spark, input_dir)
    output_fs, output_path = _get_filesystem_and_path(spark, output_dir)
    if input_fs.makeQualified(input_path).equals(output_fs.makeQualified(output_path)):
        raise ValueError(
            f"the output folder must differ from the input folder: {output_dir}"
        )


def _move(fs, source, target) -> None:
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {source} to {target}")


def _to_hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
