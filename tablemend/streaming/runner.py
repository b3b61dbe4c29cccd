"""Read tables as streams and process each micro-batch with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from tablemend.functions.missing import replace_nan_with_null
from tablemend.operators.joins import union_all, unmatched
from tablemend.sources import files
from tablemend.sources.literals import create_literal_df
from tablemend.sources.schemas import CHANGE_COLUMNS, DECLARED_COLUMNS, to_ddl
from tablemend.sources.scratch import materialize, short_lived_scratch
from tablemend.sources.stored_table import StoredTable

BatchHandler = Callable[[DataFrame, int], None]

_ITEM_COLUMNS = {**DECLARED_COLUMNS["menu_item"], "xpos": "double", "ypos": "double"}

STREAM_SCHEMAS = {
    "menu_item": _ITEM_COLUMNS,
    "menu_item_change": {**CHANGE_COLUMNS, **_ITEM_COLUMNS},
    "menu_change": {**CHANGE_COLUMNS, **DECLARED_COLUMNS["menu"]},
    "dish_change": {**CHANGE_COLUMNS, **DECLARED_COLUMNS["dish"]},
    "csv_file": {
        "folder": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
}


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files using its declared schema, replacing NaN with null."""
    return replace_nan_with_null(
        _read_files(spark, data_dir, [table], STREAM_SCHEMAS[table], files_per_batch)
    )


def read_feeds_stream(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the tables' change feeds as one stream with a merged schema plus ``table_name``."""
    feeds = [f"{table}_change" for table in tables]
    columns = {
        name: data_type
        for feed in feeds
        for name, data_type in STREAM_SCHEMAS[feed].items()
    }
    changes = _read_files(spark, data_dir, feeds, columns, files_per_batch)
    table = regexp_extract("_metadata.file_path", r".*/(\w+)_change\.parquet", 1)
    return replace_nan_with_null(changes.withColumn("table_name", table))


def count_feed_files(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> int:
    """Count the files currently in the change feeds of ``tables``."""
    feed_paths = files.glob_paths(
        spark, _build_glob_pattern(data_dir, [f"{table}_change" for table in tables])
    )
    reader = spark.read.schema(to_ddl(CHANGE_COLUMNS))
    return sum(len(reader.parquet(path).inputFiles()) for path in feed_paths)


def start(
    stream: DataFrame, process: BatchHandler, folder: str, **trigger
) -> StreamingQuery:
    """Start a query that calls ``process`` with each batch and the table version to write.

    The checkpoint is stored in ``folder``, alongside the job's tables. On restart, Spark replays
    the last batch with the same rows and version, and the tables skip already committed writes.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            process(batch, batch_id + 1)

    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", _checkpoint_path(folder)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def process_available_batches(
    stream: DataFrame, process: BatchHandler, folder: str
) -> None:
    """Process all data that has arrived since the last call with this ``folder``, then return."""
    query = start(stream, process, folder, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    spark = stream.sparkSession
    if not files.glob_paths(spark, files.child(_checkpoint_path(folder), "commits/*")):
        # No data has arrived yet. Process an empty batch to create the tables.
        process(create_literal_df(spark, [], stream.schema), 0)


def deduplicate_batch(
    batch: DataFrame, key: str, target_tables: Iterable[StoredTable], version: int
) -> DataFrame:
    """Return the distinct rows whose ``key`` no earlier batch has written to ``target_tables``.

    For tables sorted by that key, only the key ranges covering the batch are read.
    """
    existing_tables = [table for table in target_tables if table.exists(before=version)]
    if not existing_tables:
        return batch.distinct()
    batch_keys = materialize(batch.select(key), "keys")
    seen_keys = union_all(
        table.read(version, only=batch_keys).select(key) for table in existing_tables
    )
    return unmatched(batch.distinct(), seen_keys, [key])


def upsert_aggregates(
    table: StoredTable,
    batch: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    version: int,
) -> None:
    """Aggregate a batch, merge it with the stored aggregates for its keys, and upsert the result.

    ``aggregate_fn`` reduces rows to one per key, and must give the same result whether it is
    applied to all rows at once or to its own partial aggregates.
    """
    aggregates = aggregate_fn(batch)
    if table.exists(before=version):
        aggregates = materialize(aggregates, "batch")
        existing = table.read(before=version, only=aggregates.select(*table.keys))
        aggregates = aggregate_fn(existing.unionByName(aggregates))
    table.upsert(aggregates, version=version)


def _read_files(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    columns: Mapping[str, str],
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_build_glob_pattern(data_dir, tables))


def _build_glob_pattern(data_dir: str, tables: Sequence[str]) -> str:
    # A glob pattern can match single files as well as directories of part files.
    return files.child(data_dir, f"{{{','.join(tables)}}}.parquet")


def _checkpoint_path(folder: str) -> str:
    return files.child(folder, "checkpoint")
