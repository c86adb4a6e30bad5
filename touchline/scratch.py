"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, survives executor loss, and gives downstream reads column pruning
and accurate size statistics. Only directories created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from touchline.sources.files import hadoop_path

# Parquet options for large tables: delta encoding for increasing counts, and stronger compression.
DENSE_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

# Temporary directories registered with each active scope, outermost first.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `scope` exits, or at application exit if there is none."""
    folder = f"{shared_root(spark)}/touchline-{label}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    _register_cleanup(spark, folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or a temporary directory for callers that only need the job's result."""
    return output_dir or create_temp_folder(spark, "output")


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete intermediate tables created in the block. DataFrames that read them must not outlive it."""
    folders: list[str] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables on exit, except those its result depends on."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scope(spark):
            result_df = job(spark, *args, **kwargs)
            input_folder_names = {
                name for file in result_df.inputFiles() for name in file.split("/")[:-1]
            }
            scope_folders = _scopes.get()[-1]
            referenced_folders = [
                folder
                for folder in scope_folders
                if folder.rpartition("/")[2] in input_folder_names
            ]
            scope_folders[:] = [
                folder for folder in scope_folders if folder not in referenced_folders
            ]
        for folder in referenced_folders:
            _register_cleanup(spark, folder)
        return result_df

    return wrapper


def ordered_parquet_options(*columns: str) -> dict[str, str]:
    """Return `DENSE_PARQUET` with dictionary encoding off, so `columns` that vary in small steps are delta-encoded."""
    return DENSE_PARQUET | {
        f"parquet.enable.dictionary#{column}": "false" for column in columns
    }


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write `rows` to a temporary table and read it back. `options` are passed to the Parquet writer."""
    spark = rows.sparkSession
    folder = create_temp_folder(spark, "table")
    rows.write.options(**options).parquet(
        folder, mode="append", partitionBy=list(partition_by) or None
    )
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the given aggregate metrics, collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_result(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but the table outlives the innermost `scope`, which can then delete its upstream tables."""
    token = _scopes.set(_scopes.get()[:-1])
    try:
        return materialize(rows)
    finally:
        _scopes.reset(token)


def release(materialized_df: DataFrame) -> None:
    """Delete a table returned by `materialize`. It must not be read afterwards."""
    _delete_folder(materialized_df.sparkSession, _table_folders.pop(materialized_df))


def _register_cleanup(spark: SparkSession, folder: str) -> None:
    if scopes := _scopes.get():
        scopes[-1].append(folder)
    else:
        file_system, path = hadoop_path(spark, folder)
        file_system.deleteOnExit(path)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = hadoop_path(spark, folder)
    file_system.delete(path, True)
