"""Parquet table I/O, with schema validation on read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.errors import SourceError
from touchline.sources import files
from touchline.sources.schemas import TABLE_SCHEMAS

# For each declared type, the source types that the Parquet reader converts to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"float"},
    "timestamp_ntz": {"timestamp"},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table path `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read `path` as the input table `name`, failing on a missing table, a missing column or a type mismatch."""
    _validate_schema(spark, path, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    _validate_schema(spark, path, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # By default Spark ignores files over a week older than the newest, which would skip backfills from an archive.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        path if files.is_folder(spark, path) else table_path(data_dir, f"{{{name}}}")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, using Arrow so later scans need no Python worker."""
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    ).coalesce(1)


def _validate_schema(spark: SparkSession, path: str, name: str) -> None:
    """Validate the file schema against the declared one; otherwise missing columns are silently read as nulls."""
    try:
        actual_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceError(f"Table {name} is missing: nothing at {path}") from None
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    for field in TABLE_SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            raise SourceError(f"Table {name} at {path} has no column {field.name}")
        if actual_type != expected_type and actual_type not in _COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            raise SourceError(
                f"Column {field.name} of table {name} at {path} is {actual_type}, not {expected_type}"
            )
