"""Parallel reader for SQLite tables. Database files must be mounted at the same path on every node."""

from __future__ import annotations

import heapq
import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.errors import SourceError
from touchline.sources.files import to_local_path
from touchline.sources.schemas import STRING, TIMESTAMP, struct

# Maps table names in a match database to input table names.
DATABASE_TABLES = {
    "Match": "match_records",
    "Team": "teams",
    "Team_Attributes": "team_attributes",
}

# Many match databases name both of these columns `date`.
_COLUMN_ALIASES = {"match_date": "date", "rated_on": "date"}

_BYTES_PER_TASK = 128 * 2**20
ROWS_PER_BATCH = 10_000


def read_sqlite_table(
    spark: SparkSession, database: str, table: str, schema: StructType
) -> DataFrame:
    """Read the columns in `schema` from a SQLite table, parsing timestamps from ISO strings.

    `database` is a single file or a directory of `*.sqlite` shards. Each task opens one file
    read-only and streams its assigned rowid range.
    """
    db_path = to_local_path(database)
    db_files = sorted(db_path.glob("*.sqlite")) if db_path.is_dir() else [db_path]
    if not (db_files and db_files[0].is_file()):
        raise SourceError(f"There is no database file at {database}")
    tasks_per_file = math.ceil(spark.sparkContext.defaultParallelism / len(db_files))
    partitions = [
        part
        for file in db_files
        for part in _plan_read_partitions(file, table, schema, tasks_per_file)
    ]
    raw_schema = struct(
        **{
            field.name: STRING if field.dataType == TIMESTAMP else field.dataType
            for field in schema
        }
    )
    arrow_schema = to_arrow_schema(raw_schema)

    def read_partitions(
        id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id in (
            partition_id
            for batch in id_batches
            for partition_id in batch["id"].to_pylist()
        ):
            db_uri, query, bounds = partitions[partition_id]
            with closing(sqlite3.connect(db_uri, uri=True)) as connection:
                cursor = connection.execute(query, bounds)
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    arrays = [
                        _to_typed_array(values, field, table)
                        for values, field in zip(zip(*rows), arrow_schema)
                    ]
                    yield pa.record_batch(arrays, schema=arrow_schema)

    raw_df = spark.range(
        len(partitions), numPartitions=max(len(partitions), 1)
    ).mapInArrow(read_partitions, raw_schema)
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _plan_read_partitions(
    file: Path, table: str, schema: StructType, min_tasks: int
) -> list[tuple[str, str, tuple[int, int]]]:
    """Return the database URI, query and rowid bounds for each read partition of a file."""
    db_uri = f"{file.as_uri()}?mode=ro"
    try:
        with closing(sqlite3.connect(db_uri, uri=True)) as connection:
            columns = _resolve_columns(connection, file, table, schema)
            ranges = _split_row_id_ranges(
                connection,
                table,
                max(min_tasks, math.ceil(file.stat().st_size / _BYTES_PER_TASK)),
            )
    except sqlite3.DatabaseError as error:
        reason = (
            "a view or WITHOUT ROWID table has no row ids to divide it by"
            if "rowid" in str(error)
            else error
        )
        raise SourceError(f"Cannot read table {table} of {file}: {reason}") from None
    query = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {_quote_identifier(table)} WHERE rowid BETWEEN ? AND ?"
    return [(db_uri, query, bounds) for bounds in ranges]


def _resolve_columns(
    connection: sqlite3.Connection, database: Path, table: str, schema: StructType
) -> list[str]:
    source_columns = {
        name.lower()
        for (name,) in connection.execute(
            "SELECT name FROM pragma_table_info(?)", [table]
        )
    }
    if not source_columns:
        raise SourceError(f"The database {database} has no table {table}")
    columns = [
        name if name.lower() in source_columns else _COLUMN_ALIASES.get(name, name)
        for name in schema.names
    ]
    for name, column in zip(schema.names, columns):
        if column.lower() not in source_columns:
            raise SourceError(f"Table {table} of {database} has no column {name}")
    return columns


def _split_row_id_ranges(
    connection: sqlite3.Connection, table: str, target_count: int
) -> list[tuple[int, int]]:
    """Return inclusive rowid ranges covering all rows by repeatedly bisecting the widest, without a full table scan.

    Rowids are often primary keys, which may be clustered with large gaps. Each range is therefore narrowed to its
    actual minimum and maximum rowid, and ranges that fit in one batch are not split further.
    """
    range_query = f"SELECT rowid FROM {_quote_identifier(table)} WHERE rowid BETWEEN ? AND ? ORDER BY rowid"
    small_ranges: list[tuple[int, int]] = []
    range_heap: list[tuple[int, int, int]] = []

    def add_range(*bounds: int) -> None:
        first_row, last_row, overflow_row = (
            connection.execute(f"{range_query} {suffix}", bounds).fetchone()
            for suffix in (
                "LIMIT 1",
                "DESC LIMIT 1",
                f"LIMIT 1 OFFSET {ROWS_PER_BATCH}",
            )
        )
        if overflow_row:
            heapq.heappush(
                range_heap, (first_row[0] - last_row[0], first_row[0], last_row[0])
            )
        elif first_row:
            small_ranges.append((first_row[0], last_row[0]))

    add_range(-(2**63), 2**63 - 1)
    while 0 < len(range_heap) < target_count:
        _, low, high = heapq.heappop(range_heap)
        midpoint = (low + high) // 2
        add_range(low, midpoint)
        add_range(midpoint + 1, high)
    return sorted(small_ranges + [(low, high) for _, low, high in range_heap])


def _to_typed_array(
    values: tuple[object, ...], field: pa.Field, table: str
) -> pa.Array:
    """Convert values to an Arrow array of the declared type, since SQLite does not enforce column types."""
    try:
        return pa.array(values).cast(field.type)
    except pa.ArrowException as error:
        raise ValueError(
            f"Column {field.name} of table {table} holds a value that is not {field.type}"
        ) from error


def _quote_identifier(identifier: str) -> str:
    return '"{}"'.format(identifier.replace('"', '""'))
