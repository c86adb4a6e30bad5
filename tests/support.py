"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline import settings
from touchline.sources.schemas import FEATURES, TABLE_SCHEMAS
from touchline.sources.tables import table_path

# Thresholds low enough for a few hundred rows to trigger the query plans designed for billions.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.key: "0",
    settings.MAX_UNSLICED_ROWS.key: "20",
    settings.TASK_ROWS.key: "150",
    settings.DIRECT_SUM_TASKS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Yield a list that is populated on exit with the description and row count of each Parquet scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_next_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        latest = as_list(
            status_store.executionsList(max(status_store.executionsCount() - 1, 0), 1)
        )
        return latest[0].executionId() + 1 if latest else 0

    scans = []
    first_execution_id = get_next_execution_id()
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield scans
    for execution_id in range(first_execution_id, get_next_execution_id()):
        metric_lines = (
            status_store.executionMetrics(execution_id).mkString("\n").splitlines()
        )
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                (metric_id,) = (
                    m.accumulatorId()
                    for m in as_list(node.metrics())
                    if m.name() == "number of output rows"
                )
                counts = (
                    line.split()[-1].replace(",", "")
                    for line in metric_lines
                    if line.startswith(f"{metric_id} -> ")
                )
                scans.append((node.desc(), sum(map(int, counts))))


def count_rows_read(scans: Iterable[tuple[str, int]], location: str) -> int:
    return sum(row_count for description, row_count in scans if location in description)


def make_arrow_table(name: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write each input table's rows to Parquet and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def make_features_df(spark: SparkSession, matches: pd.DataFrame) -> DataFrame:
    columns = ("match_api_id", *FEATURES, "match_outcome")
    return spark.createDataFrame(pa.table({name: matches[name] for name in columns}))


def read_stored_models(
    spark: SparkSession, store_path: Path | str
) -> dict[str, dict[str, Any]]:
    """Read a model store as plain Parquet, as an external consumer would, and return its rows by model name."""
    return {
        row["model_name"]: row.asDict(recursive=True)
        for row in spark.read.parquet(str(store_path)).collect()
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each input table in `data_dir` registered as a view."""
    # Import lazily so that test collection and most tests work without DuckDB.
    import duckdb

    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (_sort_for_comparison(table) for table in (actual, expected))
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null on other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs on {len(mismatches)} rows, such as {mismatches[:3]}"


def _sort_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_nested(field.type)
        ]
    )
