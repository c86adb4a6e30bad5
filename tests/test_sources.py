from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import make_arrow_table, assert_same_rows
from touchline.errors import SourceError
from touchline.plans.ingest import source_database_ingest
from touchline.sources.schemas import TABLE_SCHEMAS
from touchline.sources.sqlite import DATABASE_TABLES, read_sqlite_table
from touchline.sources.tables import read_table

SQLITE_SCHEMA = {
    "Match": "id INTEGER PRIMARY KEY, date TEXT, home_team_api_id, away_team_api_id, home_team_goal, away_team_goal",
    "Team": "team_api_id INTEGER PRIMARY KEY, team_long_name TEXT",
    "Team_Attributes": """team_api_id, buildUpPlaySpeed, buildUpPlayPassing, chanceCreationPassing,
                          chanceCreationCrossing, defenceAggression, defenceTeamWidth, rated_on""",
}
ROWS = {
    "Match": [
        (-(2**63), datetime(2021, 3, 28, 2, 30, 0, 123456), 2**53 + 1, 2, 0, None),
        (2**63 - 1, None, 1, 2, None, None),
    ],
    # Synthetic team names that cover string edge cases.
    "Team": [
        (1, ""),
        (2, None),
        (3, " Caf\u00e9 "),
        (4, " Cafe\u0301 "),
        (5, "a\x00b\n\U0001f3c6"),
        (6, "007"),
    ],
    "Team_Attributes": [(1, 1, 2, 3, 4, 5, None, datetime(1999, 12, 31))] * 3,
}


def write_database(path: Path, rows=ROWS, schema=SQLITE_SCHEMA) -> str:
    with closing(sqlite3.connect(path)) as connection, connection:
        for table, columns in schema.items():
            connection.execute(f'CREATE TABLE "{table}" ({columns})')
            serialized_rows = [
                [v.isoformat() if isinstance(v, datetime) else v for v in row]
                for row in rows.get(table, [])
            ]
            connection.executemany(
                f'INSERT INTO "{table}" VALUES (?{", ?" * columns.count(",")})',
                serialized_rows,
            )
    return str(path)


def test_ingest_is_lossless_idempotent_and_leaves_source_unchanged(spark, tmp_path):
    database = write_database(tmp_path / "odd name?#.sqlite")
    original_bytes = Path(database).read_bytes()
    source_database_ingest(spark, database, str(tmp_path))
    report = source_database_ingest(spark, database, str(tmp_path)).collect()
    for source_table, target_table in DATABASE_TABLES.items():
        assert_same_rows(
            read_table(spark, str(tmp_path), target_table),
            make_arrow_table(target_table, ROWS[source_table]),
        )
    assert len(report) == 16 and ("Team", "team_long_name", 6, 1, 5) in report
    assert Path(database).read_bytes() == original_bytes


def test_empty_database_tables_are_reported(spark, tmp_path):
    report = source_database_ingest(
        spark, write_database(tmp_path / "db", rows={})
    ).collect()
    assert [row[2:] for row in report] == [(0, 0, 0)] * 16


def test_skewed_ids_are_read_in_balanced_partitions(spark, tmp_path):
    ids = [-(2**63), *range(120_000), *range(2**40, 2**60, 2**50)]
    database = write_database(
        tmp_path / "db", {"Team": [(team_id, "x") for team_id in ids]}
    )
    teams_df = read_sqlite_table(
        spark, database, "Team", TABLE_SCHEMAS["teams"]
    ).withColumn("task", F.spark_partition_id())
    actual = teams_df.toPandas()
    assert sorted(actual["team_api_id"]) == ids
    assert actual["task"].value_counts().max() <= max(
        10_000, 2 * len(ids) / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    ("layout", "complaint"),
    [
        (None, "no database file at .*db"),
        ({"Match": SQLITE_SCHEMA["Match"]}, "has no table Team"),
        (
            SQLITE_SCHEMA | {"Team": "team_api_id"},
            "Table Team .* has no column team_long_name",
        ),
    ],
)
def test_ingest_fails_before_writing_on_missing_file_table_or_column(
    spark, tmp_path, layout, complaint
):
    database = (
        write_database(tmp_path / "db", {}, layout) if layout else str(tmp_path / "db")
    )
    with pytest.raises(SourceError, match=complaint):
        source_database_ingest(spark, database, str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_unions_all_databases_in_directory(spark, tmp_path):
    for league in (1, 2):
        write_database(tmp_path / f"{league}.sqlite", {"Team": [(league, "x")]})
    teams_df = read_sqlite_table(
        spark, f"file://{tmp_path}", "Team", TABLE_SCHEMAS["teams"]
    )
    assert sorted(teams_df.collect()) == [(1, "x"), (2, "x")]


def test_rejects_remote_file_and_table_without_rowid(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "db")) as connection:
        connection.execute(f"CREATE TABLE Team ({SQLITE_SCHEMA['Team']}) WITHOUT ROWID")
    for scheme, error_pattern in (
        ("", "has no row ids"),
        ("hdfs://", "not on a mounted file system"),
    ):
        with pytest.raises(SourceError, match=error_pattern):
            read_sqlite_table(
                spark, f"{scheme}{tmp_path}/db", "Team", TABLE_SCHEMAS["teams"]
            )


def test_fractional_goal_is_not_silently_truncated(spark, tmp_path):
    database = write_database(tmp_path / "db", {"Match": [(1, None, 1, 2, 1.5, 0)]})
    with pytest.raises(PythonException, match="home_team_goal of table Match"):
        read_sqlite_table(
            spark, database, "Match", TABLE_SCHEMAS["match_records"]
        ).collect()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (None, "Table teams is missing"),
        ({"team_api_id": [1]}, "has no column team_long_name"),
        (
            {"team_api_id": ["1"], "team_long_name": ["a"]},
            "team_api_id of table teams .* is string, not bigint",
        ),
    ],
)
def test_read_table_reports_missing_table_or_schema_mismatch(
    spark, tmp_path, columns, complaint
):
    if columns:
        pq.write_table(pa.table(columns), tmp_path / "teams.parquet")
    with pytest.raises(SourceError, match=complaint):
        read_table(spark, str(tmp_path), "teams")


def test_read_table_accepts_narrower_types_mixed_case_and_extra_columns(
    spark, tmp_path
):
    columns = {
        "colour": ["red"],
        "Team_Long_Name": ["a"],
        "team_api_id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "teams.parquet")
    assert_same_rows(
        read_table(spark, str(tmp_path), "teams"), make_arrow_table("teams", [(1, "a")])
    )
