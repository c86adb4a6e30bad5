"""Ingestion, profiling and data quality jobs for the source tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.quality import profile_columns, run_quality_checks
from touchline.operators.sequences import OrderedGroups
from touchline.parallel import run_concurrently
from touchline.scratch import resolve_output_folder
from touchline.sources.schemas import TABLE_SCHEMAS
from touchline.sources.sqlite import DATABASE_TABLES, read_sqlite_table
from touchline.sources.tables import read_table, table_path, write_table


def source_database_ingest(
    spark: SparkSession, database: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the match, team and attribute tables from SQLite into Parquet, and profile every written column.

    `database` is a SQLite file or a directory of `*.sqlite` files, e.g. one per league. `output_dir` can then be used
    as `data_dir` for the other jobs. All three tables are validated before any existing output is overwritten.
    """
    output_path = resolve_output_folder(spark, output_dir)
    source_dfs = {
        table: read_sqlite_table(spark, database, table, TABLE_SCHEMAS[name])
        for table, name in DATABASE_TABLES.items()
    }

    def write_and_profile(table: str) -> DataFrame:
        written_df = write_table(
            source_dfs[table], table_path(output_path, DATABASE_TABLES[table])
        )
        return profile_columns(written_df).select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(write_and_profile, table) for table in source_dfs)
        ),
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of the eleven data quality checks on the match, team and attribute tables."""
    return run_quality_checks(
        *(
            read_table(spark, data_dir, name)
            for name in ("match_records", "teams", "team_attributes")
        )
    )


def team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct team names sorted by code point, nulls first, for use in cohort definitions."""
    names_df = read_table(spark, data_dir, "teams").select("team_long_name").distinct()
    numbered_df = (
        OrderedGroups.of(names_df, [], ["team_long_name"])
        .numbered("sort_position")
        .rows
    )
    return numbered_df.select("sort_position", "team_long_name").orderBy(
        "sort_position"
    )
