"""Check that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_sql, write_tables
from touchline.cli import JOBS
from touchline.sources.schemas import TABLE_SCHEMAS
from touchline.sources.tables import read_table


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_QUERIES = {
    name: statement for name in JOBS if (statement := get_reference_sql(name))
}


@pytest.fixture(scope="module")
def empty_dir(spark, awkward_dir, tmp_path_factory) -> str:
    models = [
        row.asDict(recursive=True).values()
        for row in read_table(spark, awkward_dir, "saved_models").collect()
    ]
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(TABLE_SCHEMAS, []) | {"saved_models": models},
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_same_rows(
        JOBS[name](spark, small_dir), run_sql(REFERENCE_QUERIES[name], small_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if not name.startswith("stream_")]
)
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_dir, large_scale_plans, name
):
    expected = run_sql(REFERENCE_QUERIES[name], awkward_dir)
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if not name.startswith("stratified_")]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        JOBS[name](spark, empty_dir), run_sql(REFERENCE_QUERIES[name], empty_dir)
    )
