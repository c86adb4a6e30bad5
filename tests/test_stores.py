from __future__ import annotations

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows
from touchline import scratch
from touchline.errors import SourceError
from touchline.plans import history, inputs
from touchline.sources import versioned_table
from touchline.sources.schemas import BOOLEAN, LONG, STRING, struct
from touchline.sources.tables import create_small_dataframe
from touchline.sources.versioned_table import VersionedTable
from touchline.stores.model_store import ModelStore
from touchline.stores.named_table import NamePartitionedTable

MODEL_NAME_SCHEMA = struct(model_name=STRING, value=LONG)
KEYED_SCHEMA = struct(id=LONG, value=LONG)


@pytest.mark.parametrize("shared_folders", [None, 2])
def test_replace_preserves_rows_for_other_names(spark, tmp_path, shared_folders):
    names = [
        "mlp",
        "MLP",
        "mlp ",
        "",
        "../a/b=c*",
        "\u00e9\U0001f3c6",
        "x" * 1000,
        "x" * 1001,
        "007",
    ]
    table = NamePartitionedTable(
        spark, str(tmp_path / "table"), MODEL_NAME_SCHEMA, shared_folders=shared_folders
    )
    assert table.read().isEmpty()
    table.replace(
        create_small_dataframe(
            spark,
            [(name, value) for name in names for value in (1, 2)],
            MODEL_NAME_SCHEMA,
        )
    )
    table = NamePartitionedTable(spark, table.path, MODEL_NAME_SCHEMA, shared_folders=5)
    table.replace(
        create_small_dataframe(spark, [("mlp", 3), ("new", 3)], MODEL_NAME_SCHEMA)
    )
    table.replace(create_small_dataframe(spark, [], MODEL_NAME_SCHEMA))
    unchanged_rows = [(name, value) for name in names[1:] for value in (1, 2)]
    assert sorted(table.read().collect()) == sorted(
        [("mlp", 3), ("new", 3), *unchanged_rows]
    )
    assert sorted(table.read(["", "mlp", "absent"]).collect()) == [
        ("", 1),
        ("", 2),
        ("mlp", 3),
    ]
    assert table.read([]).isEmpty()
    table.replace(
        create_small_dataframe(spark, [("MLP", 4)], MODEL_NAME_SCHEMA),
        [*names, "absent"],
    )
    assert sorted(table.read().collect()) == [("MLP", 4), ("new", 3)]
    table.clear("MLP", "new")
    assert table.read().isEmpty()


def test_model_store_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    source = inputs.saved_models(spark, awkward_dir)
    target = ModelStore(spark, str(tmp_path / "models"))
    models = source.load_each(
        *(name for (name,) in source.table().select("model_name").collect())
    )
    assert len(models) == 5
    target.save("mlp", source.load("blank"))
    for name, model in models.items():
        target.save(name, model)
    assert_same_rows(target.table(), source.table(), tolerance=0)


def test_upserts_and_deletes_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned_table, "SNAPSHOT_EVERY", 3)
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, ["id"])
    expected_states = [{}]
    for version in range(8):
        changes = [
            (version % 5, version, False),
            (10 + version, 0, False),
            ((version + 3) % 5, None, True),
        ]
        table.commit(
            create_small_dataframe(
                spark, changes, struct(id=LONG, value=LONG, is_removed=BOOLEAN)
            )
        )
        merged = expected_states[-1] | {key: value for key, value, _ in changes}
        expected_states.append(
            {key: value for key, value in merged.items() if value is not None}
        )
    for version, state in enumerate(expected_states):
        assert sorted(table.read(before=version).collect()) == sorted(state.items())
    scanned_dirs = {Path(file).parts[-3:-1] for file in table.read().inputFiles()}
    assert scanned_dirs == {("snapshots", "version=6"), ("changes", "version=7")}


@pytest.mark.parametrize("key", [["id"], []])
def test_retention_bounds_directory_count_and_keeps_previous_run_versions(
    spark, tmp_path, monkeypatch, key
):
    monkeypatch.setattr(versioned_table, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(versioned_table, "_MOST_PENDING_VERSIONS", 2)
    rows = [(version % 4, version) for version in range(24)]
    VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, key).commit(
        create_small_dataframe(spark, rows[:1], KEYED_SCHEMA)
    )
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, key)
    for row in rows[1:]:
        table.commit(create_small_dataframe(spark, [row], KEYED_SCHEMA))
        assert len(list(tmp_path.glob("*/version=*"))) <= 8
    for before in (None, 23):
        assert sorted(table.read(before).collect()) == sorted(
            dict(rows[:before]).items() if key else rows[:before]
        )
    assert table.read_version(0).collect() == rows[:1]
    with pytest.raises(SourceError, match="expired"):
        table.read(before=10)


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA)
    table.commit(create_small_dataframe(spark, [(1, 1)], KEYED_SCHEMA), 0)
    table.commit(create_small_dataframe(spark, [(9, 9)], KEYED_SCHEMA), 0)
    with pytest.raises(SparkRuntimeException, match="made up"):
        table.commit(
            spark.range(1).selectExpr(
                "id", "bigint(raise_error('made up for the test')) AS value"
            )
        )
    # Simulate the uncommitted files left behind by a killed writer.
    shutil.copytree(
        tmp_path / "changes/version=0",
        tmp_path / "changes/version=1",
        dirs_exist_ok=True,
    )
    assert table.read().collect() == [(1, 1)]
    table.commit(create_small_dataframe(spark, [(2, 2)], KEYED_SCHEMA))
    assert sorted(table.read().collect()) == [(1, 1), (2, 2)]
    with pytest.raises(SourceError, match="checkpoint lost"):
        table.commit(create_small_dataframe(spark, [(9, 9)], KEYED_SCHEMA), 0)


def test_scratch_uses_shared_root_and_scope_deletes_only_its_own_tables(spark):
    def materialize_to_dir(df) -> Path:
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path).parent

    unscoped_dir = materialize_to_dir(spark.range(3))
    with scratch.scope(spark):
        scoped_dir = materialize_to_dir(spark.range(3))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.parent == Path(urlparse(scratch.shared_root(spark)).path)


def test_job_deletes_intermediate_tables_incrementally_and_keeps_only_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_counts = []
    monkeypatch.setattr(
        scratch,
        "shared_root",
        lambda _: table_counts.append(len(list(tmp_path.iterdir()))) or str(tmp_path),
    )
    ratings_df = history.opponent_adjusted_strength(spark, awkward_dir)
    assert len(table_counts) > 6 and max(table_counts) == 4
    assert len(list(tmp_path.iterdir())) == 1 and not ratings_df.isEmpty()


def test_write_with_few_partitions_avoids_sort(spark, tmp_path):
    df = spark.range(1000).selectExpr("string(id % 5) AS model_name", "id AS value")
    table = NamePartitionedTable(spark, str(tmp_path / "table"), MODEL_NAME_SCHEMA)
    table.replace(df)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
    assert_same_rows(table.read(), df)
