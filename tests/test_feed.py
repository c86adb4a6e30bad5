from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    recorded_scans,
    count_rows_read,
    run_sql,
    write_tables,
)
from touchline.errors import SourceError
from touchline.operators import revision, updates
from touchline.plans import features_sql, feed, feed_sql
from touchline.settings import BROADCAST_BYTES
from touchline.sources import files

FULL_REBUILD_SQL = f"""WITH merged AS ({feed_sql.MATCH_UPSERT})
              SELECT * EXCLUDE (home_team, away_team)
              FROM ({features_sql.MATCH_FEATURES.replace("match_records", "merged")})"""


def make_update(update_id: int, day: int, match_id: int, goals: int | None) -> tuple:
    """Build a score update sent on the given day of April 2025, or a withdrawal if `goals` is None."""
    fields = (None,) * 5 if goals is None else (None, 1, 2, goals, 0)
    return (update_id, datetime(2025, 4, day), match_id, *fields, goals is None, None)


def test_each_distinct_update_is_stored_once_as_valid_or_quarantined(
    spark, awkward_dir, tmp_path
):
    feed.match_update_quarantine(spark, awkward_dir, str(tmp_path))
    rejected_df, valid_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("quarantine", "valid_updates")
    )
    assert_same_rows(
        rejected_df.drop("reason").union(valid_df),
        run_sql("SELECT DISTINCT * FROM match_updates", awkward_dir),
    )


def test_later_batch_preserves_newer_updates_and_quarantined_rows(spark, tmp_path):
    tables = {
        "match_records": [(match_id, None, 1, 2, 0, 0) for match_id in (1, 2, 3, 4)],
        "team_attributes": [(team, *[50] * 6, None) for team in (1, 2)],
        "teams": [],
    }
    batches = [
        [
            make_update(1, 10, 1, 5),
            make_update(2, 10, 2, None),
            make_update(3, 10, 3, None),
            make_update(4, 10, 9, 1),
        ],
        [
            make_update(5, 9, 1, 0),
            make_update(6, 9, 2, 6),
            make_update(7, 11, 3, 7),
            make_update(8, 10, 9, 8),
        ],
    ]
    for batch_id in (0, 1, 0):
        invalid_update = make_update(20 + batch_id, 1, 4, -1)
        data_dir = write_tables(
            tmp_path / str(batch_id),
            **tables,
            match_updates=[*batches[batch_id], invalid_update, invalid_update],
        )
        merged_df = feed.match_upsert(spark, data_dir, str(tmp_path))
        feed.feature_refresh(spark, data_dir, str(tmp_path))
    assert sorted(
        row["update_id"]
        for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ) == [20, 21]
    combined_dir = write_tables(
        tmp_path / "all", **tables, match_updates=batches[0] + batches[1]
    )
    assert_same_rows(
        feed.refreshed_features(spark, f"{tmp_path}/feature_ledger"),
        run_sql(FULL_REBUILD_SQL, combined_dir),
    )
    assert sorted(
        merged_df.select("id", "home_team_goal", "row_status", "update_id").collect()
    ) == [
        (1, 5, "updated", 1),
        (3, 7, "updated", 7),
        (4, 0, "kept", None),
        (9, 8, "inserted", 8),
    ]


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    table = updates.match_table(spark, f"{tmp_path}/matches")
    original_touch = files.touch

    def fail_before_merge_commit(session, marker):
        if table.versions():
            raise InterruptedError
        original_touch(session, marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", fail_before_merge_commit)
        feed.match_upsert(spark, awkward_dir, str(tmp_path))
    snapshot_df = updates.drop_withdrawn_matches(table.read()).drop(
        "row_status", "update_id"
    )
    assert_same_rows(snapshot_df, run_sql("FROM match_records", awkward_dir))

    for _ in range(2):
        merged_df = feed.match_upsert(spark, awkward_dir, str(tmp_path))
        assert_same_rows(merged_df, run_sql(feed_sql.MATCH_UPSERT, awkward_dir))
    assert table.read_version(2).isEmpty()


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert not feed.feature_refresh(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert feed.feature_refresh(spark, awkward_dir, str(tmp_path)).isEmpty()
    ledger = revision.feature_ledger(spark, f"{tmp_path}/feature_ledger")
    assert ledger.read_version(2).isEmpty()
    assert_same_rows(
        feed.refreshed_features(spark, ledger.path),
        run_sql(FULL_REBUILD_SQL, awkward_dir),
    )
    with pytest.raises(SourceError, match="no feature ledger"):
        feed.refreshed_features(spark, str(tmp_path))


def write_skewed_tables(data_dir: Path, match_updates: list[tuple]) -> str:
    """Write input tables where team 1 plays all 300 matches at home, facing team 2 in matches 20, 50 and 200."""
    return write_tables(
        data_dir,
        teams=[],
        team_attributes=[(team, *[50] * 6, None) for team in range(1, 400)],
        match_records=[
            (match, None, 1, 2 if match in (20, 50, 200) else 100 + match, 0, 0)
            for match in range(300)
        ],
        match_updates=match_updates,
    )


def test_correction_scans_ledger_once_and_recomputes_only_affected_matches(
    spark, tmp_path, monkeypatch
):
    recomputed_ids = []

    def make_spy(compute):
        def wrapper(input_df):
            recomputed_ids.append(
                sorted(
                    row["match_api_id"] for row in input_df.filter("is_open").collect()
                )
            )
            assert input_df.filter("NOT is_open").count() <= 10
            return compute(input_df)

        return wrapper

    feed.feature_refresh(
        spark, write_skewed_tables(tmp_path / "quiet", []), str(tmp_path)
    )
    for step in ("with_form", "with_head_to_head"):
        monkeypatch.setattr(revision, step, make_spy(getattr(revision, step)))
    data_dir = write_skewed_tables(tmp_path / "corrected", [make_update(1, 1, 20, 3)])
    with recorded_scans(spark) as scans:
        changed_ids = [
            row["match_api_id"]
            for row in feed.feature_refresh(spark, data_dir, str(tmp_path)).collect()
        ]
    written_rows = (
        revision.feature_ledger(spark, f"{tmp_path}/feature_ledger")
        .read_version(2)
        .collect()
    )
    assert (
        sorted(changed_ids)
        == sorted(row["match_api_id"] for row in written_rows)
        == [*range(20, 31), 50, 200]
    )
    assert sorted(recomputed_ids, key=len) == [
        [20, 50, 200],
        [20, *range(20, 31), 50, 200],
    ]
    assert count_rows_read(scans, "feature_ledger/changes") == 300
    assert any(
        "feature_ledger/changes" in scan and "In(home_team_api_id" in scan
        for scan, _ in scans
    )


def test_refresh_recovers_from_partially_applied_batch(spark, tmp_path):
    # The second update also changes the match's away team.
    match_updates = [make_update(1, 1, 20, 3), make_update(2, 1, 120, 2)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(revision, "revise", None)
        feed.feature_refresh(
            spark,
            write_skewed_tables(tmp_path / "first", match_updates[:1]),
            str(tmp_path),
        )
    feed.feature_refresh(
        spark,
        write_skewed_tables(tmp_path / "second", match_updates[1:]),
        str(tmp_path),
    )
    expected = run_sql(
        FULL_REBUILD_SQL, write_skewed_tables(tmp_path / "both", match_updates)
    )
    assert_same_rows(
        feed.refreshed_features(spark, f"{tmp_path}/feature_ledger"), expected
    )


def test_flags_spans_for_skewed_team_without_higher_order_functions_or_sort_merge_join(
    spark,
):
    matches_df = spark.range(900).selectExpr(
        "1L AS team_api_id",
        "id AS match_api_id",
        "timestampadd(MONTH, id DIV 3, timestamp_ntz'2000-01-01') AS match_date",
    )
    expected = [
        (match, (match + 2) // 3, match % 3 == 1, match < 898) for match in range(900)
    ]
    for broadcast_threshold in (BROADCAST_BYTES.default, 0):
        with configured(spark, {BROADCAST_BYTES.key: str(broadcast_threshold)}):
            flagged_df = revision._flag_affected_spans(
                matches_df, matches_df.filter("match_api_id % 3 = 1")
            )
        assert (
            sorted(
                flagged_df.select(
                    "match_api_id", "spans_begun", "in_span", "span_ahead"
                ).collect()
            )
            == expected
        )
        plan = get_executed_plan(flagged_df)
        assert "lambdafunction" not in plan and "SortMergeJoin" not in plan
