from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql, write_tables
from touchline import cli
from touchline.plans import predictions_sql
from touchline.sources.tables import table_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_every_job_supports_help(capsys):
    for command in ([], *([name] for name in cli.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
    assert "--search-population-size INT" in capsys.readouterr().out


def test_team_names_are_printed_in_order(tmp_path, capsys):
    data_dir = write_tables(tmp_path, teams=enumerate(["b", "B, the", None, "a", "b"]))
    assert cli.main(["team_names", data_dir, "--csv"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "sort_position,team_long_name",
        "1,",
        '2,"B, the"',
        "3,a",
        "4,b",
    ]


def test_score_scenarios_accepts_scenario_table_and_model_store(
    spark, awkward_dir, tmp_path
):
    input_paths = [
        table_path(awkward_dir, name) for name in ("scenarios", "saved_models")
    ]
    assert (
        cli.main(["score_scenarios", *input_paths, "--save", f"{tmp_path}/answers"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/answers"),
        run_sql(predictions_sql.WHAT_IF_SCORING, awkward_dir),
    )


def test_list_and_grouped_options_are_passed_to_job(awkward_dir, capsys):
    cli.main(
        [
            "rolling_goal_stats",
            awkward_dir,
            "--statistics",
            "scored",
            "--length",
            "3",
            "--csv",
        ]
    )
    assert capsys.readouterr().out.startswith(
        "match_api_id,side,team_api_id,scored_3match_mean,scored_3match_sum\n"
    )
    cli.main(
        [
            "genetic_search",
            awkward_dir,
            "--search-population-size",
            "3",
            "--search-generations",
            "2",
            "--csv",
        ]
    )
    assert len(capsys.readouterr().out.splitlines()) == 1 + 3 * 2


def test_missing_table_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["team_strength", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "team_strength: Table team_attributes is missing"
    )
