"""Streaming aggregates of head-to-head results, team strength and team form for upcoming matches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from touchline.functions.outcomes import home_win, league_points, outcome_counts
from touchline.operators.history import GOAL_FORM_MATCHES, POINTS_FORM_MATCHES
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import (
    TEAM_PAIR_KEY,
    explode_appearances,
    get_latest_appearances,
    played_matches,
)
from touchline.operators.ratings import compute_team_ratings
from touchline.sources.schemas import DOUBLE, INT, LONG, TIMESTAMP, struct
from touchline.sources.versioned_table import VersionedTable
from touchline.streaming.runner import StreamingTable, start
from touchline.streaming.sinks import commit_batch

_RECENT_MATCH_SCHEMA = struct(
    match_api_id=LONG, match_date=TIMESTAMP, scored=INT, conceded=INT
)
_TEAM_FORM_SCHEMA = struct(
    team_api_id=LONG,
    match_count=LONG,
    last_match_id=LONG,
    avg_scored=DOUBLE,
    avg_conceded=DOUBLE,
    form_points=INT,
    recent_matches=ArrayType(_RECENT_MATCH_SCHEMA),
)


def start_head_to_head_stream(
    records_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Maintain head-to-head results per (home, away) team pair. Each batch upserts only the pairs it contains."""
    head_to_head_df = (
        played_matches(records_df)
        .groupBy(*TEAM_PAIR_KEY)
        .agg(
            F.expr("count(*) AS meetings"),
            *reversed(outcome_counts("match_outcome")),
            F.avg(home_win("match_outcome")).alias("h2h_home_win_rate"),
            F.expr("max(match_date) AS last_match_date"),
        )
    )
    table = VersionedTable(
        records_df.sparkSession,
        f"{output_dir}/pairings",
        head_to_head_df.schema,
        TEAM_PAIR_KEY,
    )
    query = start(
        head_to_head_df,
        f"{output_dir}/checkpoint",
        partial(commit_batch, table),
        trigger_interval,
        "update",
    )
    return StreamingTable([query], table.read)


def start_team_strength_stream(
    attributes_df: DataFrame,
    teams_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Maintain each assessed team's name and rating. Names are joined after aggregation, for updated teams only."""

    def join_team_names(ratings_df: DataFrame) -> DataFrame:
        columns = (
            "team_api_id",
            "team_long_name",
            "assessments",
            "team_strength_rating",
            "last_rated_on",
        )
        return ratings_df.join(teams_df, "team_api_id", "left").select(*columns)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        commit_batch(table, join_team_names(updates_df), batch_id)

    ratings_df = compute_team_ratings(attributes_df)
    table = VersionedTable(
        attributes_df.sparkSession,
        f"{output_dir}/ratings",
        join_team_names(ratings_df).schema,
        ["team_api_id"],
    )
    return StreamingTable(
        [
            start(
                ratings_df,
                f"{output_dir}/checkpoint",
                process_batch,
                trigger_interval,
                "update",
            )
        ],
        table.read,
    )


def start_team_form_stream(
    records_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Maintain each team's rolling goal averages and form points.

    Each row stores the team's ten latest matches. This is enough to handle late data, since a late match either
    falls within that window or is too old to affect form.
    """
    table = VersionedTable(
        records_df.sparkSession,
        f"{output_dir}/form",
        _TEAM_FORM_SCHEMA,
        ["team_api_id"],
    )

    def process_batch(matches_df: DataFrame, batch_id: int) -> None:
        table.commit(
            _update_team_form(
                table.read(before=batch_id), explode_appearances(matches_df)
            ),
            batch_id,
        )

    query = start(
        played_matches(records_df),
        f"{output_dir}/checkpoint",
        process_batch,
        trigger_interval,
    )
    return StreamingTable([query], lambda: table.read().drop("recent_matches"))


def _update_team_form(
    existing_df: DataFrame, new_appearances_df: DataFrame
) -> DataFrame:
    """Return updated form rows for teams with new appearances."""
    affected_teams = LookupTable.of(
        new_appearances_df.groupBy("team_api_id").agg(F.expr("count(*) AS match_count"))
    )
    previous_form_df = affected_teams.attach(existing_df, "team_api_id", "left_semi")
    counts_df = affected_teams.table.unionByName(
        previous_form_df.select("team_api_id", "match_count")
    )
    candidates_df = previous_form_df.selectExpr(
        "team_api_id", "inline(recent_matches)"
    ).unionByName(new_appearances_df.select("team_api_id", *_RECENT_MATCH_SCHEMA.names))
    recent_points = F.when(
        F.col("recency") <= POINTS_FORM_MATCHES, league_points("scored", "conceded")
    )
    return (
        get_latest_appearances(candidates_df, GOAL_FORM_MATCHES)
        .groupBy("team_api_id")
        .agg(
            F.expr("min_by(match_api_id, recency) AS last_match_id"),
            F.expr("avg(scored) AS avg_scored"),
            F.expr("avg(conceded) AS avg_conceded"),
            F.sum(recent_points).cast("int").alias("form_points"),
            F.collect_list(F.struct(*_RECENT_MATCH_SCHEMA.names)).alias(
                "recent_matches"
            ),
        )
        .join(
            counts_df.groupBy("team_api_id").agg(
                F.expr("sum(match_count) AS match_count")
            ),
            "team_api_id",
        )
    )
