"""Team form and head-to-head statistics from prior matches. A match's own score never leaks into its statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import ratio_or_zero
from touchline.functions.outcomes import home_win, league_points
from touchline.operators.matches import (
    MATCH_ORDER,
    TEAM_PAIR_KEY,
    SIDES,
    explode_appearances,
)
from touchline.operators.sequences import OrderedGroups, TrailingAggregate
from touchline.operators.slices import (
    SliceBoundaries,
    SizeEstimates,
    sample_for_boundaries,
)
from touchline.parallel import run_concurrently
from touchline.scratch import materialize, release
from touchline.sources.schemas import MATCH_FIELDS

# Window sizes, in matches, for a team's goal form and points form.
GOAL_FORM_MATCHES, POINTS_FORM_MATCHES = 10, 5

_TEAM_KEY = ["team_api_id"]
_ROLLING_AGGREGATES = {"mean": F.avg, "sum": F.sum}


def with_rolling_stats(
    df: DataFrame,
    statistics: Sequence[str],
    length: int = GOAL_FORM_MATCHES,
    aggregates: Sequence[str] = ("mean",),
    partition_by: Sequence[str] = ("team_api_id",),
    order_by: Sequence[str] = MATCH_ORDER,
) -> DataFrame:
    """Add `<statistic>_<length>match_<aggregate>`, computed over the preceding `length` rows with the same key.

    Nulls count toward the window size but are ignored by the aggregates. A window with no values returns 0.
    """
    unknown = [
        aggregate for aggregate in aggregates if aggregate not in _ROLLING_AGGREGATES
    ]
    if unknown:
        raise ValueError(
            f"Unknown rolling aggregate {unknown[0]!r}: use 'mean' or 'sum'"
        )
    if length < 1:
        raise ValueError(f"A rolling window needs at least one row, not {length}")
    columns = {
        f"{statistic}_{length}match_{aggregate}": TrailingAggregate(
            _ROLLING_AGGREGATES[aggregate](statistic), length
        )
        for aggregate in aggregates
        for statistic in statistics
    }
    windowed = OrderedGroups.of(df, partition_by, order_by).trailing(columns).rows
    return windowed.withColumns(
        {name: F.expr(f"coalesce(double({name}), 0D)") for name in columns}
    )


def with_previous_goals(appearances: DataFrame) -> DataFrame:
    """Number each team's appearances and add the goals scored and conceded in the previous one."""
    lag_columns = {
        f"previous_{column}": TrailingAggregate(F.last(column), 1)
        for column in ("scored", "conceded")
    }
    return (
        OrderedGroups.of(appearances, _TEAM_KEY, MATCH_ORDER)
        .trailing(lag_columns)
        .numbered("appearance_no")
        .rows
    )


def with_form(appearances: DataFrame, has_unplayed: bool = False) -> DataFrame:
    """Add the team's recent mean goal `margin` and total `points` to each appearance. Both are 0 without history.

    If `has_unplayed` is set, appearances without a score also get these values but do not count toward history.
    """
    return _compute_form(
        OrderedGroups.of(appearances, _TEAM_KEY, MATCH_ORDER), has_unplayed
    )


def with_head_to_head_increments(matches: DataFrame) -> DataFrame:
    """Add `meetings` and `home_wins`, each match's contribution to the head-to-head record of its home-away pair."""
    return matches.withColumns(_head_to_head_increments())


def with_head_to_head(meetings: DataFrame) -> DataFrame:
    """Add `earlier_meetings`, `earlier_home_wins` and their ratio `h2h_home_win_rate`.

    Expects the output of `with_head_to_head_increments`. The record is directional: A hosting B is tracked separately
    from B hosting A.
    """
    return _compute_head_to_head(OrderedGroups.of(meetings, TEAM_PAIR_KEY, MATCH_ORDER))


def with_history(
    matches: DataFrame, has_unplayed: bool = False, per_team: DataFrame | None = None
) -> DataFrame:
    """Add the `with_head_to_head` columns and each side's `with_form` columns, using two shuffles of the matches.

    Each match is exploded into two appearances, which are shuffled by team to compute form, then shuffled by team pair
    and merged back into one row. Only the home row carries the passthrough columns, and neither carries derivable ones.
    If given, `per_team` is joined to each appearance by team, adding `home_<column>` and `away_<column>`.
    """
    meetings = with_head_to_head_increments(matches)
    key_columns = ["match_api_id", "match_date", *TEAM_PAIR_KEY]
    passthrough_columns = [
        column for column in matches.columns if column not in key_columns
    ]
    appearances = explode_appearances(matches, *passthrough_columns).withColumn(
        "_at_home", F.expr("side = 'home'")
    )
    appearances = appearances.withColumns(
        {
            column: F.expr(f"if(_at_home, {column}, NULL)")
            for column in passthrough_columns
        }
    )
    team_bounds, pair_bounds, hot_matches, num_rows = _find_team_and_pair_boundaries(
        meetings
    )
    by_team = OrderedGroups.along(
        appearances,
        _TEAM_KEY,
        MATCH_ORDER,
        team_bounds,
        explode_appearances(hot_matches),
        num_rows,
    )
    team_columns = [
        *([] if per_team is None else per_team.drop(*_TEAM_KEY).columns),
        "margin",
        "points",
    ]
    appearances = _compute_form(by_team, has_unplayed, per_team).selectExpr(
        "match_api_id",
        "match_date",
        *passthrough_columns,
        "if(_at_home, team_api_id, opponent_api_id) AS home_team_api_id",
        "if(_at_home, opponent_api_id, team_api_id) AS away_team_api_id",
        "_at_home",
        *team_columns,
    )
    by_pair = OrderedGroups.along(
        meetings, TEAM_PAIR_KEY, MATCH_ORDER, pair_bounds, hot_matches, num_rows
    )
    merged = by_pair.from_halves(
        appearances, "_at_home", **{f"away_{column}": column for column in team_columns}
    )
    head_to_head = _compute_head_to_head(
        merged.with_columns(**_head_to_head_increments())
    )
    head_to_head = head_to_head.select(
        *key_columns, *head_to_head.drop(*key_columns, "_at_home").columns
    )
    return head_to_head.withColumnsRenamed(
        {column: f"home_{column}" for column in team_columns}
    )


def _head_to_head_increments() -> dict[str, Column]:
    return {
        "meetings": F.expr("int(match_outcome IS NOT NULL)"),
        "home_wins": home_win("match_outcome"),
    }


def _find_team_and_pair_boundaries(
    meetings: DataFrame,
) -> tuple[SliceBoundaries | None, SliceBoundaries | None, DataFrame, float]:
    """Compute team and team-pair slice boundaries from a single sample.

    Returns both sets of boundaries, matches that cover all sliced groups, and the estimated number of appearances.
    The matches are materialized if both sets of boundaries need them.
    """
    scores = meetings.select("match_api_id", *MATCH_FIELDS, "meetings", "home_wins")
    sample = materialize(sample_for_boundaries(scores, MATCH_ORDER))
    sizes = SizeEstimates.of(explode_appearances(sample), _TEAM_KEY, MATCH_ORDER)
    team_bounds, pair_bounds = run_concurrently(
        meetings.sparkSession,
        partial(
            SliceBoundaries.find,
            explode_appearances(sample),
            _TEAM_KEY,
            MATCH_ORDER,
            sizes,
        ),
        partial(SliceBoundaries.find, sample, TEAM_PAIR_KEY, MATCH_ORDER),
    )
    release(sample)
    if not (team_bounds and pair_bounds):
        return team_bounds, pair_bounds, scores, sizes.total
    flagged = pair_bounds.mark(scores, "pair_is_cut", TEAM_PAIR_KEY)
    for side, team_column in zip(SIDES, TEAM_PAIR_KEY):
        flagged = team_bounds.mark(flagged, f"{side}_is_cut", [team_column])
    hot_matches = flagged.filter("pair_is_cut OR home_is_cut OR away_is_cut").select(
        *scores.columns
    )
    return team_bounds, pair_bounds, materialize(hot_matches), sizes.total


def _compute_form(
    by_team: OrderedGroups, has_unplayed: bool, per_team: DataFrame | None = None
) -> DataFrame:
    form_aggregates = {
        "margin": TrailingAggregate(
            F.expr("avg(bigint(scored) - conceded)"), GOAL_FORM_MATCHES
        ),
        "points": TrailingAggregate(
            F.sum(league_points("scored", "conceded")), POINTS_FORM_MATCHES
        ),
    }
    played_filter = (
        "scored IS NOT NULL AND conceded IS NOT NULL" if has_unplayed else None
    )
    by_team = by_team.trailing(form_aggregates, played_filter)
    df = by_team.rows if per_team is None else by_team.joined(per_team).rows
    return df.withColumns(
        {
            "margin": F.expr("coalesce(margin, 0D)"),
            "points": F.expr("coalesce(int(points), 0)"),
        }
    )


def _compute_head_to_head(by_pair: OrderedGroups) -> DataFrame:
    running_totals = by_pair.accumulate("meetings", "home_wins").rows.drop(
        "meetings", "home_wins"
    )
    return running_totals.withColumn(
        "h2h_home_win_rate", ratio_or_zero("earlier_home_wins", "earlier_meetings")
    )
