"""Incremental updates to stored features when matches are inserted, updated or deleted.

A change affects the next ten matches of both teams and all later meetings of that team pair. A single ledger scan
materializes those teams' matches. Only the affected matches and a ten-match lookback are sorted and recomputed;
the rest are filtered out, or pre-aggregated per team pair, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.bins import with_bin_index
from touchline.operators.features import (
    FEATURE_TABLE_COLUMNS,
    with_differences,
    with_placeholder_form,
)
from touchline.operators.history import (
    GOAL_FORM_MATCHES,
    with_head_to_head_increments,
    with_form,
    with_head_to_head,
)
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import (
    MATCH_ORDER,
    TEAM_PAIR_KEY,
    explode_appearances,
    pivot_by_side,
    with_both_teams,
)
from touchline.operators.slices import position
from touchline.parallel import run_concurrently
from touchline.scratch import materialize
from touchline.sources.schemas import DOUBLE, INT, LONG, MATCH_FIELDS, STRING, struct
from touchline.sources.versioned_table import REMOVED, VersionedTable

# `_FACTS` columns describe the match itself; `_HISTORY` columns are derived from earlier matches. Home and away form
# are stored separately, so one can be updated without reading the other team's history.
_FACTS = {
    "match_api_id": LONG,
    **MATCH_FIELDS,
    "match_outcome": INT,
    "home_team": STRING,
    "away_team": STRING,
    "rating_difference": DOUBLE,
}
_HISTORY = {
    "h2h_home_win_rate": DOUBLE,
    "home_margin": DOUBLE,
    "away_margin": DOUBLE,
    "home_points": INT,
    "away_points": INT,
}
LEDGER_SCHEMA = struct(**_FACTS, **_HISTORY)

# Feature values within this tolerance are treated as unchanged.
TOLERANCE = 1e-9


def feature_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned feature table at `path`. Its first version is the output of `with_features`."""
    return VersionedTable(
        spark, path, LEDGER_SCHEMA, ["match_api_id"], indexed=TEAM_PAIR_KEY
    )


def ledger_to_features(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to the feature table schema."""
    return with_placeholder_form(with_differences(ledger)).select(
        *FEATURE_TABLE_COLUMNS
    )


def get_affected_team_matches(ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """Materialize the ledger rows for the teams in `matches`. These are the only ledger rows `revise` needs."""
    teams = LookupTable.of(
        matches.select(
            F.explode(F.array(*TEAM_PAIR_KEY)).alias("team_api_id"),
            F.expr("true AS hit"),
        ).distinct()
    )
    flagged = with_both_teams(
        ledger.filter(teams.narrowing("team_api_id", *TEAM_PAIR_KEY)), teams, "left"
    )
    return materialize(flagged.filter("home_hit OR away_hit").select(*ledger.columns))


def revise(
    ledger: DataFrame, incoming: DataFrame, superseded_ids: DataFrame
) -> DataFrame:
    """Compute the upserts and deletes that make `ledger` match a full rebuild.

    Stored matches in `superseded_ids` are removed, and the played, rated matches in `incoming` are inserted. Every
    incoming ID must be in `superseded_ids`. `ledger` is scanned repeatedly, so pass the output of
    `get_affected_team_matches` for both the superseded and the incoming matches.
    """
    superseded = LookupTable.of(superseded_ids.select("match_api_id")).attach(
        ledger, "match_api_id", "left_semi"
    )
    # A match that is reinserted unchanged nets to zero and triggers no recomputation.
    deltas = superseded.selectExpr(*_FACTS, "-1 AS balance").union(
        incoming.selectExpr(*_FACTS, "1")
    )
    change_lookup = LookupTable.of(
        deltas.groupBy(*_FACTS)
        .agg(F.expr("sum(balance) AS balance"))
        .filter("balance != 0")
    )
    changes = change_lookup.table
    added = changes.filter("balance > 0")
    removed = changes.filter("balance < 0")
    matches = change_lookup.attach(ledger, "match_api_id", "left_anti").unionByName(
        added, allowMissingColumns=True
    )
    matches = change_lookup.rereadable(matches)

    form, head_to_head = run_concurrently(
        ledger.sparkSession,
        lambda: _recompute_form(matches, changes),
        lambda: _recompute_head_to_head(matches, changes),
    )
    recomputed = form.join(head_to_head, "match_api_id", "full")
    recomputed = LookupTable.of(
        recomputed.withColumnsRenamed(
            {column: f"fresh_{column}" for column in _HISTORY}
        )
    )
    update_exprs = {
        column: f"coalesce(fresh_{column}, {column})" for column in _HISTORY
    }
    upserts = (
        recomputed.attach(matches, "match_api_id")
        .filter(
            " OR ".join(
                f"NOT {expr} <=> {column}" for column, expr in update_exprs.items()
            )
        )
        .withColumns({column: F.expr(expr) for column, expr in update_exprs.items()})
        .selectExpr(*LEDGER_SCHEMA.names, f"false AS {REMOVED}")
    )
    deletes = removed.join(added, "match_api_id", "left_anti").selectExpr(
        "match_api_id", f"true AS {REMOVED}"
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)


def describe_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Label the output of `revise` as added, removed or changed, keeping only changes visible in the feature table."""
    exact_columns = ["match_date", "match_outcome"]
    float_columns = ["rating_difference", "h2h_home_win_rate", "recent_goal_diff"]
    previous = LookupTable.of(changes.select("match_api_id")).attach(
        with_differences(ledger), "match_api_id", "left_semi"
    )
    previous = previous.select(
        "match_api_id", F.struct(*exact_columns, *float_columns).alias("earlier")
    )
    change_conditions = [f"NOT {c} <=> earlier.{c}" for c in exact_columns]
    change_conditions += [
        f"abs({c} - earlier.{c}) > {TOLERANCE}" for c in float_columns
    ]
    change_kind = f"""CASE WHEN {REMOVED} THEN 'removed'
                    WHEN earlier IS NULL THEN 'added'
                    WHEN {" OR ".join(change_conditions)} THEN 'changed' END AS change_kind"""
    value_exprs = [
        f"if({REMOVED}, NULL, {c}) AS {c}"
        for c in ("match_date", *float_columns, "match_outcome")
    ]
    joined = with_differences(changes).join(previous, "match_api_id", "left")
    return joined.selectExpr("match_api_id", change_kind, *value_exprs).filter(
        "change_kind IS NOT NULL"
    )


def _recompute_form(matches: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute form per match for each side that may be affected. Unaffected sides are null."""
    appearances = _flag_affected_spans(
        explode_appearances(matches).drop("opponent_api_id"),
        explode_appearances(changes),
    )

    def get_adjacent_rows(sort_direction: Callable[[Column], Column]) -> DataFrame:
        gap_window = Window.partitionBy("team_api_id", "spans_begun").orderBy(
            *map(sort_direction, map(F.expr, MATCH_ORDER))
        )
        numbered = appearances.filter("NOT in_span").withColumn(
            "distance", F.row_number().over(gap_window)
        )
        return numbered.filter(f"distance <= {GOAL_FORM_MATCHES}").drop("distance")

    affected_rows = appearances.filter("in_span").union(
        get_adjacent_rows(F.asc).filter("spans_begun > 0")
    )
    lookback_rows = get_adjacent_rows(F.desc).filter("span_ahead")
    flagged = affected_rows.withColumn("is_open", F.lit(True)).union(
        lookback_rows.withColumn("is_open", F.lit(False))
    )
    form_input = materialize(
        flagged.groupBy(*appearances.columns).agg(F.expr("bool_or(is_open) AS is_open"))
    )
    return pivot_by_side(with_form(form_input).filter("is_open"), "margin", "points")


def _flag_affected_spans(appearances: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter to the teams in `changes`, adding the `spans_begun` count and the `in_span` and `span_ahead` flags.

    A span runs from a team's first to its last changed match in a month, so a team has at most a few hundred spans.
    Rows are located by binary search, since the teams with the most rows also have the most spans.
    """
    sort_key = position(MATCH_ORDER)
    spans = LookupTable.of(
        changes.groupBy("team_api_id", F.year("match_date"), F.month("match_date"))
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .groupBy("team_api_id")
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in ("first", "last")
            )
        )
    )
    (max_spans,) = spans.table.selectExpr("coalesce(max(size(firsts)), 0)").first()
    indexed = with_bin_index(
        spans.attach(appearances, "team_api_id"),
        "firsts",
        sort_key,
        "spans_begun",
        max_spans,
    )
    span_flags = {
        "in_span": (sort_key <= F.expr("get(lasts, spans_begun - 1)")).eqNullSafe(True),
        "span_ahead": F.expr("spans_begun < size(firsts)"),
    }
    return spans.rereadable(indexed.withColumns(span_flags).drop("firsts", "lasts"))


def _recompute_head_to_head(matches: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute the head-to-head win rate for each match that may be affected."""
    meetings = with_head_to_head_increments(matches).select(
        *TEAM_PAIR_KEY, "match_date", "match_api_id", "meetings", "home_wins"
    )
    meetings = _flag_from_first_change(meetings, changes, TEAM_PAIR_KEY)
    # Aggregate each team pair's unaffected meetings into one row, which can use the sort key of any of them.
    unaffected_totals = (
        meetings.filter("NOT is_open")
        .groupBy(*TEAM_PAIR_KEY, "is_open")
        .agg(
            F.expr("max(match_api_id) AS match_api_id"),
            F.expr("max_by(match_date, match_api_id) AS match_date"),
            F.expr("sum(meetings) AS meetings"),
            F.expr("sum(home_wins) AS home_wins"),
        )
    )
    h2h_input = materialize(meetings.filter("is_open").unionByName(unaffected_totals))
    return (
        with_head_to_head(h2h_input)
        .filter("is_open")
        .select("match_api_id", "h2h_home_win_rate")
    )


def _flag_from_first_change(
    rows: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter to the keys in `changes`, setting `is_open` on rows at or after each key's earliest changed match."""
    first_changes = LookupTable.of(
        changes.groupBy(*keys).agg(F.min(position(MATCH_ORDER)).alias("since"))
    )
    flagged = first_changes.attach(rows, keys).withColumn(
        "is_open", position(MATCH_ORDER) >= F.col("since")
    )
    return first_changes.rereadable(flagged.drop("since"))
