"""Team strength ratings, computed as the mean of each team's tactics assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.matches import explode_appearances, pivot_by_side
from touchline.operators.sequences import OrderedGroups
from touchline.operators.slices import repartition_by_row_count
from touchline.sources.schemas import ATTRIBUTES

# An assessment's strength is null if any of its attributes is null.
_STRENGTH = " + ".join(f"bigint({attribute})" for attribute in ATTRIBUTES)


def compute_team_ratings(attributes: DataFrame) -> DataFrame:
    """Return one row per assessed team, with a null rating if no assessment is complete. Supports streaming input."""
    return attributes.groupBy("team_api_id").agg(
        F.expr("count(*) AS assessments"),
        F.expr(f"count({_STRENGTH}) AS complete_assessments"),
        F.expr(f"sum({_STRENGTH}) AS total_strength"),
        F.expr(
            f"try_divide(sum({_STRENGTH}), count({_STRENGTH})) AS team_strength_rating"
        ),
        F.expr("max(rated_on) AS last_rated_on"),
    )


def compute_pre_match_ratings(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute both teams' point-in-time ratings and their difference, using assessments strictly before each match.

    Assessments and appearances are unioned into one timeline per team, so the cost scales with the sum of their row
    counts rather than the product, as it would in a range join. Matches with a null date sort first, so no
    assessment precedes them.
    """
    appearances = explode_appearances(matches).selectExpr(
        "team_api_id",
        "match_date AS moment",
        "false AS is_assessment",
        "match_api_id",
        "side",
    )
    assessments = (
        attributes.filter(f"rated_on IS NOT NULL AND {_STRENGTH} IS NOT NULL")
        .groupBy("team_api_id", F.expr("rated_on AS moment"))
        .agg(F.expr(f"sum({_STRENGTH}) AS strength"), F.expr("count(*) AS assessments"))
        .withColumn("is_assessment", F.lit(True))
    )
    events = appearances.unionByName(assessments, allowMissingColumns=True)
    timelines = OrderedGroups.of(
        events, ["team_api_id"], ["moment", "is_assessment", "match_api_id"]
    )
    ratings = timelines.accumulate("strength", "assessments").rows.filter(
        "NOT is_assessment"
    )
    ratings = ratings.withColumn(
        "rating", F.try_divide("earlier_strength", "earlier_assessments")
    )
    # Repartition first: a match's two rows rarely share a task, so map-side aggregation would only fill a hash table.
    ratings = repartition_by_row_count(ratings, ["match_api_id"], timelines.row_count)
    return pivot_by_side(ratings, "rating").selectExpr(
        "*", "coalesce(home_rating - away_rating, 0D) AS rating_difference"
    )
