"""End-of-season points projections per team.

A team's unplayed matches are unbounded in number, so they are never collected into one row. Their points are
independent, so the characteristic function of the total is a product and its logarithm can be aggregated as a sum.
Evaluating it at a few frequencies recovers the distribution on an interval around the mean. High-variance totals
use a normal approximation instead.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import season
from touchline.functions.outcomes import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    PROBABILITY_COLUMNS,
    league_points,
)
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import explode_appearances
from touchline.scratch import materialize

_TEAM_SEASON_KEY = ["season", "team_api_id"]
_QUANTILES = {"points_low": 0.05, "points_high": 0.95}

# At or above this standard deviation, a normal quantile is off by less than 0.01 in cumulative probability.
_NORMAL_APPROX_MIN_STDDEV = 30
# By Bernstein's inequality, less than 1e-6 of the probability mass lies further than this from the mean.
_TAIL_CUTOFF = "(6 * deviation + 30)"


def project_season_points(matches: DataFrame) -> DataFrame:
    """Return match counts, current points, and the mean, 5% and 95% quantiles of final points per season and team.

    Rows of `matches` without an outcome must have all three probabilities. Matches with a null date are excluded.
    """
    appearances = explode_appearances(
        matches.filter("match_date IS NOT NULL"), "match_outcome", *PROBABILITY_COLUMNS
    ).select(
        season("match_date").alias("season"),
        "team_api_id",
        league_points("scored", "conceded").alias("points"),
        F.expr("match_outcome IS NULL AS is_open"),
        F.expr("if(is_open, if(side = 'home', p_home, p_away), 0) AS win"),
        F.expr("if(is_open, p_draw, 0) AS draw"),
    )
    mean, second_moment = (
        f"({POINTS_FOR_WIN**power} * win + {POINTS_FOR_DRAW**power} * draw)"
        for power in (1, 2)
    )
    # Decimal sums are order-independent, which keeps the result deterministic across runs.
    totals = materialize(
        appearances.groupBy(*_TEAM_SEASON_KEY).agg(
            F.expr("count_if(NOT is_open) AS played_matches"),
            F.expr("count_if(is_open) AS open_matches"),
            F.expr("sum(points) AS points"),
            F.expr(f"double(sum({mean}::decimal(18, 17))) AS gain"),
            F.expr(
                f"sqrt(abs(sum(({second_moment} - {mean} * {mean})::decimal(18, 17)))) AS deviation"
            ),
        )
    )
    quantile_exprs = (
        f"points + coalesce({name}, bigint(round(gain + {NormalDist().inv_cdf(level)}D * deviation))) AS {name}"
        for name, level in _QUANTILES.items()
    )
    return totals.join(
        _exact_remaining_points_quantiles(appearances.filter("is_open"), totals),
        _TEAM_SEASON_KEY,
        "left",
    ).selectExpr(
        *_TEAM_SEASON_KEY,
        "played_matches",
        "open_matches",
        "points",
        "points + gain AS expected_points",
        *quantile_exprs,
    )


def _exact_remaining_points_quantiles(
    unplayed_appearances: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute quantiles of the remaining points where the variance is too low for the normal approximation."""
    point_ranges = totals.filter(
        f"open_matches > 0 AND deviation < {_NORMAL_APPROX_MIN_STDDEV}"
    ).selectExpr(
        *_TEAM_SEASON_KEY,
        f"greatest(0, floor(gain - {_TAIL_CUTOFF})) AS lowest",
        f"(least({POINTS_FOR_WIN} * open_matches, ceil(gain + {_TAIL_CUTOFF})) - lowest + 1) | 1 AS width",
    )
    trig_template = f"win * {{0}}({POINTS_FOR_WIN} * frequency) + draw * {{0}}({POINTS_FOR_DRAW} * frequency)"
    real = f"1 - win - draw + {trig_template.format('cos')}"
    imaginary = trig_template.format("sin")
    fourier_coefficients = (
        LookupTable.of(point_ranges)
        .attach(unplayed_appearances, _TEAM_SEASON_KEY)
        .selectExpr(
            "*",
            "explode(transform(sequence(1L, width div 2), k -> 2 * pi() * k / width)) AS frequency",
        )
        .groupBy(*point_ranges.columns, "frequency")
        .agg(
            F.expr(
                f"exp(sum(ln(greatest(hypot({real}, {imaginary}), 1E-300)))) AS amplitude"
            ),
            F.expr(f"sum(atan2({imaginary}, {real})) AS phase"),
        )
        .groupBy(*point_ranges.columns)
        .agg(F.expr("collect_list(struct(frequency, amplitude, phase)) AS waves"))
    )
    # Build the unnormalized CDF by summing the inverse Fourier transform over the first n totals in the range.
    fourier_term = """w.amplitude * cos(w.phase - w.frequency * (lowest + (n - 1) / 2))
              * sin(w.frequency * n / 2) / sin(w.frequency / 2)"""
    cdf_expr = f"transform(sequence(1L, width), n -> aggregate(waves, double(n), (total, w) -> total + 2 * {fourier_term}))"
    return fourier_coefficients.withColumn("cumulative", F.expr(cdf_expr)).selectExpr(
        *_TEAM_SEASON_KEY,
        *(
            f"lowest + size(filter(cumulative, c -> c / width < {level} - 1E-9)) AS {name}"
            for name, level in _QUANTILES.items()
        ),
    )
