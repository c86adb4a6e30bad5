"""Approximate aggregations with documented error, whose shuffle size is independent of the input row count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import year_label
from touchline.operators.bins import with_bin_index
from touchline.operators.curves import CURVE, count_by_score
from touchline.operators.lookup import LookupTable
from touchline.operators.metrics import explode_class_scores
from touchline.operators.scenarios import InputRange

# At most 1/256 + 2/4000 (0.44%) of a curve's negatives fall between two adjacent bin boundaries.
_SCORE_BINS, _SCORE_RANK_ACCURACY = 256, 4000

# The quantile rank error is at most 0.05% of the row count.
_FEATURE_RANK_ACCURACY = 2000
_RANGE_TOLERANCE = 1e-9

# 2^14 registers give a standard error of 0.8%.
_HYPERLOGLOG_BITS = 14


def binned_curves(scored: DataFrame) -> DataFrame:
    """Count each curve's positives and negatives in at most 511 score bins, with totals over lower bins and all bins.

    Bin boundaries are quantiles of the negatives' scores, so the bins adapt to the score distribution. A score equal
    to a boundary gets its own bin, which keeps heavily tied scores exact. The binned ROC curve is therefore within
    0.0044 of the exact curve, and the AUC error is at most half of that.
    `scored` is scanned twice.
    """
    scores = explode_class_scores(scored)
    levels = ", ".join(f"{step / _SCORE_BINS}D" for step in range(1, _SCORE_BINS))
    quantiles = F.expr(
        f"array_distinct(approx_percentile(score, array({levels}), {_SCORE_RANK_ACCURACY})) AS bounds"
    )
    with_bounds = LookupTable.of(
        scores.filter("NOT is_positive").groupBy(*CURVE).agg(quantiles)
    ).attach(scores, CURVE, "left")
    indexed = with_bin_index(
        with_bounds, "bounds", F.col("score"), "passed", _SCORE_BINS - 1
    )
    bins = count_by_score(
        indexed.withColumn(
            "score", F.expr("2 * passed - int(get(bounds, passed - 1) <=> score)")
        )
    )

    curve_window = Window.partitionBy(*CURVE)
    preceding_window = curve_window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_columns = ("positives", "negatives")
    return bins.withColumns(
        {
            f"earlier_{column}": F.coalesce(
                F.sum(column).over(preceding_window), F.lit(0)
            )
            for column in count_columns
        }
        | {
            f"total_{column}": F.sum(column).over(curve_window)
            for column in count_columns
        }
    )


def auc_estimates(bins: DataFrame) -> DataFrame:
    """Estimate AUC from `binned_curves` as the fraction of concordant pairs; pairs in the same bin count as half."""
    concordant_pairs = "sum(positives * (earlier_negatives + negatives / 2))"
    return bins.groupBy(*CURVE).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS auc_estimate"
        ),
    )


def roc_grid(bins: DataFrame, steps: int = 100) -> DataFrame:
    """Interpolate the true-positive rate of `binned_curves` at `steps` + 1 evenly spaced false-positive rates."""
    # Each bin is a linear segment of the curve, used to interpolate the grid points it spans.
    segments = bins.filter("total_positives > 0 AND total_negatives > 0").selectExpr(
        "*",
        "total_negatives - earlier_negatives AS negatives_to_end",
        "total_positives - earlier_positives AS positives_to_end",
        f"({steps} * (negatives_to_end - negatives) + total_negatives - 1) DIV total_negatives AS first_no",
        f"{steps} * negatives_to_end DIV total_negatives AS last_no",
    )
    grid_points = segments.filter("first_no <= last_no").selectExpr(
        "*", "explode(sequence(first_no, last_no)) AS step"
    )
    remaining_fraction = f"coalesce(try_divide({steps} * negatives_to_end - step * total_negatives, {steps} * negatives), 0D)"
    tpr = F.expr(
        f"max((positives_to_end - positives * {remaining_fraction}) / total_positives) AS tpr_estimate"
    )
    grid = grid_points.groupBy(*CURVE, "step").agg(tpr)
    return grid.selectExpr(
        *CURVE, "int(step) AS grid_no", f"step / {steps} AS fpr", "tpr_estimate"
    )


def feature_quantiles(
    features: DataFrame, ranges: Mapping[str, InputRange], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles and the exact out-of-range row count of each feature in `ranges`, in one pass."""
    levels = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    profile_structs = ", ".join(
        f"""struct('{name}' AS feature_name,
                   approx_percentile({name}, array({levels}), {_FEATURE_RANK_ACCURACY}) AS quantiles,
                   count_if({name} NOT BETWEEN {low - _RANGE_TOLERANCE}D AND {high + _RANGE_TOLERANCE}D) AS outside)"""
        for name, (low, high, _) in ranges.items()
    )
    return (
        features.selectExpr(
            "count(*) AS row_count", f"array({profile_structs}) AS profiles"
        )
        .selectExpr("row_count", "inline(profiles)")
        .selectExpr("*", "posexplode(quantiles) AS (place, quantile_value)")
        .selectExpr(
            "feature_name",
            f"array({', '.join(map(str, percentiles))})[place] AS percent_point",
            "quantile_value",
            "row_count",
            "outside AS rows_outside",
        )
    )


def approx_yearly_cardinality(matches: DataFrame) -> DataFrame:
    """Return the match count and approximate distinct counts of teams and team pairs per year, plus an 'all' row.

    The 'all' row merges the yearly HyperLogLog sketches, so `matches` is scanned only once.
    """
    yearly_sketches = matches.groupBy(year_label("match_date").alias("year")).agg(
        F.expr("count(*) AS matches"),
        F.expr(f"hll_sketch_agg(home_team_api_id, {_HYPERLOGLOG_BITS}) AS hosts"),
        F.expr(f"hll_sketch_agg(away_team_api_id, {_HYPERLOGLOG_BITS}) AS visitors"),
        F.expr(
            f"hll_sketch_agg(xxhash64(home_team_api_id, away_team_api_id), {_HYPERLOGLOG_BITS}) AS pairs"
        ),
    )
    period_sketches = yearly_sketches.selectExpr(
        "*", "explode(array(year, 'all')) AS match_year"
    )
    # Ensure the 'all' row exists even when the input is empty.
    default_row = matches.sparkSession.sql("SELECT 'all' AS match_year, 0L AS matches")
    return (
        period_sketches.unionByName(default_row, allowMissingColumns=True)
        .groupBy("match_year")
        .agg(
            F.expr("sum(matches) AS match_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(hll_union(hosts, visitors))) AS team_estimate"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(pairs)) AS pair_estimate"),
        )
    )
