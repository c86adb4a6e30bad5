"""Input ranges, validation and grid generation for what-if match scenarios."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.outcomes import outcome_name
from touchline.sources.schemas import FEATURES


class InputRange(NamedTuple):
    low: float
    high: float
    step: float

    @property
    def points(self) -> int:
        return round((self.high - self.low) / self.step) + 1


# Inclusive range and grid step of each adjustable feature. `home_advantage` is always 1.
INPUT_RANGES = {
    "rating_difference": InputRange(-20.0, 20.0, 0.5),
    "form_difference": InputRange(-15.0, 15.0, 1.0),
    "h2h_home_win_rate": InputRange(0.0, 1.0, 0.05),
    "recent_goal_diff": InputRange(-2.0, 2.0, 0.1),
}

# Default feature values for a request, unless overridden by the user.
DEFAULT_INPUTS = {
    "rating_difference": 0.0,
    "form_difference": 0.0,
    "h2h_home_win_rate": 0.5,
    "recent_goal_diff": 0.0,
}

# This predicate also rejects nulls and NaNs (Spark orders NaN above every number).
WITHIN_RANGES = " AND ".join(
    [
        "home_advantage = 1",
        *(
            f"{name} BETWEEN {low}D AND {high}D"
            for name, (low, high, _) in INPUT_RANGES.items()
        ),
    ]
)


def valid_scenarios(scenarios: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct scenarios whose features are complete and in range, regardless of the requested model."""
    return (
        scenarios.filter(WITHIN_RANGES)
        .select("scenario_id", *extra_columns, *FEATURES)
        .distinct()
    )


def with_scenario_status(scored: DataFrame) -> DataFrame:
    """Add `status` and `predicted_outcome` after `ModelRouter` has scored the scenarios matching `WITHIN_RANGES`."""
    has_missing_value = " OR ".join(
        f"{feature} IS NULL OR isnan({feature})" for feature in FEATURES
    )
    status = f"""CASE WHEN NOT has_model THEN 'unknown_model'
                      WHEN {has_missing_value} THEN 'missing_value'
                      WHEN {WITHIN_RANGES} THEN 'ok' ELSE 'out_of_range' END"""
    return scored.withColumns(
        {"status": F.expr(status), "predicted_outcome": outcome_name("prediction")}
    )


def build_scenario_grid(
    spark: SparkSession, ranges: Mapping[str, InputRange] = INPUT_RANGES
) -> DataFrame:
    """Build the Cartesian product of the input ranges. Each row is decoded from its ID to avoid a cross join."""
    columns = []
    stride = math.prod(input_range.points for input_range in ranges.values())
    grid = spark.range(stride)
    for name, input_range in ranges.items():
        stride //= input_range.points
        # Divide whole numbers to limit floating-point error: 3 / 10 is 0.3, but 3 * 0.1 is 0.30000000000000004.
        steps_from_zero = f"id DIV {stride} % {input_range.points} + {input_range.low / input_range.step}D"
        columns.append(f"({steps_from_zero}) / {1 / input_range.step}D AS {name}")
    return grid.selectExpr("1 AS home_advantage", *columns)
