"""Feature statistics and standardisation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import season
from touchline.functions.numbers import double_literal
from touchline.functions.outcomes import OUTCOMES
from touchline.learning.model import Scaler
from touchline.sources.schemas import FEATURES


@dataclass(frozen=True, eq=False)
class DatasetProfile:
    """Row counts per outcome and summary statistics per feature for a non-empty set of matches."""

    outcome_rows: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_arrays(cls, features: np.ndarray, outcomes: np.ndarray) -> DatasetProfile:
        feature_stats = (
            agg_func(features, axis=0) for agg_func in (np.mean, np.var, np.min, np.max)
        )
        return cls(np.bincount(outcomes, minlength=len(OUTCOMES)), *feature_stats)

    @classmethod
    def pooled(cls, profiles: Iterable[DatasetProfile]) -> DatasetProfile:
        """Merge the profiles of disjoint subsets into one."""
        subsets = list(profiles)
        row_counts = [subset.rows for subset in subsets]
        mean = np.average(
            [subset.mean for subset in subsets], axis=0, weights=row_counts
        )
        return cls(
            np.sum([subset.outcome_rows for subset in subsets], axis=0),
            mean,
            np.average(
                [subset.variance + (subset.mean - mean) ** 2 for subset in subsets],
                axis=0,
                weights=row_counts,
            ),
            np.min([subset.low for subset in subsets], axis=0),
            np.max([subset.high for subset in subsets], axis=0),
        )

    @property
    def rows(self) -> int:
        return int(self.outcome_rows.sum())

    def scaler(self) -> Scaler:
        """Build a scaler from the means and population standard deviations. Constant features get a scale of 1."""
        is_constant = self.low == self.high
        return Scaler(
            np.where(is_constant, self.low, self.mean),
            np.where(is_constant, 1.0, np.sqrt(self.variance)),
        )


def profile_subsets(
    matches_df: DataFrame, subset_expr: str
) -> dict[int, DatasetProfile]:
    """Return a profile per value of the SQL expression `subset_expr`, which must be low-cardinality (e.g. fold or season)."""
    agg_exprs = [
        ", ".join(f"count_if(match_outcome = {outcome})" for outcome in OUTCOMES)
    ]
    agg_exprs += [
        ", ".join(f"{agg_func}(double({f}))" for f in FEATURES)
        for agg_func in ("avg", "var_pop", "min", "max")
    ]
    summary_df = matches_df.groupBy(F.expr(f"int({subset_expr})")).agg(
        *(F.expr(f"array({exprs})") for exprs in agg_exprs)
    )
    return {
        subset_id: DatasetProfile(*map(np.array, stats))
        for subset_id, *stats in sorted(summary_df.collect())
    }


def profile(matches_df: DataFrame) -> DatasetProfile | None:
    """Profile the whole DataFrame, or return None if it is empty."""
    return profile_subsets(matches_df, "0").get(0)


def drift_by_season(matches_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each standardised feature's mean and standard deviation per season. Values of 0 and 1 indicate no drift."""
    stack_args = ", ".join(
        f"'{feature}', {expression}"
        for feature, expression in standardised_feature_exprs(scaler).items()
    )
    return (
        matches_df.withColumn("season", season("match_date"))
        .selectExpr(
            "season", f"stack({len(FEATURES)}, {stack_args}) AS (feature_name, value)"
        )
        .groupBy("season", "feature_name")
        .agg(
            F.expr("count(*) AS match_count"),
            F.expr("avg(value) AS mean_shift"),
            F.expr("stddev_pop(value) AS spread_ratio"),
        )
    )


def standardised_feature_exprs(scaler: Scaler) -> dict[str, str]:
    """Map each feature to the SQL expression that standardises it."""
    return {
        feature: f"(({feature} - {double_literal(mean)}) / {double_literal(scale)})"
        for feature, mean, scale in zip(FEATURES, scaler.mean, scaler.scale)
    }
