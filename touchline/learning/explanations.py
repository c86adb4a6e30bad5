"""Exact, model-agnostic Shapley values for a small number of features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import double_literal
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.learning.scoring import ModelRouter

EFFECT_COLUMNS = ("effect_away", "effect_draw", "effect_home")


def compute_shapley_effects(
    requests_df: DataFrame,
    key_cols: Sequence[str],
    router: ModelRouter,
    baselines: Mapping[str, float],
) -> DataFrame:
    """Return one row per request and feature in `baselines`, with the feature's contribution to each probability.

    The contribution is the change from replacing the baseline with the actual value, averaged over all feature
    permutations. Each request is scored once per feature subset. Its rows stay in one task, so they are aggregated
    before the shuffle. `key_cols` must uniquely identify a request. Requests for unknown models are dropped.
    """
    subset_masks = range(2 ** len(baselines))
    subsets_df = requests_df.withColumn(
        "subset", F.explode(F.lit(list(subset_masks)))
    ).withColumns(
        {
            feature: F.expr(
                f"if(getbit(subset, {index}) = 1, {feature}, {double_literal(baseline)})"
            )
            for index, (feature, baseline) in enumerate(baselines.items())
        }
    )
    agg_exprs, stack_args = [], []
    for index, (feature, baseline) in enumerate(baselines.items()):
        weights = ", ".join(
            double_literal(_shapley_weight(mask, index, len(baselines)))
            for mask in subset_masks
        )
        agg_exprs += [
            f"max(if(subset = {subset_masks[-1]}, {feature}, NULL)) AS {feature}_value"
        ]
        agg_exprs += [
            f"sum(array({weights})[subset] * {p}) AS {feature}_{p}"
            for p in PROBABILITY_COLUMNS
        ]
        stack_args += [f"'{feature}'", f"{feature}_value"]
        stack_args += [
            f"if({feature}_value = {double_literal(baseline)}, 0D, {feature}_{p})"
            for p in PROBABILITY_COLUMNS
        ]
    unpivot_expr = f"stack({len(baselines)}, {', '.join(stack_args)}) AS (feature_name, feature_value, {', '.join(EFFECT_COLUMNS)})"
    return (
        router.score(subsets_df)
        .filter("has_model")
        .groupBy(*key_cols)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(*key_cols, unpivot_expr)
    )


def _shapley_weight(subset_mask: int, feature_index: int, num_features: int) -> float:
    """Return the subset's signed Shapley weight: positive if it includes the feature, negative otherwise."""
    is_included = subset_mask >> feature_index & 1
    return (1 if is_included else -1) / (
        num_features
        * math.comb(num_features - 1, subset_mask.bit_count() - is_included)
    )
