"""Compare distributed logistic regression with single-node fits of the same objective."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import make_features_df, run_sql
from touchline.plans import history_sql, inputs_sql, validation
from touchline.sources.schemas import FEATURES


@pytest.fixture(scope="module")
def matches(awkward_dir) -> pd.DataFrame:
    return run_sql(
        f"FROM ({inputs_sql.FEATURES_WITH_FORM}) ORDER BY match_api_id", awkward_dir
    ).to_pandas()


def test_cross_validation_matches_per_fold_reference_fits(spark, awkward_dir, matches):
    sorted_matches = matches.sort_values(
        ["match_outcome", "match_api_id"], ignore_index=True
    )
    results = validation.cv_fitness(spark, awkward_dir).collect()
    assert [(row["candidate"], row["c"]) for row in results] == list(
        enumerate(10.0**power for power in range(-3, 4))
    )
    for row in results:
        scores = []
        for fold in range(3):
            held_out = sorted_matches.index % 3 == fold
            model = brute_force.fit_reference_logistic(
                sorted_matches[~held_out], row["c"], scale_by=sorted_matches
            )
            scores.append(
                [
                    metric(model, sorted_matches[held_out])
                    for metric in (brute_force.accuracy, brute_force.log_loss)
                ]
            )
        assert [row["cv_accuracy"], row["cv_log_loss"]] == pytest.approx(
            np.mean(scores, axis=0), abs=1e-7
        )


def test_backtest_retrains_on_prior_seasons_with_point_in_time_ratings(
    spark, awkward_dir, matches
):
    ratings = run_sql(history_sql.RATING_DIFFERENCE_AS_OF, awkward_dir).to_pandas()
    dated_matches = (
        matches.dropna(subset="match_date")
        .drop(columns="rating_difference")
        .merge(ratings, on="match_api_id")
    )
    seasons = (dated_matches["match_date"] - pd.DateOffset(months=6)).dt.year
    expected = []
    for season in sorted(seasons.unique())[1:]:
        train = dated_matches[seasons < season]
        test = dated_matches[seasons == season]
        model = brute_force.fit_reference_logistic(train)
        metrics = (
            brute_force.log_loss(model, test),
            brute_force.accuracy(model, test),
            (test["match_outcome"] == 2).mean(),
        )
        expected.append((season, len(train), len(test), *metrics))
    np.testing.assert_allclose(
        validation.walk_forward_backtest(spark, awkward_dir).collect(),
        expected,
        atol=1e-7,
    )


def test_ablation_matches_reference_fits_without_each_feature(
    spark, awkward_dir, matches
):
    is_train = matches["match_date"] < "2023-07-01"
    train = matches[is_train]
    test = matches[~is_train]
    results = validation.feature_ablation(spark, awkward_dir).collect()
    assert [row["left_out"] for row in results] == ["none", *FEATURES]
    for excluded_feature, *metrics in results:
        model = brute_force.fit_reference_logistic(train, without=excluded_feature)
        losses = [brute_force.log_loss(model, split) for split in (train, test)]
        assert metrics == pytest.approx(
            [len(train), len(test), *losses, brute_force.accuracy(model, test)],
            abs=1e-7,
        )
