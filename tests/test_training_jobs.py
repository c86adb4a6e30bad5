"""Test the full training run and per-cohort models against individually fitted reference models."""

from __future__ import annotations

import logging
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import (
    configured,
    make_features_df,
    run_sql,
    write_tables,
)
from touchline.learning import grouped
from touchline.plans import (
    cohorts,
    cohorts_sql,
    inputs_sql,
)
from touchline.settings import TASK_ROWS
from touchline.sources.schemas import FEATURES


def test_only_cohorts_that_can_be_split_are_trained(spark, tmp_path):
    outcomes_by_team = {
        1: [0, 0, 1, 1] + [2] * 7,
        2: [0, 0, 1, 1] + [2] * 6,
        3: [0, 0, 1] + [2] * 30,
    }
    data_dir = write_tables(
        tmp_path,
        teams=[(team, f"team {team}") for team in outcomes_by_team],
        team_attributes=[(team, *[50] * 6, None) for team in (0, *outcomes_by_team)],
        cohorts=[("eleven", ["team 1"]), ("ten", ["team 2"]), ("one draw", ["team 3"])],
        match_records=[
            (100 * team + i, datetime(2024, 1, 1), team, 0, outcome, 1)
            for team, outcomes in outcomes_by_team.items()
            for i, outcome in enumerate(outcomes)
        ],
    )
    results_df = cohorts.cohort_models(spark, data_dir).select(
        "cohort_name", "trained", "train_rows", "test_rows"
    )
    assert sorted(results_df.collect()) == [
        ("eleven", True, 8, 3),
        ("one draw", False, None, None),
        ("ten", False, None, None),
    ]
    assert cohorts.cohort_versus_global(spark, data_dir).isEmpty()


def test_cohort_and_global_models_are_evaluated_on_same_temporal_holdout(
    spark, small_dir
):
    matches = run_sql(inputs_sql.FEATURES_WITH_FORM, small_dir).to_pandas()
    is_before_cutoff = matches["match_date"] < "2023-07-01"
    global_model = brute_force.fit_reference_logistic(matches[is_before_cutoff])
    expected = {}
    for name, cohort_matches in (
        run_sql(cohorts_sql.COHORT_MATCHES, small_dir)
        .to_pandas()
        .groupby("cohort_name")
    ):
        in_cohort = matches["match_api_id"].isin(cohort_matches["match_api_id"])
        train, test = (
            matches[in_cohort & is_before_cutoff],
            matches[in_cohort & ~is_before_cutoff],
        )
        if len(test) and train["match_outcome"].nunique() == 3:
            cohort_loss, global_loss = (
                brute_force.log_loss(model, test)
                for model in (brute_force.fit_reference_logistic(train), global_model)
            )
            expected[name] = pytest.approx(
                [
                    len(train),
                    len(test),
                    cohort_loss,
                    global_loss,
                    cohort_loss < global_loss,
                ]
            )
    with configured(spark, {TASK_ROWS.key: "300"}):
        actual = {
            name: metrics
            for name, *metrics in cohorts.cohort_versus_global(
                spark, small_dir
            ).collect()
        }
    assert actual and actual == expected


def test_small_groups_can_share_and_span_arrow_batches():
    train_pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(300, len(FEATURES))), columns=FEATURES
    )
    train_pdf = train_pdf.assign(
        model_name=[f"group {i // 60}" for i in train_pdf.index],
        match_outcome=train_pdf.index % 3,
    )
    (models,) = grouped._fit_small_groups(
        pa.Table.from_pandas(train_pdf).to_batches(47)
    )
    assert len(models) == 5
    for record, (name, group) in zip(
        models.to_pylist(), train_pdf.groupby("model_name")
    ):
        assert record["model_name"] == name
        expected = brute_force.fit_reference_logistic(group)(group)
        np.testing.assert_allclose(
            brute_force.predictor_from_record(record)(group), expected, atol=1e-6
        )
