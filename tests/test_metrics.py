from __future__ import annotations

import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, run_sql
from touchline.functions.numbers import format_fixed_decimals, percent
from touchline.operators import metrics
from touchline.plans import evaluation, inputs_sql
from touchline.settings import MAX_UNSLICED_ROWS


def make_scored_df(spark, rows):
    schema = (
        "match_outcome int, p_away double, p_draw double, p_home double, prediction int"
    )
    return spark.createDataFrame(rows, schema).withColumn("model_name", F.lit("model"))


@pytest.mark.parametrize("decimals", [2, 4])
def test_format_fixed_decimals_rounds_exact_value_half_to_even(spark, decimals):
    half_steps = np.arange(2 * 10**decimals + 1) / (2 * 10**decimals)
    values_df = spark.createDataFrame(
        pa.table(
            {
                "x": np.r_[
                    half_steps, np.nextafter(half_steps, 0), np.nextafter(half_steps, 1)
                ]
            }
        )
    )
    formatted = values_df.select("x", format_fixed_decimals("x", decimals)).collect()
    assert [text for _, text in formatted] == [
        f"{value:.{decimals}f}" for value, _ in formatted
    ]


def test_percent_rounds_half_to_even(spark):
    actual = (
        spark.range(2001)
        .select("id", percent("id", "2000"), percent("id", "0"))
        .collect()
    )
    assert actual == [
        (numerator, round(Fraction(numerator, 2)) / 10, None)
        for numerator in range(2001)
    ]


def test_confidence_intervals_match_row_level_bootstrap(spark, awkward_dir):
    forecasts_by_model = (
        run_sql(inputs_sql.SCORED_FORECASTS, awkward_dir)
        .to_pandas()
        .groupby("model_name")
    )
    intervals_df = evaluation.accuracy_intervals(spark, awkward_dir)
    assert intervals_df.count() == len(forecasts_by_model)
    rng = np.random.default_rng(1)
    for row in intervals_df.collect():
        outcomes, predictions = (
            forecasts_by_model.get_group(row["model_name"])[
                ["match_outcome", "prediction"]
            ]
            .to_numpy()
            .T
        )
        samples = rng.integers(len(predictions), size=(3000, len(predictions)))
        bootstrap_metrics = {
            "accuracy": (outcomes == predictions)[samples].mean(axis=1),
            "f1": [
                brute_force.weighted_f1(outcomes[sample], predictions[sample])
                for sample in samples
            ],
        }
        for metric, values in bootstrap_metrics.items():
            bounds = np.quantile(values, [0.005, 0.06, 0.94, 0.995])
            assert (
                bounds[0] <= row[f"{metric}_low"] <= bounds[1]
                and bounds[2] <= row[f"{metric}_high"] <= bounds[3]
            )
    assert_same_rows(
        intervals_df, evaluation.accuracy_intervals(spark, awkward_dir), tolerance=0
    )
