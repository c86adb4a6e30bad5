"""Streaming inference for what-if scenario requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import day_label
from touchline.functions.outcomes import (
    OUTCOME_COUNT_COLUMNS,
    PROBABILITY_COLUMNS,
    outcome_counts,
)
from touchline.learning.scoring import ModelRouter
from touchline.operators.scenarios import WITHIN_RANGES, with_scenario_status
from touchline.scratch import materialize
from touchline.sources.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from touchline.sources.versioned_table import VersionedTable
from touchline.streaming.copies import deduplicate_stream
from touchline.streaming.runner import StreamingTable, start
from touchline.streaming.sinks import add_to_totals, commit_batch

_RESPONSE_SCHEMA = struct(
    scenario_id=LONG,
    requested_at=TIMESTAMP,
    model_name=STRING,
    status=STRING,
    **dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE),
    prediction=INT,
    predicted_outcome=STRING,
)
_DAILY_TOTALS_SCHEMA = struct(
    request_day=STRING,
    model_name=STRING,
    request_count=LONG,
    **dict.fromkeys(OUTCOME_COUNT_COLUMNS, LONG),
    sum_p_home=DOUBLE,
)


def response_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the `start_request_stream` responses, one per request. Rejections have a status but no prediction."""
    return VersionedTable(spark, f"{output_dir}/answers", _RESPONSE_SCHEMA)


def start_request_stream(
    scenarios_df: DataFrame,
    router: ModelRouter,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Deduplicate and score requests, and maintain totals of accepted requests per day and model."""
    spark = scenarios_df.sparkSession
    responses = response_table(spark, output_dir)
    daily_totals = VersionedTable(
        spark,
        f"{output_dir}/daily_totals",
        _DAILY_TOTALS_SCHEMA,
        ["request_day", "model_name"],
    )

    def process_batch(requests_df: DataFrame, batch_id: int) -> None:
        commit_batch(
            responses,
            with_scenario_status(router.score(materialize(requests_df), WITHIN_RANGES)),
            batch_id,
        )
        accepted_df = responses.read_version(batch_id).filter("status = 'ok'")
        totals_df = accepted_df.groupBy(
            day_label("requested_at").alias("request_day"), "model_name"
        ).agg(
            F.expr("count(*) AS request_count"),
            *outcome_counts("prediction"),
            F.expr("sum(p_home) AS sum_p_home"),
        )
        add_to_totals(daily_totals, totals_df, batch_id)

    def read_metrics() -> DataFrame:
        return (
            daily_totals.read()
            .withColumn("mean_p_home", F.expr("sum_p_home / request_count"))
            .drop("sum_p_home")
        )

    query = start(
        deduplicate_stream(scenarios_df, "scenario_id"),
        f"{output_dir}/checkpoint",
        process_batch,
        trigger_interval,
    )
    return StreamingTable([query], read_metrics)
