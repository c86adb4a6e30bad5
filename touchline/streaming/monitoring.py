"""Monthly accuracy per model, computed from a stream-stream join of forecasts and results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import month_label
from touchline.functions.outcomes import HOME_WIN
from touchline.operators.forecasts import VALID_PREDICTION
from touchline.operators.matches import played_matches
from touchline.sources.schemas import LONG, STRING, struct
from touchline.sources.versioned_table import VersionedTable
from touchline.streaming.copies import deduplicate_stream, pre_aggregate_duplicates
from touchline.streaming.runner import StreamingTable, start
from touchline.streaming.sinks import add_to_totals

_MONTHLY_TOTALS_SCHEMA = struct(
    model_name=STRING,
    match_month=STRING,
    forecast_count=LONG,
    correct_count=LONG,
    home_wins=LONG,
)


def start_accuracy_stream(
    forecasts_df: DataFrame,
    records_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Join forecasts to results in either arrival order, and maintain counts per model and match month.

    Identical predictions are pre-aggregated before the join, so a match with many forecasts needs only a few state
    rows instead of one per forecast.
    """
    predictions_df = forecasts_df.selectExpr(
        "forecast_id", "model_name", "match_id AS match_api_id", "prediction"
    )
    predictions_df = pre_aggregate_duplicates(
        deduplicate_stream(predictions_df.filter(VALID_PREDICTION), "forecast_id").drop(
            "forecast_id"
        )
    )
    results_df = played_matches(records_df).select(
        "match_api_id", "match_outcome", month_label("match_date").alias("match_month")
    )
    monthly_totals = VersionedTable(
        forecasts_df.sparkSession,
        f"{output_dir}/months",
        _MONTHLY_TOTALS_SCHEMA,
        ["model_name", "match_month"],
    )

    def process_batch(joined_df: DataFrame, batch_id: int) -> None:
        totals_df = joined_df.groupBy(*monthly_totals.key).agg(
            F.expr("sum(copies) AS forecast_count"),
            F.expr("sum(if(prediction = match_outcome, copies, 0)) AS correct_count"),
            F.expr(f"sum(if(match_outcome = {HOME_WIN}, copies, 0)) AS home_wins"),
        )
        add_to_totals(monthly_totals, totals_df, batch_id)

    def read_metrics() -> DataFrame:
        ratio_exprs = (
            "correct_count / forecast_count AS accuracy",
            "home_wins / forecast_count AS home_win_share",
        )
        return monthly_totals.read().selectExpr("*", *ratio_exprs).drop("home_wins")

    return StreamingTable(
        [
            start(
                predictions_df.join(results_df, "match_api_id"),
                f"{output_dir}/checkpoint",
                process_batch,
                trigger_interval,
            )
        ],
        read_metrics,
    )
