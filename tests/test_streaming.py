"""Streaming jobs produce the same result regardless of arrival order, micro-batch size and failures."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_stored_models
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.plans import feed_sql, inputs_sql, predictions_sql, streams, streams_sql
from touchline.sources import files
from touchline.sources.tables import stream_table
from touchline.streaming.answers import response_table
from touchline.streaming.copies import pre_aggregate_duplicates
from touchline.streaming.feed import quarantine_table
from touchline.streaming.online_model import ONLINE_MODEL, prediction_table
from touchline.streaming.records import start_head_to_head_stream

STREAMED_TABLES = {
    "stream_match_upsert": ["match_updates"],
    "stream_match_features": ["match_records"],
    "stream_team_form": ["match_records"],
    "stream_head_to_head": ["match_records"],
    "stream_team_strength": ["team_attributes"],
    "stream_what_if_scoring": ["scenarios"],
    "stream_forecast_accuracy": ["forecasts", "match_records"],
}
ONE_FILE_PER_BATCH = streams.TriggerOptions(files_per_batch=1)


class FileStreamSimulator:
    """A copy of a data directory in which the streamed tables start empty and receive one file at a time."""

    def __init__(
        self, source_dir: str, target_dir: Path, streamed_tables: list[str]
    ) -> None:
        self.data_dir = str(target_dir)
        self._source_dir = source_dir
        self._streamed = streamed_tables
        target_dir.mkdir()
        for file in Path(source_dir).glob("*.parquet"):
            if file.stem in streamed_tables:
                (target_dir / file.name).mkdir()
            else:
                shutil.copyfile(file, target_dir / file.name)

    def deliver(self, condition: str) -> None:
        """Add a file of the rows matching a SQL condition, which may reference the source row number as `position`."""
        for name in self._streamed:
            numbered_sql = f"SELECT *, row_number() OVER () AS position FROM {name}"
            rows = run_sql(
                f"SELECT * EXCLUDE (position) FROM ({numbered_sql}) WHERE {condition}",
                self._source_dir,
            )
            table_dir = Path(self.data_dir) / f"{name}.parquet"
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(rows, table_dir / "_arriving")
            (table_dir / "_arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )


def run_with_crash(run_job, after_commit: bool) -> None:
    """Run a job and inject a failure just before or just after it commits its next version."""
    original_touch = files.touch

    def failing_touch(spark, marker):
        if after_commit:
            original_touch(spark, marker)
        raise RuntimeError("made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(files, "touch", failing_touch)
        run_job()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_out_of_order_batches_and_crashes(
    spark, awkward_dir, tmp_path, name
):
    source = FileStreamSimulator(awkward_dir, tmp_path / "inbox", STREAMED_TABLES[name])
    reference_sql = getattr(streams_sql, name.upper())

    def run_job():
        return getattr(streams, name)(
            spark, source.data_dir, str(tmp_path), ONE_FILE_PER_BATCH
        )

    assert run_job().isEmpty()
    source.deliver("position % 2 = 0")
    assert_same_rows(run_job(), run_sql(reference_sql, source.data_dir))
    source.deliver("position % 2 = 1 AND position > 6")
    run_with_crash(run_job, after_commit=False)
    run_with_crash(run_job, after_commit=True)
    source.deliver("position IN (1, 3, 5)")
    assert_same_rows(run_job(), run_sql(reference_sql, awkward_dir))

    output_dir = f"{tmp_path}/{name}"
    if name == "stream_match_upsert":
        quarantined_df = (
            quarantine_table(spark, output_dir)
            .read()
            .select("update_id", "match_id", "sent_at", "reason")
        )
        assert_same_rows(
            quarantined_df, run_sql(feed_sql.MATCH_UPDATE_QUARANTINE, awkward_dir)
        )
    if name == "stream_what_if_scoring":
        responses_df = (
            response_table(spark, output_dir).read().drop("requested_at", "prediction")
        )
        assert_same_rows(
            responses_df, run_sql(predictions_sql.WHAT_IF_SCORING, awkward_dir)
        )


def test_running_stream_keeps_table_readable_and_session_conf_unchanged(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSimulator(awkward_dir, tmp_path / "inbox", ["match_records"])
    original_conf = spark.conf.getAll
    stream = start_head_to_head_stream(
        stream_table(spark, source.data_dir, "match_records"),
        str(tmp_path),
        "200 milliseconds",
    )
    try:
        assert spark.conf.getAll == original_conf
        for condition in ("position <= 100", "position > 100"):
            source.deliver(condition)
            stream.queries[0].processAllAvailable()
            assert_same_rows(
                stream.read(), run_sql(streams_sql.STREAM_HEAD_TO_HEAD, source.data_dir)
            )
    finally:
        stream.stop()


def test_duplicates_are_pre_aggregated_before_shuffle(spark):
    duplicates_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id < 3 AS x", "double('nan') AS y", "string(NULL) AS z"
    )
    assert sorted(
        row["copies"] for row in pre_aggregate_duplicates(duplicates_df).collect()
    ) == [3, 49_997, 50_000]


def test_online_model_predicts_before_training_resumes_and_approximates_batch_fit(
    spark, small_dir, tmp_path
):
    source = FileStreamSimulator(small_dir, tmp_path / "inbox", ["match_records"])

    def run_job():
        return streams.stream_model_refresh(
            spark, source.data_dir, str(tmp_path), ONE_FILE_PER_BATCH
        )

    def load_published_model():
        return brute_force.predictor_from_record(
            read_stored_models(spark, tmp_path / "stream_model_refresh/models")[
                ONLINE_MODEL
            ]
        )

    source.deliver("false")
    source.deliver("match_date < '2020-07-01'")
    run_job()
    model_2020 = load_published_model()
    source.deliver("match_date >= '2020-07-01' OR match_date IS NULL")
    run_with_crash(run_job, after_commit=True)
    report = run_job().orderBy("learned_rows").toPandas()

    matches = run_sql(inputs_sql.FEATURES_WITH_FORM, small_dir).to_pandas()
    assert [*report["learned_rows"], len(matches)] == [
        0,
        *report["match_count"].cumsum(),
    ]
    assert report["log_loss"][0] == pytest.approx(np.log(3))
    assert np.average(report["log_loss"][1:], weights=report["match_count"][1:]) < 1.05

    predictions = (
        prediction_table(spark, f"{tmp_path}/stream_model_refresh").read().toPandas()
    )
    assert sorted(predictions["match_api_id"]) == sorted(matches["match_api_id"])
    next_season = predictions[predictions["season"] == 2020].merge(matches)
    np.testing.assert_allclose(
        next_season[list(PROBABILITY_COLUMNS)], model_2020(next_season), atol=1e-12
    )
    np.testing.assert_allclose(
        load_published_model()(matches),
        brute_force.fit_reference_logistic(matches)(matches),
        atol=0.01,
    )
