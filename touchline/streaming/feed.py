"""The current state of every match in the live results feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from touchline.operators.updates import (
    get_latest_messages,
    rejected_messages,
    valid_messages,
)
from touchline.sources.schemas import STRING, TABLE_SCHEMAS
from touchline.sources.versioned_table import VersionedTable
from touchline.streaming.copies import deduplicate_stream
from touchline.streaming.runner import StreamingTable, start
from touchline.streaming.sinks import commit_batch


def quarantine_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the deduplicated messages rejected by `start_feed_stream`, with all original columns and a `reason`."""
    schema = StructType(
        [*TABLE_SCHEMAS["match_updates"].fields, StructField("reason", STRING)]
    )
    return VersionedTable(spark, f"{output_dir}/quarantine", schema)


def start_feed_stream(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingTable:
    """Upsert each match's latest valid message and message count, and quarantine invalid messages."""
    spark = feed_df.sparkSession
    latest_df = get_latest_messages(
        deduplicate_stream(valid_messages(feed_df).drop("remark"), "update_id")
    )
    rejected_df = deduplicate_stream(rejected_messages(feed_df), "update_id")
    matches = VersionedTable(
        spark, f"{output_dir}/matches", latest_df.schema, ["match_id"]
    )
    quarantine = quarantine_table(spark, output_dir)
    queries = [
        start(
            latest_df,
            f"{output_dir}/checkpoint/matches",
            partial(commit_batch, matches),
            trigger_interval,
            "update",
        ),
        start(
            rejected_df,
            f"{output_dir}/checkpoint/quarantine",
            partial(commit_batch, quarantine),
            trigger_interval,
        ),
    ]
    return StreamingTable(queries, matches.read)
