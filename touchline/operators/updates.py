"""Validate and deduplicate results feed messages, and compute the upserts for the match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.lookup import LookupTable
from touchline.sources.schemas import (
    BOOLEAN,
    LONG,
    MATCH_FIELDS,
    STRING,
    TIMESTAMP,
    struct,
)
from touchline.sources.versioned_table import VersionedTable

# A withdrawn match is kept as a tombstone, so a late-arriving message sent before the withdrawal cannot restore it.
MATCH_TABLE_SCHEMA = struct(
    id=LONG,
    **MATCH_FIELDS,
    row_status=STRING,
    update_id=LONG,
    sent_at=TIMESTAMP,
    withdrawn=BOOLEAN,
)

# A withdrawal may omit the match details, so only its match id and timestamp are validated.
_REJECTION_REASON = """
    CASE WHEN match_id IS NULL THEN 'no_match_id'
         WHEN sent_at IS NULL THEN 'no_sent_at'
         WHEN withdrawn THEN NULL
         WHEN home_team_api_id IS NULL OR away_team_api_id IS NULL THEN 'no_team'
         WHEN home_team_api_id = away_team_api_id THEN 'same_team'
         WHEN home_team_goal < 0 OR away_team_goal < 0 THEN 'negative_goal' END"""


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with all their columns and the rejection `reason`."""
    return feed.withColumn("reason", F.expr(_REJECTION_REASON)).filter(
        "reason IS NOT NULL"
    )


def valid_messages(feed: DataFrame) -> DataFrame:
    return feed.filter(f"{_REJECTION_REASON} IS NULL")


def get_latest_messages(valid_df: DataFrame) -> DataFrame:
    """Return each match's latest message (highest `update_id` on ties) and `message_count`. Supports streaming."""
    fields = ", ".join(MATCH_FIELDS)
    latest = F.expr(
        f"max(struct(sent_at, update_id, {fields}, withdrawn <=> true AS withdrawn)) AS latest"
    )
    per_match = valid_df.groupBy("match_id").agg(
        F.expr("count(*) AS message_count"), latest
    )
    columns = ("update_id", "sent_at", *MATCH_FIELDS, "withdrawn")
    return per_match.select(
        "match_id", "message_count", *(f"latest.{column}" for column in columns)
    )


def match_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, MATCH_TABLE_SCHEMA, ["id"], indexed=["id"])


def initial_matches(records: DataFrame) -> DataFrame:
    """Convert match records into the initial version of the match table."""
    return records.selectExpr(
        "*",
        "'kept' AS row_status",
        "bigint(NULL) AS update_id",
        "NULL::timestamp_ntz AS sent_at",
        "false AS withdrawn",
    )


def merge_changes(matches: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the rows to upsert into the match table for the latest messages.

    A message that is not newer than the stored row is ignored, so merges are idempotent and order-independent.
    The match table is only scanned for the referenced matches, and is not shuffled if there are few of them.
    """
    messages = LookupTable.of(latest_messages.withColumnRenamed("match_id", "id"))
    existing_matches = filter_matches_by_id(matches, messages).selectExpr(
        "id",
        "row_status AS earlier_status",
        "struct(sent_at, update_id) AS earlier_message",
    )
    return (
        messages.table.join(existing_matches, "id", "left")
        .filter(
            "earlier_message.update_id IS NULL OR struct(sent_at, update_id) > earlier_message"
        )
        .withColumn(
            "row_status",
            F.expr("if(earlier_status IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
        .select(*MATCH_TABLE_SCHEMA.names)
    )


def filter_matches_by_id(matches: DataFrame, id_lookup: LookupTable) -> DataFrame:
    """Return the rows of the match table whose `id` is in `id_lookup`."""
    return id_lookup.attach(
        matches.filter(id_lookup.narrowing("id", "id")), "id", "left_semi"
    )


def drop_withdrawn_matches(matches: DataFrame) -> DataFrame:
    """Return the match table without the withdrawn matches."""
    return matches.filter("NOT withdrawn").drop("sent_at", "withdrawn")
