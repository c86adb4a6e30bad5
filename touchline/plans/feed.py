"""Apply the results feed to the stored match and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import SourceError
from touchline.operators import revision, updates
from touchline.operators.features import join_team_ratings, with_features
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import played_matches
from touchline.parallel import run_concurrently
from touchline.plans import inputs
from touchline.scratch import materialize, resolve_output_folder, tidy
from touchline.sources import files
from touchline.sources.tables import read_table
from touchline.sources.versioned_table import VersionedTable


@tidy
def match_update_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append feed messages to the `valid_updates` and `quarantine` tables, and return the rejected messages."""
    output_path = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "match_updates")
    run_concurrently(
        spark,
        lambda: _append_new_messages(
            updates.rejected_messages(feed), f"{output_path}/quarantine"
        ),
        lambda: _append_new_messages(
            updates.valid_messages(feed), f"{output_path}/valid_updates"
        ),
    )
    return (
        updates.rejected_messages(feed)
        .select("update_id", "match_id", "sent_at", "reason")
        .distinct()
    )


@tidy
def match_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's results, corrections and withdrawals into the `matches` table, and return that table.

    The first run initializes the table from the match records. Each merge is atomic and writes only the changed
    rows. Rejected messages are appended to `quarantine`.
    """
    output_path = resolve_output_folder(spark, output_dir)
    rejected = updates.rejected_messages(read_table(spark, data_dir, "match_updates"))
    table = updates.match_table(spark, f"{output_path}/matches")
    run_concurrently(
        spark,
        lambda: _append_new_messages(rejected, f"{output_path}/quarantine"),
        lambda: _merge_feed(table, data_dir),
    )
    return updates.drop_withdrawn_matches(table.read())


@tidy
def feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the `feature_ledger` table from the feed, and return the matches whose features changed.

    The first run builds the table from the match records. Only matches that a message can affect are recomputed,
    but the result equals a full rebuild regardless of the order in which feeds arrive.
    """
    ledger = revision.feature_ledger(
        spark, f"{resolve_output_folder(spark, output_dir)}/feature_ledger"
    )
    # Each ledger version holds the features for the same version of this table, which tracks each match's latest
    # message. This table is merged first, so after an interrupted run the ledger only has to catch up.
    matches = updates.match_table(spark, f"{ledger.path}/matches")
    profiles = inputs.profiles(spark, data_dir)

    def initialize_ledger() -> None:
        if not ledger.versions():
            ledger.commit(
                with_features(
                    join_team_ratings(
                        inputs.load_played_matches(spark, data_dir), profiles
                    )
                )
            )

    run_concurrently(spark, initialize_ledger, lambda: _merge_feed(matches, data_dir))
    pending_versions = range(ledger.versions()[-1] + 1, matches.versions()[-1] + 1)
    changed_matches = LookupTable.of(matches.read_version(*pending_versions))
    previous_rows = updates.filter_matches_by_id(
        matches.read(before=pending_versions[0]), changed_matches
    )
    affected_matches = revision.get_affected_team_matches(
        ledger.read(), changed_matches.table.unionByName(previous_rows)
    )

    incoming_matches = join_team_ratings(
        played_matches(updates.drop_withdrawn_matches(changed_matches.table)), profiles
    )
    feature_changes = materialize(
        revision.revise(
            affected_matches,
            incoming_matches,
            changed_matches.table.selectExpr("id AS match_api_id"),
        )
    )
    ledger.commit(feature_changes, pending_versions[-1])
    return revision.describe_changes(affected_matches, feature_changes)


def refreshed_features(spark: SparkSession, feature_ledger: str) -> DataFrame:
    """Read the table that `feature_refresh` maintains, as a feature table without team names."""
    ledger = revision.feature_ledger(spark, feature_ledger)
    if not ledger.versions():
        raise SourceError(f"There is no feature ledger at {feature_ledger}")
    return revision.ledger_to_features(ledger.read()).drop("home_team", "away_team")


def _append_new_messages(messages: DataFrame, path: str) -> None:
    """Append only messages that are not already in the table, so repeated or resumed runs are idempotent."""
    spark = messages.sparkSession
    new_messages = messages.distinct()
    if files.exists(spark, path):
        new_messages = new_messages.join(
            spark.read.schema(messages.schema).parquet(path), "update_id", "left_anti"
        )
    new_messages.write.parquet(path, mode="append")


def _merge_feed(table: VersionedTable, data_dir: str) -> None:
    """Upsert the feed into `table`. Duplicates cannot change the latest message, so no dedup shuffle is needed."""
    feed = read_table(table.spark, data_dir, "match_updates")
    if not table.versions():
        table.commit(
            updates.initial_matches(read_table(table.spark, data_dir, "match_records"))
        )
    latest_messages = updates.get_latest_messages(updates.valid_messages(feed)).drop(
        "message_count"
    )
    table.commit(updates.merge_changes(table.read(), latest_messages))
