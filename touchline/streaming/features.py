"""Incremental feature table updates for matches that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.features import join_team_ratings, with_features
from touchline.operators.lookup import LookupTable
from touchline.operators.matches import played_matches
from touchline.operators.revision import (
    feature_ledger,
    ledger_to_features,
    get_affected_team_matches,
    revise,
)
from touchline.sources.versioned_table import VersionedTable
from touchline.streaming.runner import StreamingTable, start


def start_feature_stream(
    records_df: DataFrame,
    profiles: LookupTable,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingTable:
    """Store features for each new match, and recompute them for existing matches whose history it affects."""
    ledger = feature_ledger(records_df.sparkSession, f"{output_dir}/features")

    def process_batch(matches_df: DataFrame, batch_id: int) -> None:
        commit_matches_to_ledger(
            ledger, join_team_ratings(matches_df, profiles), batch_id
        )

    query = start(
        played_matches(records_df),
        f"{output_dir}/checkpoint",
        process_batch,
        trigger_interval,
    )
    return StreamingTable([query], lambda: ledger_to_features(ledger.read()))


def commit_matches_to_ledger(
    ledger: VersionedTable, rated_df: DataFrame, batch_id: int
) -> None:
    """Commit played matches with team ratings to a feature ledger, skipping batches that are already committed."""
    if not ledger.versions():
        ledger.commit(with_features(rated_df), batch_id)
    elif not ledger.is_committed(batch_id):
        ledger.commit(
            revise(
                get_affected_team_matches(ledger.read(), rated_df), rated_df, rated_df
            ),
            batch_id,
        )
