from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.support import load_sample_texts, table, with_conflicting_columns
from tests.support import configured
from touchline.llm import queries
from touchline.llm.sharding import MAX_FETCHED_BOUNDARIES, assign_shards, write_shards

ROWS = "doc_id long, bytes long, family string"


def shard(df: DataFrame, num_shards: int) -> DataFrame:
    return assign_shards(
        df, num_shards, F.col("bytes"), F.col("family"), F.col("doc_id")
    )


def assert_valid_shards(assignments: pd.DataFrame, num_shards: int) -> None:
    assert assignments["shard"].between(0, num_shards - 1).all()
    assert (assignments.groupby("family", dropna=False)["shard"].nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def optimal_max_shard_size(sizes: np.ndarray, num_shards: int) -> int:
    """Return the minimum possible size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.append(0, np.cumsum(sizes))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def test_minimax_shards_assigns_all_documents_to_balanced_shards(spark, medium_dir):
    texts = load_sample_texts(medium_dir)
    assignments = queries.minimax_shards(spark, medium_dir).toPandas()
    assert_valid_shards(assignments.assign(family=assignments["doc_id"].map(texts)), 40)
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted(
        assignments[["doc_id", "size", "text_crc32"]].itertuples(index=False)
    ) == sorted(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    )
    assert (
        set(assignments["law"]) == {"bytes"}
        and assignments["grown_shard"].isna().all()
        and assignments["shard"].nunique() == 40
    )
    max_group_size = assignments.groupby("text_crc32")["size"].sum().max()
    assert (
        assignments.groupby("shard")["size"].sum().max()
        <= assignments["size"].sum() / 40 + max_group_size
    )


@pytest.mark.parametrize(
    ("shards", "hot_rows", "fetched"),
    [(7, 0, 4), (12, 400, 4), (5, 0, 10_000), (1, 0, 4)],
)
def test_boundaries_minimize_max_shard_size(spark, shards, hot_rows, fetched):
    rng = random.Random(shards)
    group_keys = [str(rng.randrange(600)) for _ in range(800)] + ["hot"] * hot_rows
    df = table(
        spark,
        [
            (n, rng.randint(1, 1000), group_key)
            for n, group_key in enumerate(group_keys)
        ],
        ROWS,
    )
    with configured(spark, {MAX_FETCHED_BOUNDARIES.key: str(fetched)}):
        assignments = (
            shard(df, shards).withColumn("place", F.xxhash64("family")).toPandas()
        )
    assert_valid_shards(assignments, shards)
    groups = assignments.groupby("place").agg({"bytes": "sum", "shard": "first"})
    assert (
        len(assignments) == len(group_keys) and groups["shard"].is_monotonic_increasing
    )
    assert groups.groupby("shard")["bytes"].sum().max() == optimal_max_shard_size(
        groups["bytes"].to_numpy(), shards
    )
    assert assignments["shard"].nunique() == shards


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, 0, None),
        (2, -5, ""),
        (3, 2**40, "x" * 10**6),
        (4, 9, "a"),
        (4, 9, "a"),
    ]
    df = with_conflicting_columns(
        table(spark, rows, ROWS), "shard", "group", "order", "rows", "number"
    )
    assignments = shard(df, 6).toPandas()
    assert_valid_shards(assignments, 6)
    assert len(assignments) == len(rows) and sorted(assignments.columns) == sorted(
        [*df.columns, "slot"]
    )
    assert set(assignments["shard"]) == {0, 1, 2, 3} and set(assignments["size"]) == {
        "extra"
    }
    assert shard(table(spark, [], ROWS), 3).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        shard(df, 0)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shard(table(spark, [(n, 1, str(n)) for n in range(90)], ROWS), 3),
        f"{tmp_path}/shards",
    )
    for shard_id in range(3):
        files = sorted((tmp_path / f"shards/shard={shard_id}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))
