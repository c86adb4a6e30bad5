"""Check that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, configured, get_executed_plan
from touchline.operators.bins import with_bin_index
from touchline.operators.lookup import LookupTable
from touchline.operators.ratings import compute_pre_match_ratings
from touchline.operators.sequences import OrderedGroups, TrailingAggregate
from touchline.operators.slices import SLICE, SliceBoundaries
from touchline.settings import BROADCAST_BYTES, SORTED_ROWS, MAX_UNSLICED_ROWS
from touchline.sources.schemas import ATTRIBUTES

ORDER = ["day", "id"]
ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """A third of the rows have key 0 and the same day, and another third have a null key."""
    return spark.range(ROWS, numPartitions=6).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 500 END AS key",
        "CASE WHEN key = 0 THEN 1 WHEN id % 5 > 0 THEN pmod(hash(id), 300) END AS day",
        "if(id % 7 = 0, NULL, hash(id, 1) % 1000) AS value",
    )


def test_hot_key_is_sliced_within_a_single_day(spark, skewed):
    with configured(spark, {MAX_UNSLICED_ROWS.key: "1000"}):
        sliced_df = SliceBoundaries.find(skewed, ["key"], ORDER).assign(skewed)
    assert sliced_df.count() == ROWS
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < ROWS / 50
    )


def test_small_groups_are_not_sliced(skewed):
    assert SliceBoundaries.find(skewed, ["key"], ORDER) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, skewed, keys):
    with configured(spark, {MAX_UNSLICED_ROWS.key: "1000"}):
        groups = OrderedGroups.of(skewed, keys, ORDER)
    # Each slice has about 100 rows, so the 400-row window spans several slices.
    aggregates = {
        "previous": TrailingAggregate(F.last("value"), 1),
        "recent": TrailingAggregate(F.sum("value"), 400),
    }
    actual = (
        groups.trailing(aggregates)
        .numbered("place")
        .accumulate("value")
        .with_columns(drift=F.expr("earlier_value - place"))
        .accumulate("drift", by="max")
    )
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = (
        skewed.withColumn("previous", F.lag("value").over(window))
        .withColumn("recent", F.sum("value").over(window.rowsBetween(-400, -1)))
        .withColumn("place", F.row_number().over(window).cast("bigint"))
        .withColumn(
            "earlier_value", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
        )
        .withColumn("drift", F.expr("earlier_value - place"))
        .withColumn("earlier_drift", F.max("drift").over(preceding_window))
    )
    assert_same_rows(actual.rows, expected)


def test_trailing_window_spans_slices_with_no_matching_rows(spark, skewed):
    with configured(spark, {MAX_UNSLICED_ROWS.key: "1000"}):
        groups = OrderedGroups.of(skewed.filter("key = 0"), ["key"], ORDER)
    rows = groups.trailing(
        {"recent": TrailingAggregate(F.sum("id"), 2)}, among="id % 3003 = 0"
    ).rows.collect()
    assert len(rows) == ROWS // 3
    for row in rows:
        preceding_ids = range(0, row["id"], 3003)[-2:]
        assert row["recent"] == (sum(preceding_ids) if preceding_ids else None)


def test_plan_size_is_bounded_with_many_slices(spark, skewed):
    with configured(spark, {MAX_UNSLICED_ROWS.key: "1000"}):
        boundaries = replace(
            SliceBoundaries.find(skewed, ["key"], ORDER), most_per_group=200_000
        )
    assert (
        len(get_executed_plan(boundaries.assign(skewed).filter(f"{SLICE} = 3")))
        < 20_000
    )


def test_binary_search_counts_boundaries(spark):
    df = spark.range(12).selectExpr(
        "id", "if(id = 11, NULL, array(2L, 4L, 4L, 7L, 9L)) AS boundaries"
    )
    binned_df = with_bin_index(df, "boundaries", F.col("id"), "passed", 5).orderBy("id")
    assert [row["passed"] for row in binned_df.collect()] == [
        0,
        0,
        1,
        1,
        3,
        3,
        3,
        4,
        4,
        5,
        5,
        0,
    ]


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    with configured(spark, {BROADCAST_BYTES.key: "10000"}):
        assert LookupTable.of(spark.range(100)).is_small
        assert not LookupTable.of(
            spark.range(1).selectExpr("id", "repeat('x', 20000) AS name")
        ).is_small


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, skewed):
    skew_join_conf = {
        BROADCAST_BYTES.key: "0",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, skew_join_conf):
        joined_df = LookupTable.of(skewed.groupBy("key").count()).attach(
            skewed, "key", "left"
        )
        assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)
        assert "SortMergeJoin(skew=true)" in get_executed_plan(
            joined_df.groupBy("key").sum("id", "count")
        )


def test_pre_match_ratings_partition_count_scales_with_input_size(spark):
    date_expr = "timestampadd(DAY, id % 997, timestamp_ntz'2020-01-01')"
    matches_df = spark.range(ROWS).selectExpr(
        "id AS match_api_id",
        f"{date_expr} AS match_date",
        "id % 200 AS home_team_api_id",
        "200 + id % 199 AS away_team_api_id",
        "0 AS home_team_goal",
        "0 AS away_team_goal",
    )
    attribute_exprs = (f"int(id % 90) AS {attribute}" for attribute in ATTRIBUTES)
    attributes_df = spark.range(1200).selectExpr(
        "id % 400 AS team_api_id", f"{date_expr} AS rated_on", *attribute_exprs
    )
    with configured(spark, {SORTED_ROWS.key: "2000"}):
        ratings_df = compute_pre_match_ratings(matches_df, attributes_df)
    partition_counts = re.findall(
        r"hashpartitioning\((?:team|match)_api_id#\w+, (\d+)\)",
        get_executed_plan(ratings_df),
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 24
    assert_same_rows(ratings_df, compute_pre_match_ratings(matches_df, attributes_df))
