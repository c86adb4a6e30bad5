"""Size thresholds, set through the Spark configuration. They affect execution plans but never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join; larger tables are shuffled.
BROADCAST_BYTES = IntSetting("spark.touchline.broadcastBytes", 64 * 2**20)

# Ordered groups with at most this many rows are not worth splitting across tasks.
MAX_UNSLICED_ROWS = IntSetting("spark.touchline.unslicedRows", 50_000)

# Approximate maximum rows per task when sorting ordered groups; larger inputs use more tasks.
SORTED_ROWS = IntSetting("spark.touchline.sortedRows", 2_000_000)

# Maximum rows a task holds in memory for model training or scoring.
TASK_ROWS = IntSetting("spark.touchline.taskRows", 50_000)

# Maximum number of tasks whose partial sums are collected directly; above this, a shuffle aggregates them first.
DIRECT_SUM_TASKS = IntSetting("spark.touchline.directSumTasks", 64)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
