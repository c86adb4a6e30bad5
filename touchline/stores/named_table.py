"""A Parquet table partitioned by name, with per-name overwrites."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.operators.lookup import LookupTable
from touchline.scratch import DENSE_PARQUET, materialize
from touchline.sources import files
from touchline.sources.tables import create_small_dataframe, write_table

# A sequence of names, or a DataFrame of any size that contains the name column.
Names = Sequence[str] | DataFrame

# Each task keeps one file open per partition and only falls back to a sort-based write at this limit.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 20
# Keep row groups small, since each open file buffers one in memory.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 * 2**20}

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


@dataclass(frozen=True)
class NamePartitionedTable:
    """A table partitioned by `name_column` and updated through dynamic partition overwrite.

    By default, each name has its own partition. For tables with many small entries, set `shared_folders` to a number
    of hash buckets so that the file count does not grow with the number of names. An existing table keeps its
    layout. Within a bucket, rows matching the SQL predicate `headline` are written to separate files, so they can be
    read without scanning the rest. `options` replaces `DENSE_PARQUET` as the Parquet writer options.
    """

    spark: SparkSession
    path: str
    schema: StructType
    name_column: str = "model_name"
    shared_folders: int | None = None
    headline: str | None = None
    options: Mapping[str, str] | None = None

    def replace(self, df: DataFrame, names: Names = ()) -> None:
        """Overwrite all rows for the names present in `df`, preserving the rows of other names.

        Existing rows for `names` are deleted even if `df` has no replacements for them.
        """
        num_buckets = self._layout()
        partition_col = self._folder(num_buckets, names).alias("folder")
        partitioned_df = df.select(*self.schema.names, partition_col)
        if not files.exists(self.spark, self.path) or (
            num_buckets is None and names == ()
        ):
            self._write(partitioned_df, num_buckets)
            return
        if not isinstance(names, DataFrame):
            names = create_small_dataframe(
                self.spark, zip(names), StructType([self.schema[self.name_column]])
            )
        delete_keys_df = names.select(self.name_column, partition_col)
        affected_partitions = {
            partition
            for (partition,) in delete_keys_df.select("folder").distinct().collect()
        }
        written_partitions = self._write(
            (
                self._with_neighbours(partitioned_df, delete_keys_df)
                if num_buckets
                else partitioned_df
            ),
            num_buckets,
        )
        # Dynamic overwrite skips partitions with no output rows, so clear those explicitly.
        stale_partitions = affected_partitions - written_partitions
        for entry in files.list_names(self.spark, self.path):
            if unquote(entry).removeprefix("folder=") in stale_partitions:
                write_table(
                    create_small_dataframe(self.spark, [], self.schema),
                    f"{self.path}/{entry}",
                )

    def clear(self, *names: str) -> None:
        if files.exists(self.spark, self.path):
            self.replace(create_small_dataframe(self.spark, [], self.schema), names)

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read all rows, or only those for `names` using partition pruning."""
        df = self._scan()
        if names is not None:
            num_buckets = self._layout()
            partitions = [_partition_value(F.lit(name), num_buckets) for name in names]
            df = df.filter(
                F.col("folder").isin(partitions)
                & F.col(self.name_column).isin(list(names))
            )
        return df.drop("folder")

    def _folder(self, num_buckets: int | None, names: Names) -> Column:
        """Build the partition column, using constants for the first few `names` to avoid per-row encoding."""
        name_col = F.col(self.name_column)
        if num_buckets:
            return _partition_value(name_col, num_buckets)
        if isinstance(names, DataFrame):
            names = [name for (name,) in names.select(name_col).head(_OPEN_FILES)]
        constant_cases = (
            F.when(name_col == name, _partition_value(F.lit(name), None))
            for name in names[:_OPEN_FILES]
            if name
        )
        return F.coalesce(*constant_cases, _partition_value(name_col, None))

    def _scan(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("folder", StringType())])
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _layout(self) -> int | None:
        """Return the number of hash buckets, or None if each name has its own partition."""
        for entry in files.list_names(self.spark, self.path):
            if entry.startswith("folder="):
                bucket_match = re.fullmatch(r"folder=\d+_of_(\d+)", entry)
                return int(bucket_match[1]) if bucket_match else None
        return self.shared_folders

    def _with_neighbours(
        self, partitioned_df: DataFrame, delete_keys_df: DataFrame
    ) -> DataFrame:
        """Add the existing rows of other names in the affected buckets so that the overwrite preserves them."""
        partitioned_df = materialize(partitioned_df)
        replaced_keys = LookupTable.of(
            partitioned_df.select(*delete_keys_df.columns)
            .union(delete_keys_df)
            .distinct()
        )
        existing_df = self._scan().join(
            F.broadcast(replaced_keys.table.select("folder").distinct()),
            "folder",
            "left_semi",
        )
        return partitioned_df.unionByName(
            materialize(
                replaced_keys.attach(existing_df, self.name_column, "left_anti")
            )
        )

    def _write(self, partitioned_df: DataFrame, num_buckets: int | None) -> set[str]:
        """Overwrite the partitions present in `partitioned_df` and return their partition values."""
        if num_buckets and self.headline:
            summary_df = partitioned_df.filter(self.headline).repartition(
                num_buckets, "folder"
            )
            partitioned_df = summary_df.union(
                partitioned_df.filter(f"NOT ({self.headline})").hint(
                    "rebalance", "folder"
                )
            )
        elif num_buckets:
            partitioned_df = partitioned_df.hint("rebalance", "folder")
        observation = Observation()
        writer = partitioned_df.observe(
            observation, F.collect_set("folder").alias("folders")
        ).write.partitionBy("folder")
        writer = writer.options(
            partitionOverwriteMode="dynamic",
            **(self.options or DENSE_PARQUET),
            **_ROW_GROUP_OPTIONS,
        )
        with _concurrent_output_writers(self.spark):
            writer.parquet(self.path, mode="overwrite")
        return set(observation.get["folders"])


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers while any thread is in this context, unless the session already sets a limit."""
    with _active_writes_lock:
        manages_setting = (
            spark in _active_writes or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def _partition_value(name: Column, num_buckets: int | None) -> Column:
    if num_buckets:
        return F.concat_ws(
            "_of_", F.pmod(F.xxhash64(name), F.lit(num_buckets)), F.lit(num_buckets)
        )
    # Raw names are unsafe as directory names: they may be empty, too long or differ only in case.
    return F.concat_ws(
        "-", F.substring(F.url_encode(name), 1, 64), F.hex(F.xxhash64(name))
    )
