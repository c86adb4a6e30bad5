"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.tables import create_small_dataframe, table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "found",
    "digest",
    "count",
    "size",
    "length",
    "span",
    "part",
    "label",
    "odd.name",
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_cols)
            if name not in df.columns
        ),
    )


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def reference_components(adjacency: Mapping[int, Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    component_ids: dict[int, int] = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return component_ids


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return dict(
        zip(
            *run_corpus_sql("SELECT doc_id, text FROM documents", data_dir)
            .to_pydict()
            .values()
        )
    )
