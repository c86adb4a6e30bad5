"""Shared helpers for similarity joins: exact deduplication, tiled pairwise comparison and clustering.

Matching pairs (links) are never materialised as rows. Each tile emits a link count and a local component root per
item, so its output is linear in the number of items, however dense the similarity graph is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components, local_connected_components
from touchline.llm.frames import map_groups, anti_join
from touchline.operators.lookup import adaptive_skew_join
from touchline.scratch import materialize, materialize_with_metrics

# Takes a tile and the row indices of its two sides; returns the source and target row indices of each link.
Comparison = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class ExactDuplicates:
    """Maps each `id` to its `original` (the smallest id with identical content) and its group size, `copies`."""

    items: DataFrame
    original_count: int
    original_bytes: int

    @classmethod
    def among(cls, df: DataFrame, content: Column) -> ExactDuplicates:
        """Group rows by the SHA-256 of the string `content`. Requires a unique `id`. Only digests are shuffled."""
        digest = F.unhex(F.sha2(F.coalesce(content, F.lit("")), 256))
        digests = materialize(
            df.select(
                "id", digest.alias("digest"), F.octet_length(content).alias("bytes")
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("id").alias("original"), F.count("*").alias("copies")
        )
        items, metrics = materialize_with_metrics(
            adaptive_skew_join(digests, groups, "digest").drop("digest"),
            count=F.expr("count_if(id = original)"),
            bytes=F.expr("coalesce(sum(if(id = original, bytes, 0)), 0)"),
        )
        return cls(items.drop("bytes"), metrics["count"], metrics["bytes"])

    def originals(self, df: DataFrame) -> DataFrame:
        return anti_join(df, self.items.filter("id != original").select("id"))

    def counted(self, originals: DataFrame) -> DataFrame:
        """Add `copies`, the size of each row's duplicate group."""
        return originals.join(self.items.select("id", "copies"), "id")

    def clusters(self, originals: DataFrame, link_summaries: DataFrame) -> DataFrame:
        """Return every item with `n_links`, `component_id` and the columns of its original.

        `link_summaries` comes from `compare_in_tiles`. Exact duplicates are linked if their original has `can_link` set.
        """
        link_summaries = materialize(link_summaries)
        components = connected_components(
            link_summaries.filter("id != root").selectExpr("id AS a", "root AS b")
        )
        enriched = originals.join(
            link_summaries.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        ).join(components.withColumnRenamed("node", "id"), "id", "left")
        items = adaptive_skew_join(
            self.items, enriched.withColumnRenamed("id", "original"), "original"
        )
        return items.withColumns(
            {
                "n_links": F.expr("if(can_link, copies - 1 + coalesce(links, 0), 0)"),
                "component_id": F.expr(
                    "if(can_link, coalesce(component, original), id)"
                ),
            }
        )


def block_number(num_blocks_sql: str = "blocks") -> Column:
    """Hash `id` to a block index, given a SQL expression for the number of blocks."""
    return F.expr(f"int(pmod(xxhash64(id), {num_blocks_sql}))")


def with_blocks(members: DataFrame) -> DataFrame:
    """Add `block` and `blocks` for `compare_in_tiles`, so that `in_core` members are never compared with each other.

    A region's `rim_blocks` are numbered first and compared with all blocks, its `core_blocks` only with rim blocks.
    """
    in_core = F.col("in_core")
    rim_blocks = F.col("rim_blocks")
    block = F.when(in_core, rim_blocks + block_number("core_blocks")).otherwise(
        block_number("rim_blocks")
    )
    num_blocks = F.when(in_core, rim_blocks).otherwise(
        rim_blocks + F.col("core_blocks")
    )
    return members.withColumns({"block": block, "blocks": num_blocks})


def compare_in_tiles(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare the `at_home` members of each `region` with all of its members, one tile (pair of blocks) at a time.

    `members` also needs `id`, `copies`, `block` and `blocks`: each row is compared with blocks 0 to `blocks` - 1.
    A link is counted for its source only, weighted by the `copies` of its target.
    """
    other_blocks_sql = "if(at_home, filter(others, other -> other != block), array())"
    tiles_sql = f"""concat(
        transform(others, other -> named_struct('home_block', other, 'member_block', block)),
        transform({other_blocks_sql}, other -> named_struct('home_block', block, 'member_block', other)))"""
    candidates = members.filter("blocks > 0").withColumn(
        "others", F.expr("sequence(0, int(blocks) - 1)")
    )

    def compare_tile(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        block = tile["block"].to_numpy()
        at_home = tile["at_home"].to_numpy(zero_copy_only=False) & (
            block == tile["home_block"][0].as_py()
        )
        left_indices = np.flatnonzero(at_home)
        right_indices = np.flatnonzero(block == tile["member_block"][0].as_py())
        if not (len(left_indices) and len(right_indices)):
            return None
        sources, targets = compare(tile, left_indices, right_indices)
        return _summarise_tile_links(tile, sources, targets) if len(sources) else None

    tiled = candidates.selectExpr("*", f"inline({tiles_sql})").drop("others", "blocks")
    return map_groups(
        tiled,
        ["region", "home_block", "member_block"],
        compare_tile,
        "id long, links long, root long",
    )


def _summarise_tile_links(
    tile: pa.RecordBatch, sources: np.ndarray, targets: np.ndarray
) -> pa.RecordBatch:
    ids, id_indices = np.unique(tile["id"].to_numpy(), return_inverse=True)
    link_counts = np.bincount(
        id_indices[sources], tile["copies"].to_numpy()[targets], len(ids)
    ).astype(np.int64)
    roots = ids[
        local_connected_components(len(ids), id_indices[sources], id_indices[targets])
    ]
    is_linked = (link_counts > 0) | (roots != ids)
    return pa.record_batch(
        {
            "id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": roots[is_linked],
        }
    )
