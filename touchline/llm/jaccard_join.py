"""An exact self-join of documents on the Jaccard similarity of their word shingles, as a metric-space join.

Jaccard distance satisfies the triangle inequality. Pivots partition a region into Voronoi cells: a document's home cell
is that of its nearest pivot, and it is replicated to every cell whose boundary is close enough to contain a match.
Cells are partitioned recursively until they are small or stop shrinking. Each document then has one home cell that
contains all its matches, so every link is found exactly once in each direction.

The documents within half the radius of their pivot form the cell's core. They all match each other, so their links are
counted without pairwise comparison, and a large group of near-duplicates takes linear work. Only the non-core
documents, the rim, are compared with every member of the cell.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The initial regions are therefore
the connected components of documents that share their rarest passages (prefix filtering); no link crosses components.
For the same reason pivots cannot shrink a sparse region, such as a long chain of revisions. Its documents are compared
only when they share one of their rarest passages, so the work is linear rather than quadratic in the chain's length.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import splitmix64
from touchline.llm.components import connected_components
from touchline.llm.frames import (
    select_id_and_text,
    map_groups,
    deduplicate_by_id,
    anti_join,
)
from touchline.llm.links import (
    ExactDuplicates,
    block_number,
    compare_in_tiles,
    with_blocks,
)
from touchline.llm.shingles import find_shared_passages
from touchline.operators.lookup import LookupTable, adaptive_skew_join
from touchline.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
    scope,
)
from touchline.settings import IntSetting

# Documents per block of a region; fewer when they have many passages. Does not affect results.
BLOCK_DOCUMENTS = IntSetting("spark.touchline.llm.blockDocuments", 1024)

_PASSAGES_PER_DOCUMENT = 512
_PASSAGES_PER_PRODUCT = 2048
# A cell that retains more than this fraction of its parent region's members is not partitioned again.
_LEAST_SHRINKAGE = 0.8
# A leaf region with more rim blocks than this is split by passage, if that lowers the cost.
_FEW_BLOCKS = 2
# Epsilon that widens the windows and narrows the cores, so that floating-point error can only add comparisons.
_ROUNDING = 1e-9
_MEMBER = [
    "region",
    "at_home",
    "in_core",
    "id",
    "copies",
    "n_shingles",
    "passages",
    "weights",
]
_CAN_LINK = "size > 1 AND is_inhabited"


def jaccard_clusters(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    pivots: int = 16,
    leaf_size: int = 64,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased, and are never truncated. Two documents are linked
    if the intersection of their shingle sets is at least `percent` of the union (inclusive). `component_id` is the
    smallest id in the connected component. Cells with more than `leaf_size` non-core documents are partitioned by up
    to `pivots` pivots; neither parameter affects the result.

    A text shorter than one shingle counts as a single shingle. A null or blank text has no shingles and no links.
    Rows are deduplicated by `doc_id`, keeping the greatest text. Rows with a null `doc_id` cannot be referenced by a
    link and are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < percent <= 100 or min(shingle_words, pivots, leaf_size) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and shingle_words, pivots and leaf_size at least 1"
        )
    with scope(documents.sparkSession):
        texts = deduplicate_by_id(
            select_id_and_text(documents).toDF("id", "text").filter("id IS NOT NULL"),
            "id",
            "text",
        )
        duplicates = ExactDuplicates.among(texts, F.col("text"))
        passages = find_shared_passages(
            duplicates.originals(texts),
            shingle_words,
            duplicates.original_count,
            duplicates.original_bytes,
        )
        shingle_sets = materialize(_build_condensed_sets(passages, percent))
        leaves, max_rim_blocks = _partition_into_leaves(
            _build_candidate_components(shingle_sets, duplicates),
            1 - percent / 100,
            pivots,
            leaf_size,
        )
        candidates = (
            _split_by_passage(leaves, shingle_sets)
            if max_rim_blocks > _FEW_BLOCKS
            else _as_unsplit_leaves(leaves)
        )
        members = with_blocks(candidates).select(*_MEMBER, "earlier", "block", "blocks")
        links = _core_links(leaves).unionByName(
            compare_in_tiles(members, partial(_linked, percent=percent))
        )
        clusters = duplicates.clusters(
            shingle_sets.selectExpr("id", "n_shingles", "n_shingles > 0 AS can_link"),
            links,
        )
        return materialize_result(
            clusters.selectExpr("id AS doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each of the `jaccard_clusters`, and all rows with a null id."""
    clusters = jaccard_clusters(documents, shingle_words, percent)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    return anti_join(deduplicate_by_id(documents, "doc_id", "text"), duplicate_ids)


def _build_condensed_sets(passages: DataFrame, percent: int) -> DataFrame:
    """Aggregate to one row per text. `rarest` is its prefix: the passages that can be the first shared with a match."""
    doc_window = Window.partitionBy("id")
    cumulative_window = doc_window.orderBy(F.desc("holders"), "passage").rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_shingles = F.max("weight").over(doc_window)
    flagged_df = passages.withColumn(
        "is_rare", 100 * F.sum("weight").over(cumulative_window) >= percent * n_shingles
    )
    shingle_sets = flagged_df.groupBy("id").agg(
        F.max("weight").alias("n_shingles"),
        F.expr("collect_list(passage) FILTER (WHERE is_rare) AS rarest"),
        F.expr(
            "collect_list(struct(passage, weight)) FILTER (WHERE passage IS NOT NULL) AS shared"
        ),
    )
    shared_sql = "if(size(rarest) > 0, shared, NULL)"
    return shingle_sets.selectExpr(
        "id",
        "n_shingles",
        "rarest",
        f"{shared_sql}.passage AS passages",
        f"{shared_sql}.weight AS weights",
    )


def _build_candidate_components(
    shingle_sets: DataFrame, duplicates: ExactDuplicates
) -> DataFrame:
    components = connected_components(
        shingle_sets.selectExpr("id AS a", "explode(rarest) AS b")
    ).toDF("id", "region")
    members = duplicates.counted(shingle_sets.filter("size(rarest) > 0")).join(
        components, "id"
    )
    return members.withColumns(
        {"at_home": F.lit(True), "in_core": F.lit(False)}
    ).select(*_MEMBER)


def _partition_into_leaves(
    components: DataFrame, radius: float, pivots: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Partition the components into cells, level by level, dropping regions that cannot contain a link.

    Returns the members of the leaf regions and the maximum number of rim blocks in any leaf.
    """
    members = components.withColumn("parent_size", F.lit(None).cast("long"))
    leaves = []
    max_rim_blocks = 0
    while True:
        members = materialize(members)
        region_stats, metrics = materialize_with_metrics(
            _summarise_regions(members, leaf_size),
            open=F.count_if("is_open"),
            closed=F.count_if(~F.col("is_open")),
            blocks=F.expr("nvl(max(if(is_open, 0, rim_blocks)), 0)"),
        )
        max_rim_blocks = max(max_rim_blocks, metrics["blocks"])
        members_with_stats = adaptive_skew_join(members, region_stats, "region")
        if metrics["closed"] or not metrics["open"]:
            leaves.append(members_with_stats.filter("NOT is_open"))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, leaves), max_rim_blocks
        parents = members_with_stats.filter("is_open").selectExpr(
            *_MEMBER, "size", "rim_blocks + core_blocks AS blocks"
        )
        members = _divided(parents, radius, pivots)


def _summarise_regions(members: DataFrame, leaf_size: int) -> DataFrame:
    can_split_sql = f"count_if(NOT in_core) > {leaf_size} AND count(*) <= {_LEAST_SHRINKAGE} * max(parent_size)"
    region_stats = members.groupBy("region").agg(
        *_region_aggregates(members.sparkSession),
        F.expr(f"max(parent_size) IS NULL OR {can_split_sql} AS is_open"),
        F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
        F.expr("min(if(in_core, id, NULL)) AS core_root"),
    )
    return region_stats.filter(_CAN_LINK)


def _region_aggregates(spark: SparkSession) -> list[Column]:
    load_sql = (
        f"(1 + size(passages) / {_PASSAGES_PER_DOCUMENT}) / {BLOCK_DOCUMENTS.of(spark)}"
    )
    return [
        F.expr("count(*) AS size"),
        F.expr("bool_or(at_home) AS is_inhabited"),
        F.expr(f"int(ceil(sum(if(in_core, 0, {load_sql})))) AS rim_blocks"),
        F.expr(f"int(ceil(sum(if(in_core, {load_sql}, 0)))) AS core_blocks"),
    ]


def _as_unsplit_leaves(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        *_MEMBER, "rim_blocks", "core_blocks", "cast(array() AS array<long>) AS earlier"
    )


def _split_by_passage(leaves: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Split a region into one subregion per prefix passage of its members, if that shuffles fewer rows to tiles.

    A pair may occur in several subregions. Each row lists its `earlier` prefix passages, so that only the first counts.
    """
    exploded_df = (
        leaves.filter(F.col("rim_blocks") > _FEW_BLOCKS)
        .selectExpr(*_MEMBER, "size * rim_blocks AS cost")
        .join(shingle_sets.select("id", "rarest"), "id")
        .withColumn("passage", F.explode("rarest"))
    )
    passage_stats = exploded_df.groupBy("region", "cost", "passage").agg(
        *_region_aggregates(leaves.sparkSession)
    )
    subregions = materialize(
        passage_stats.withColumn(
            "part_cost", F.expr(f"if({_CAN_LINK}, size * rim_blocks, 0)")
        )
    )
    region_costs = subregions.groupBy("region", "cost").agg(
        F.sum("part_cost").alias("split_cost")
    )
    regions_to_split = LookupTable.of(
        region_costs.filter("split_cost < cost").select("region")
    )
    active_subregions = regions_to_split.attach(
        subregions.filter("part_cost > 0").drop("cost"), "region", "left_semi"
    )
    members = adaptive_skew_join(
        regions_to_split.attach(exploded_df, "region", "left_semi"),
        active_subregions,
        ["region", "passage"],
    ).withColumns(
        {
            "region": F.xxhash64("region", "passage"),
            "earlier": F.expr("filter(rarest, other -> other < passage)"),
        }
    )
    unsplit_leaves = _as_unsplit_leaves(
        regions_to_split.attach(leaves, "region", "left_anti")
    )
    return unsplit_leaves.unionByName(members.select(unsplit_leaves.columns))


def _core_links(leaves: DataFrame) -> DataFrame:
    return leaves.filter("in_core").selectExpr(
        "id", "core_copies - copies AS links", "core_root AS root"
    )


def _divided(members: DataFrame, radius: float, pivots: int) -> DataFrame:
    """Partition each region into cells, using pivots sampled from its members and replicated to all its blocks."""
    sample_hash = F.xxhash64("id", "region")
    sampled_pivots = (
        members.filter("at_home")
        .groupBy(
            "region",
            F.pmod(sample_hash, F.least(F.lit(pivots), F.floor(F.sqrt("size")))),
        )
        .agg(F.min_by(F.struct("*"), sample_hash).alias("pivot"))
        .selectExpr(
            "pivot.*",
            "true AS is_pivot",
            "explode(sequence(0, int(pivot.blocks) - 1)) AS block",
        )
    )
    blocks = members.withColumns(
        {"is_pivot": F.lit(False), "block": block_number()}
    ).unionByName(sampled_pivots)
    schema = members.select(*_MEMBER, F.col("size").alias("parent_size")).schema.toDDL()
    return map_groups(
        blocks, ["region", "block"], partial(_assign_to_cells, radius=radius), schema
    )


def _assign_to_cells(block: pa.RecordBatch, radius: float) -> pa.RecordBatch:
    """Assign documents to cells. Those far from every pivot share one outlier cell, to avoid replication to all."""
    documents = block.filter(pc.invert(block["is_pivot"]))
    pivots = _prune_close_pivots(
        block.filter(block["is_pivot"]).sort_by("id"), 2 * radius
    )
    distances = _jaccard_distances(documents, pivots)
    min_distances = distances.min(axis=1, keepdims=True)
    outlier_cutoff = max(radius, 1 - 2 * radius)
    home_cells = np.where(
        min_distances[:, 0] <= outlier_cutoff, distances.argmin(axis=1), len(pivots)
    )
    in_window = (
        distances
        <= np.minimum(min_distances + 2 * radius, outlier_cutoff + radius) + _ROUNDING
    )
    rows, cells = np.nonzero(
        np.hstack([in_window, min_distances >= outlier_cutoff - radius - _ROUNDING])
    )

    assigned = documents.take(rows)
    is_home_cell = assigned["at_home"].to_numpy(zero_copy_only=False) & (
        cells == home_cells[rows]
    )
    updated_cols = {
        "region": splitmix64(splitmix64(assigned["region"].to_numpy()) + cells),
        "at_home": is_home_cell,
        "in_core": is_home_cell
        & (min_distances[rows, 0] <= max(0, radius / 2 - _ROUNDING)),
        "parent_size": assigned["size"],
    }
    return pa.record_batch({name: assigned[name] for name in _MEMBER} | updated_cols)


def _prune_close_pivots(pivots: pa.RecordBatch, min_distance: float) -> pa.RecordBatch:
    """Drop pivots so close to an earlier one that each one's window would cover the other's whole cell."""
    if len(pivots) == 1:
        return pivots
    selected_idx: list[int] = []
    for candidate_idx, distances in enumerate(_jaccard_distances(pivots, pivots)):
        if (distances[selected_idx] > min_distance).all():
            selected_idx.append(candidate_idx)
    return pivots.take(selected_idx)


def _linked(
    tile: pa.RecordBatch, homes: np.ndarray, others: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    left, right = tile.take(homes), tile.take(others)
    intersections, unions = _intersection_and_union_sizes(left, right)
    keep_mask = (homes[:, None] != others) & (
        _weighted_intersections(left["earlier"], right["earlier"]) == 0
    )
    sources, targets = np.nonzero((100 * intersections >= percent * unions) & keep_mask)
    return homes[sources], others[targets]


def _jaccard_distances(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    intersections, unions = _intersection_and_union_sizes(left, right)
    return 1 - intersections / unions


def _intersection_and_union_sizes(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes for every pair of left and right sets."""
    intersections = _weighted_intersections(
        left["passages"], right["passages"], left["weights"]
    )
    return (
        intersections,
        left["n_shingles"].to_numpy()[:, None]
        + right["n_shingles"].to_numpy()
        - intersections,
    )


def _weighted_intersections(
    left: pa.ListArray, right: pa.ListArray, weights: pa.ListArray | None = None
) -> np.ndarray:
    """Return the pairwise intersection sizes of the passage lists, weighted by the left `weights` if provided."""
    intersections = np.zeros((len(left), len(right)))
    common_passages = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    for start in range(0, len(common_passages), _PASSAGES_PER_PRODUCT):
        columns = common_passages[start : start + _PASSAGES_PER_PRODUCT]
        intersections += (
            _build_incidence_matrix(left, columns, weights)
            @ _build_incidence_matrix(right, columns, None).T
        )
    return intersections


def _build_incidence_matrix(
    passage_lists: pa.ListArray, columns: np.ndarray, weights: pa.ListArray | None
) -> np.ndarray:
    passages = passage_lists.flatten().to_numpy()
    in_range_idx = np.flatnonzero((passages >= columns[0]) & (passages <= columns[-1]))
    column_idx = np.searchsorted(columns, passages[in_range_idx])
    is_match = columns[column_idx] == passages[in_range_idx]
    matched_idx = in_range_idx[is_match]
    matrix = np.zeros((len(passage_lists), len(columns)))
    values = 1 if weights is None else weights.flatten().to_numpy()[matched_idx]
    matrix[
        pc.list_parent_indices(passage_lists).to_numpy()[matched_idx],
        column_idx[is_match],
    ] = values
    return matrix
