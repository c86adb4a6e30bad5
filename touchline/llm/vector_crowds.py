"""Skew handling for hash buckets that are too large for one task because of clusters of near-duplicate vectors.

Angles obey the triangle inequality, so all vectors within half the threshold angle of a given direction are pairwise
linked. The vectors that close to the centroid of their cluster (`crowd`) form its core. Links within a core are counted
without pairwise comparison, and only a bucket's non-core vectors (its rim) are compared with every member.

A probe is a row with a vector's `id`, a bucket (`region`), and that bucket's index (`place`) among the vector's buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.links import with_blocks
from touchline.llm.spans import let_sql
from touchline.operators.lookup import LookupTable, adaptive_skew_join
from touchline.scratch import materialize
from touchline.settings import IntSetting

# Vectors per block of a hot bucket. Only affects results when a core links a pair that hashing misses.
VECTORS_PER_BLOCK = IntSetting("spark.touchline.llm.blockVectors", 512)

_SAMPLES_PER_BLOCK = 32
# Tightens the core threshold so that rounding errors can only add comparisons.
_ROUNDING_TOLERANCE = 1e-9


def find_hot_buckets(probes: DataFrame) -> LookupTable:
    """Return each `region` estimated from a sample to exceed one block, with its `size` and cluster id (`crowd`).

    The cluster id is the minimum hash of the sampled member ids, so heavily overlapping buckets usually share it.
    """
    spark = probes.sparkSession
    agg_exprs = (
        F.expr(f"count(*) * {_sampling_stride(spark)} AS size"),
        F.expr("min(xxhash64(id)) AS crowd"),
    )
    buckets = probes.filter(_is_sampled(spark)).groupBy("region").agg(*agg_exprs)
    return LookupTable.of(buckets.filter(F.col("size") > VECTORS_PER_BLOCK.of(spark)))


def compute_core_links(
    hot_probes: DataFrame, vectors: DataFrame, cosine: float
) -> DataFrame:
    """Return each core vector's `id`, its number of `links` within the core, and the core's minimum id as `root`.

    `vectors` has `id`, `vector` and `copies`. Each vector is assigned to the cluster of the largest bucket it probes.
    """
    assignments = hot_probes.groupBy("id").agg(
        F.expr("max_by(crowd, struct(size, crowd)) AS crowd")
    )
    members = materialize(
        assignments.join(vectors.select("id", "vector", "copies"), "id")
    )
    half_angle_cosine = math.sqrt(max(0, 1 + cosine) / 2) + _ROUNDING_TOLERANCE
    with_centroids = LookupTable.of(_estimate_centroids(members)).attach(
        members, "crowd"
    )
    core_members = materialize(
        with_centroids.filter(_is_near_centroid(half_angle_cosine)).select(
            "id", "crowd", "copies"
        )
    )
    cores = core_members.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return materialize(
        adaptive_skew_join(core_members, cores, "crowd").selectExpr(
            "id", "total - copies AS links", "root"
        )
    )


def assign_probe_blocks(hot_probes: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign probes to blocks using `with_blocks`. Only a bucket's largest core is split off; other cores count as rim."""
    block_size = VECTORS_PER_BLOCK.of(cores.sparkSession)
    members = hot_probes.join(cores, "id", "left")
    group_sizes = members.groupBy("region", "root").agg(
        F.count("*").alias("size"), F.count("root").alias("core_size")
    )
    layouts = group_sizes.groupBy("region").agg(
        F.expr("max_by(root, struct(core_size, root)) AS main_root"),
        F.expr(f"int(ceil((sum(size) - max(core_size)) / {block_size})) AS rim_blocks"),
        F.expr(f"int(ceil(max(core_size) / {block_size})) AS core_blocks"),
    )
    flagged = (
        LookupTable.of(layouts)
        .attach(members, "region")
        .withColumn("in_core", F.expr("nvl(root = main_root, false)"))
    )
    return with_blocks(flagged).select("region", "id", "place", "block", "blocks")


def _estimate_centroids(members: DataFrame) -> DataFrame:
    """Estimate each cluster's mean direction from a sample of its members."""
    return (
        members.filter(_is_sampled(members.sparkSession))
        .selectExpr("crowd", f"posexplode({_max_abs_scale('vector')}) AS (axis, x)")
        .groupBy("crowd", "axis")
        .agg(F.avg("x").alias("x"))
        .groupBy("crowd")
        .agg(F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"))
    )


def _is_near_centroid(cosine: float) -> str:
    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"

    norm_product = f"sqrt({dot('scaled', 'scaled')} * {dot('centre', 'centre')})"
    return let_sql(
        "scaled",
        _max_abs_scale("vector"),
        f"try_divide({dot('scaled', 'centre')}, {norm_product}) >= {cosine!r}D",
    )


def _max_abs_scale(vector: str) -> str:
    """Build SQL that scales a vector by its maximum absolute value so that squaring neither overflows nor underflows."""
    max_abs = f"greatest(array_max({vector}), -array_min({vector}))"
    return let_sql("largest", max_abs, f"transform({vector}, x -> double(x) / largest)")


def _sampling_stride(spark: SparkSession) -> int:
    return max(1, VECTORS_PER_BLOCK.of(spark) // _SAMPLES_PER_BLOCK)


def _is_sampled(spark: SparkSession) -> Column:
    return F.expr(f"pmod(xxhash64('crowd', id), {_sampling_stride(spark)}) = 0")
