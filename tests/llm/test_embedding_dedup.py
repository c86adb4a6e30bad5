from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    run_corpus_sql,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, configured
from touchline.llm import embedding_dedup, queries
from touchline.llm.embedding_dedup import (
    CrossPolytopeHash,
    cluster_embeddings,
    hadamard_transform,
    max_hamming_distance,
)
from touchline.llm.links import compare_in_tiles
from touchline.llm.vector_crowds import VECTORS_PER_BLOCK

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * unit(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def clusters(
    ids: list[int], adjacency_matrix: np.ndarray
) -> list[tuple[int, int, int, bool]]:
    neighbors = {
        vec_id: [ids[i] for i in np.flatnonzero(row) if ids[i] != vec_id]
        for vec_id, row in zip(ids, adjacency_matrix)
    }
    component_ids = reference_components(neighbors)
    return sorted(
        (
            vec_id,
            len(neighbors[vec_id]),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in ids
    )


def test_fast_transform_matches_hadamard_matrix():
    values = np.eye(8)[None].copy()
    hadamard_transform(values)
    assert values[0].tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]


def test_multiprobe_improves_recall_at_threshold_across_dimensions():
    rng = np.random.default_rng(0)
    for dim in (20, 64, 300):
        left = unit(rng.normal(size=(1000, dim)))
        left_buckets, right_buckets = (
            CrossPolytopeHash().buckets(side)
            for side in (left, random_vectors_at_cosine(left, 0.95, rng))
        )
        multiprobe_recall = (
            (
                (left_buckets == right_buckets[..., :1])
                | (right_buckets == left_buckets[..., :1])
            )
            .any(axis=(1, 2))
            .mean()
        )
        assert multiprobe_recall > 0.98
        assert (
            multiprobe_recall
            > (left_buckets[..., 0] == right_buckets[..., 0]).any(axis=1).mean()
        )
        assert (left_buckets[1:] == left_buckets[:-1, :, :1]).any(
            axis=(1, 2)
        ).mean() < 0.01


@pytest.mark.parametrize(
    ("count", "polytopes"), [(0, 3), (10**7, 3), (10**9, 4), (10**12, 5)]
)
def test_bucket_count_scales_with_table_size_and_preserves_recall(count, polytopes):
    rng = np.random.default_rng(0)
    hasher = CrossPolytopeHash.for_vectors(count)
    left = unit(rng.normal(size=(1000, 64)))
    left_buckets, right_buckets = (
        hasher.buckets(side)
        for side in (left, random_vectors_at_cosine(left, 0.95, rng))
    )
    assert hasher.polytopes == polytopes
    assert (
        (left_buckets == right_buckets[..., :1])
        | (right_buckets == left_buckets[..., :1])
    ).any(axis=(1, 2)).mean() > 0.99


def test_large_table_hash_config_counts_each_pair_once(spark):
    rng = np.random.default_rng(3)
    vectors = random_vectors_at_cosine(
        unit(rng.normal(size=(60, 32))).repeat(4, axis=0), 0.985, rng
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result_df = cluster_embeddings(
        embeddings_df, hashing=CrossPolytopeHash.for_vectors(10**12)
    )
    assert sorted(result_df.collect()) == clusters(
        list(range(len(vectors))), vectors @ vectors.T >= 0.95
    )


@pytest.mark.parametrize("length", [2, 3, 20, 64, 300])
def test_sketch_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(length):
    rng = np.random.default_rng(0)
    hasher = CrossPolytopeHash()
    left = unit(rng.normal(size=(5000, length)))

    def compute_pass_rate(cosine: float) -> float:
        differing_bits = (
            hasher.sketches(left)
            ^ hasher.sketches(random_vectors_at_cosine(left, cosine, rng))
        ).view(np.uint64)
        return (
            np.bitwise_count(differing_bits).sum(axis=1) <= max_hamming_distance(0.95)
        ).mean()

    assert compute_pass_rate(0.95) == 1 and compute_pass_rate(0.3) < 0.01


def test_query_matches_all_pairs_reference(spark, medium_dir):
    embeddings = run_corpus_sql(
        "SELECT vec_id, embedding FROM embeddings", medium_dir
    ).to_pydict()
    vectors = unit(np.array(embeddings["embedding"]))
    result_df = queries.embedding_near_duplicates(spark, medium_dir)
    assert sorted(result_df.collect()) == clusters(
        embeddings["vec_id"], vectors @ vectors.T >= 0.95
    )


@pytest.mark.parametrize(
    "settings",
    [
        LARGE_SCALE_CONF | {VECTORS_PER_BLOCK.key: "50"},
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"},
    ],
)
def test_hot_bucket_is_fully_compared_and_counts_each_pair_once(spark, settings):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(100, 32)))
    loose_cluster = random_vectors_at_cosine(base_vectors[[0] * 200], 0.975, rng)
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(base_vectors, 0.951, rng),
            random_vectors_at_cosine(base_vectors, 0.949, rng),
            loose_cluster,
            loose_cluster[[0] * 50],
        ]
    )
    tight_cluster = random_vectors_at_cosine(base_vectors[[1] * 300], 0.997, rng)
    boundary_vectors = [
        random_vectors_at_cosine(base_vectors[[1] * 20], cosine, rng)
        for cosine in (0.988, 0.987, 0.953)
    ]
    vectors = np.vstack([vectors, tight_cluster, tight_cluster[:20], *boundary_vectors])
    with configured(spark, settings):
        actual = sorted(
            cluster_embeddings(
                table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
            ).collect()
        )
    buckets = CrossPolytopeHash().buckets(vectors)
    probe_hits = (buckets[:, None] == buckets[None, :, :, :1]).any(axis=(2, 3))
    is_similar = vectors @ vectors.T >= 0.95
    assert actual == clusters(
        list(range(len(vectors))), is_similar & (probe_hits | probe_hits.T)
    )
    assert sum(row.n_links for row in actual) > 0.98 * (is_similar.sum() - len(vectors))


def test_links_near_duplicates_of_any_magnitude_without_all_pairs_comparison(
    spark, monkeypatch
):
    def record_max_blocks(members, compare):
        max_block_counts.append(members.selectExpr("max(blocks)").first()[0])
        return compare_in_tiles(members, compare)

    rng = np.random.default_rng(2)
    max_block_counts = []
    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", record_max_blocks)
    near_duplicates = random_vectors_at_cosine(
        unit(rng.normal(size=(1, 32)))[[0] * 2000], 0.995, rng
    )
    near_duplicates *= rng.choice([1e-300, 1, 1e300], (len(near_duplicates), 1))
    with configured(spark, {VECTORS_PER_BLOCK.key: "64"}):
        actual = sorted(
            cluster_embeddings(
                table(spark, enumerate(near_duplicates.tolist()), EMBEDDING_SCHEMA)
            ).collect()
        )
    assert actual == [(vec_id, 1999, 0, vec_id == 0) for vec_id in range(2000)]
    assert max_block_counts == [1]


def test_clustering_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [np.inf, 1],
    ]
    two_dim_rows = [
        (20, [3, 4]),
        (20, [3, 4]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (22, None),
        (23, [-3, -4]),
    ]
    mixed_dim_rows = [
        (24, [3, 4, 0]),
        (25, [1.0] * 5000),
        (26, [1.0] * 4999 + [2.0]),
        (None, [3, 4]),
    ]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            [*enumerate(invalid_vectors), *two_dim_rows, *mixed_dim_rows],
            EMBEDDING_SCHEMA,
        ),
        "vector",
        "kept",
    )
    assert sorted(cluster_embeddings(embeddings_df).collect()) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]
    assert cluster_embeddings(table(spark, [], EMBEDDING_SCHEMA)).isEmpty()
