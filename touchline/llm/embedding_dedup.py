"""Near-duplicate vector detection using multiprobe cross-polytope locality-sensitive hashing (LSH).

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms. Its largest coordinate then
identifies the nearest vertex of a cross-polytope, and several such vertices form its home bucket key in one table. It
also probes the buckets of the next-nearest vertices. Candidate pairs in a bucket are verified by cosine similarity.
See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

In a large table nearly all candidates are false positives. Only a sketch, the signs of 128 rotated coordinates, is
therefore shuffled first. The full vector is then shuffled to just those buckets that contain a similar sketch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import splitmix64
from touchline.llm.frames import deduplicate_by_id, rebatch_by_group
from touchline.llm.links import ExactDuplicates, compare_in_tiles
from touchline.llm.vector_crowds import (
    compute_core_links,
    find_hot_buckets,
    assign_probe_blocks,
)
from touchline.scratch import materialize, materialize_result, scope

# Rotated coordinates per polytope. Fixed so that recall does not depend on the vector dimension.
_AXES = 64
_VERTICES_PROBED = 3
# Maximum average number of vectors per home bucket. False-positive candidates per vector grow with this number.
_BUCKET_LOAD = 32
_TABLES_PER_POLYTOPE = 1.4
_COORDINATES_PER_STEP = 2**19
_SKETCH = ("sketch_low", "sketch_high")
_SKETCH_BITS = 128
# False-negative rate of the sketch filter for a pair exactly at the similarity threshold.
_SKETCH_MISS = 1e-6
_HAS_DIRECTION = "coalesce(exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('Infinity')), false)"


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH. The defaults give over 99% recall at cosine 0.95, with two million buckets per table."""

    tables: int = 10
    polytopes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tables, self.polytopes) < 1
            or not 1 <= self.probes <= _VERTICES_PROBED**self.polytopes
        ):
            raise ValueError(
                f"tables and polytopes must be positive, and probes 1 to {_VERTICES_PROBED}^polytopes"
            )

    @classmethod
    def for_vectors(cls, count: int) -> CrossPolytopeHash:
        """Size the hash for `count` vectors at the default recall, keeping buckets small so work stays near linear.

        Each extra polytope multiplies the bucket count by 128, and extra tables compensate for the lost recall.
        """
        hashing = cls()
        while count > _BUCKET_LOAD * (2 * _AXES) ** hashing.polytopes:
            hashing = cls(
                math.ceil(hashing.tables * _TABLES_PER_POLYTOPE), hashing.polytopes + 1
            )
        return hashing

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys per vector and table: the home bucket, then the other probes by decreasing likelihood."""
        shape = (len(vectors), self.tables)
        coordinates = self._rotated(
            _l2_normalise(vectors), self.tables * self.polytopes * _AXES
        )
        vertices, costs = _nearest_vertices(
            coordinates.reshape(*shape, self.polytopes, _AXES)
        )
        keys = np.broadcast_to(
            splitmix64(np.arange(self.tables) + self.tables * vectors.shape[1])[
                :, None
            ],
            (*shape, 1),
        )
        total_costs = np.zeros((*shape, 1), np.float32)
        for polytope in range(self.polytopes):
            keys = splitmix64(keys[..., None] + vertices[:, :, polytope, None]).reshape(
                *shape, -1
            )
            total_costs = (
                total_costs[..., None] + costs[:, :, polytope, None]
            ).reshape(*shape, -1)
            top_probes = np.argsort(total_costs, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, top_probes, -1)
            total_costs = np.take_along_axis(total_costs, top_probes, -1)
        # Hashes can collide among billions of buckets. The table index in the low bits prevents cross-table collisions.
        return keys << self.tables.bit_length() | np.arange(self.tables)[:, None]

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return a two-integer sign sketch per vector. Each bit differs between vectors with probability angle / pi."""
        return np.packbits(
            self._rotated(_l2_normalise(vectors), _SKETCH_BITS) < 0, axis=1
        ).view(np.int64)

    def _rotated(self, vectors: np.ndarray, output_dim: int) -> np.ndarray:
        count, input_dim = vectors.shape
        padded_dim = max(_AXES, 1 << (input_dim - 1).bit_length())
        rotated = np.zeros(
            (math.ceil(output_dim / padded_dim), padded_dim, count), np.float32
        )
        rotated[:, :input_dim] = vectors.T
        for signs in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (3, len(rotated), padded_dim, 1)
        ):
            rotated *= signs
            hadamard_transform(rotated)
        return np.ascontiguousarray(rotated.reshape(-1, count)[:output_dim].T)


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unscaled Walsh-Hadamard transform in place along the second of three axes."""
    n_stacks, width, count = values.shape
    for level in range(width.bit_length() - 1):
        halves = values.reshape(n_stacks, -1, 2, count << level)
        difference = halves[:, :, 0] - halves[:, :, 1]
        halves[:, :, 0] += halves[:, :, 1]
        halves[:, :, 1] = difference


def max_hamming_distance(cosine: float) -> int:
    """Return the sketch Hamming distance that at most one in a million pairs at this cosine similarity exceeds."""
    flip_prob = math.acos(min(1, max(-1, cosine))) / math.pi
    n_bits = _SKETCH_BITS
    pmf = [
        math.comb(n_bits, k) * flip_prob**k * (1 - flip_prob) ** (n_bits - k)
        for k in range(n_bits + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_MISS))


def cluster_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.95,
    hashing: CrossPolytopeHash | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each vector.

    Two vectors are linked if one probes the other's home bucket, their sketches are within `max_hamming_distance`, and
    their double-precision cosine similarity is >= `cosine`. `component_id` is the smallest id in the connected
    component. Exact duplicates are never missed. Hot buckets are compared exhaustively in tiles, except for
    near-duplicates so close that their links can be inferred without comparison. If `hashing` is omitted, it is sized
    to the number of distinct vectors, with the same recall at every size.

    An `embedding` that is null, empty or zero, or contains a null or non-finite value, has no links. Vectors of
    different dimensions are never linked. Rows are deduplicated by `vec_id`, keeping the greatest vector, and rows with
    a null `vec_id` are dropped. Other columns are ignored. Empty input produces empty output.
    """
    with scope(embeddings.sparkSession):
        input_df = embeddings.selectExpr(
            "bigint(vec_id) AS id", "embedding AS vector"
        ).filter("id IS NOT NULL")
        vectors = deduplicate_by_id(input_df, "id", "vector")
        duplicates = ExactDuplicates.among(vectors, F.col("vector").cast("string"))
        hashing = hashing or CrossPolytopeHash.for_vectors(duplicates.original_count)
        distinct_df = duplicates.originals(vectors).withColumn(
            "can_link", F.expr(_HAS_DIRECTION)
        )
        valid_df = distinct_df.filter("can_link").drop("can_link")
        schema = ", ".join(
            [
                valid_df.schema.toDDL(),
                "buckets array<long>",
                *(f"{name} long" for name in _SKETCH),
            ]
        )
        hashed_df = materialize(
            valid_df.mapInArrow(partial(_with_hashes, hashing=hashing), schema)
        )
        clusters = duplicates.clusters(
            distinct_df.drop("vector"),
            _find_similarity_links(hashed_df, duplicates, cosine, hashing.probes),
        )
        return materialize_result(
            clusters.selectExpr(
                "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
            )
        )


def _find_similarity_links(
    hashed_df: DataFrame, duplicates: ExactDuplicates, cosine: float, probes: int
) -> DataFrame:
    """Find links, shuffling each vector only to the probed buckets that are hot or contain a candidate match."""
    vectors = duplicates.counted(hashed_df)
    tolerance = max_hamming_distance(cosine)
    bucket_probes = hashed_df.selectExpr(
        "id", *_SKETCH, "posexplode(buckets) AS (place, region)"
    )
    hot_buckets = find_hot_buckets(bucket_probes)
    hot_probes = materialize(hot_buckets.attach(bucket_probes.drop(*_SKETCH), "region"))
    core_links = compute_core_links(hot_probes, vectors, cosine)
    candidate_probes = (
        hot_buckets.attach(bucket_probes, "region", "left_anti")
        .repartition("region")
        .sortWithinPartitions("region", "place")
        .mapInArrow(
            partial(_filter_probes_by_sketch, probes=probes, tolerance=tolerance),
            "region long, id long, place int",
        )
        .selectExpr("*", "0 AS block", "1 AS blocks")
    )
    members = (
        candidate_probes.unionByName(assign_probe_blocks(hot_probes, core_links))
        .selectExpr(
            "* EXCEPT (place)",
            f"int(place div {probes}) AS table",
            f"place % {probes} = 0 AS at_home",
        )
        .join(vectors, "id")
        .join(core_links.select("id", "root"), "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
        .withColumn("buckets", F.slice("buckets", 1, (F.col("table") + 1) * probes))
    )
    compare = partial(_linked, cosine=cosine, probes=probes, tolerance=tolerance)
    return core_links.unionByName(compare_in_tiles(members, compare))


def _filter_probes_by_sketch(
    batches: Iterable[pa.RecordBatch], probes: int, tolerance: int
) -> Iterator[pa.RecordBatch]:
    """Keep probes with a similar sketch in their bucket. Home rows sort first and are compared with all later rows."""
    for batch in rebatch_by_group(batches, "region"):
        regions = batch["region"].to_numpy()
        sketches = _extract_sketches(batch)
        n_following = (
            np.searchsorted(regions, regions, "right") - 1 - np.arange(len(batch))
        )
        home_idx = np.flatnonzero(batch["place"].to_numpy() % probes == 0)
        keep_mask = np.zeros(len(batch), bool)
        for offset in range(1, n_following[home_idx].max(initial=0) + 1):
            home_idx = home_idx[n_following[home_idx] >= offset]
            matched_idx = home_idx[
                _hamming_distances(sketches, home_idx, home_idx + offset) <= tolerance
            ]
            keep_mask[matched_idx] = keep_mask[matched_idx + offset] = True
        yield batch.select(["region", "id", "place"]).filter(keep_mask)


def _with_hashes(
    batches: Iterable[pa.RecordBatch], hashing: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_rows = batch.filter(dims == dim)
            chunk_size = max(
                1,
                _COORDINATES_PER_STEP
                // max(dim, hashing.tables * hashing.polytopes * _AXES),
            )
            for start in range(0, len(same_dim_rows), chunk_size):
                rows = same_dim_rows.slice(start, chunk_size)
                vectors = _to_matrix(rows["vector"])
                buckets = hashing.buckets(vectors)
                bucket_lists = pa.FixedSizeListArray.from_arrays(
                    buckets.ravel(), buckets[0].size
                ).cast(pa.list_(pa.int64()))
                columns = [
                    *rows.columns,
                    bucket_lists,
                    *map(pa.array, hashing.sketches(vectors).T),
                ]
                yield pa.record_batch(
                    columns, [*rows.column_names, "buckets", *_SKETCH]
                )


def _nearest_vertices(coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest signed axes, best first, and their probe costs (the squared gap in magnitude to the best)."""
    magnitudes, axes = np.abs(coordinates), []
    for _ in range(_VERTICES_PROBED):
        axes.append(magnitudes.argmax(axis=-1, keepdims=True))
        np.put_along_axis(magnitudes, axes[-1], -1, -1)
    top_axes = np.concatenate(axes, axis=-1)
    values = np.take_along_axis(coordinates, top_axes, -1)
    return 2 * top_axes + (values < 0), (np.abs(values[..., :1]) - np.abs(values)) ** 2


def _linked(
    tile: pa.RecordBatch,
    homes: np.ndarray,
    others: np.ndarray,
    cosine: float,
    probes: int,
    tolerance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify a tile's candidate pairs. Each counts only in its first table, preferring the larger id's home bucket."""
    vectors = _l2_normalise(_to_matrix(tile["vector"]))
    roots = tile["root"].to_numpy()
    roots_differ = roots[homes, None] != roots[others]
    rows, columns = np.nonzero(
        (vectors[homes] @ vectors[others].T >= cosine) & roots_differ
    )
    home_idx, probe_idx = homes[rows], others[columns]
    if not len(home_idx):
        return home_idx, probe_idx
    buckets = _to_matrix(tile["buckets"]).reshape(len(tile), -1, probes)

    def probes_home_bucket(
        query_idx: np.ndarray, target_idx: np.ndarray, table: int
    ) -> np.ndarray:
        return (buckets[query_idx, table] == buckets[target_idx, table, :1]).any(axis=1)

    current_table = tile["table"][0].as_py()
    ids = tile["id"].to_numpy()
    for prior_table in range(current_table):
        is_new = ~(
            probes_home_bucket(probe_idx, home_idx, prior_table)
            | probes_home_bucket(home_idx, probe_idx, prior_table)
        )
        home_idx = home_idx[is_new]
        probe_idx = probe_idx[is_new]
    keep_mask = (ids[probe_idx] < ids[home_idx]) | ~probes_home_bucket(
        home_idx, probe_idx, current_table
    )
    keep_mask &= (
        _hamming_distances(_extract_sketches(tile), home_idx, probe_idx) <= tolerance
    )
    home_idx = home_idx[keep_mask]
    probe_idx = probe_idx[keep_mask]
    return np.concatenate([home_idx, probe_idx]), np.concatenate([probe_idx, home_idx])


def _extract_sketches(rows: pa.RecordBatch) -> list[np.ndarray]:
    return [rows[name].to_numpy().view(np.uint64) for name in _SKETCH]


def _hamming_distances(
    sketches: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return sum(np.bitwise_count(half[left] ^ half[right]) for half in sketches)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length, dividing by the largest magnitude first so that squares neither overflow nor underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
