"""Tests for top-k vector search, compared with brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import to_multiset, corpus
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.top_k import BlockIndex, quantize_embeddings, search


def reference_top_k(
    vectors: dict[int, list[int]], every: int, k: int = 5
) -> list[tuple]:
    def clamped_dot_product(query: list[int], candidate: list[int]) -> int:
        return max(
            min(sum(a * b for a, b in zip(query, candidate)), 2**63 - 1), -(2**63)
        )

    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            vec_id: clamped_dot_product(vectors[query_id], candidate)
            for vec_id, candidate in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


@pytest.mark.parametrize("magnitude", [1, 10**5, 3 * 10**9])
def test_handles_ties_and_ragged_vectors_across_shards(spark, magnitude):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-2, 2) * magnitude for _ in range(rng.randint(0, 4))]
        for vec_id in range(-20, 130)
    }
    rows = [
        *vectors.items(),
        *list(vectors.items())[:30],
        (None, [9]),
        (200, None),
        (202, [9, None]),
    ]
    vectors_df = corpus(spark, rows, "vec_id long, vector array<long>")
    result_df = search(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, block_size=4, shard_values=800
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(vectors, every=2))


def test_skips_invalid_embeddings_and_ranks_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    vectors_df = quantize_embeddings(
        corpus(spark, [*rows, (6, [3e38])], "vec_id long, embedding array<float>")
    )
    assert to_multiset(
        search(vectors_df.filter("vec_id = 0"), vectors_df)
    ) == to_multiset([(0, 1, 6, 2**63 - 1), (0, 2, 1, 127 * 256)])
    assert (
        search(vectors_df.limit(0), vectors_df).isEmpty()
        and search(vectors_df, vectors_df.limit(0)).isEmpty()
    )


def test_prunes_blocks_with_upper_bound_below_kth_score():
    clustered_vectors = np.repeat(np.eye(50), 8, axis=0) * np.arange(1, 401)[:, None]
    index = BlockIndex(np.arange(400), clustered_vectors, block_size=8)
    _, ids, scores = index.search(np.array([-1]), np.eye(50)[[3]], k=2)
    assert (ids.tolist(), scores.tolist(), index.blocks_scored) == (
        [31, 30],
        [32, 31],
        1,
    )


def test_nearest_embeddings_query_matches_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").collect()
    vectors = {
        row.vec_id: [math.floor(256 * value) for value in row.embedding] for row in rows
    }
    assert to_multiset(queries.nearest_embeddings(spark, small_dir)) == to_multiset(
        reference_top_k(vectors, every=50)
    )
