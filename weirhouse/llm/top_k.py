"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension yields two terms, its positive and its negative part. Documents are split into blocks, and each block
stores the maximum of each term and a forward index of its vectors. A query uses those maxima to compute an upper bound
per block, scores blocks in descending order of bound, and stops once the bound falls below its k-th best score.

Documents are hash-partitioned into shards and queries into groups, both of bounded size. Each task searches one shard
for one group, so nothing is broadcast, and it emits at most k rows per query and shard.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.arrays import from_list_array, get_parent_indices, concat_ranges

_INT64 = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 128
_HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_id", "query", "vec_id", "score")}
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    finite_df = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    return finite_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def search(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 5,
    block_size: int = 16,
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Find the top ``k`` documents by inner product for each query, or all documents if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``. Ties are broken by ascending id, and a query never matches its own id. ``block_size`` (documents per
    block) and ``shard_values`` (vector components per shard or group) do not affect the result.

    Rows with a null id, vector or component are dropped and duplicate rows are removed. Different vectors with the
    same id are treated as separate documents or queries. Shorter vectors are zero-padded, and scores are clipped to
    the int64 range. An empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    documents = _prepare_vectors(documents)
    num_groups = _parts(queries, shard_values)
    num_shards = _parts(documents, shard_values)
    sharded_queries = queries.select(
        "*",
        _assign_shard(num_groups).alias("group"),
        _replicate_to_shards(num_shards).alias("shard"),
    )
    sharded_docs = documents.select(
        "*",
        _replicate_to_shards(num_groups).alias("group"),
        _assign_shard(num_shards).alias("shard"),
    )
    cogrouped = sharded_queries.groupBy("group", "shard").cogroup(
        sharded_docs.groupBy("group", "shard")
    )

    def search_cogroup(query_table: pa.Table, doc_table: pa.Table) -> pa.Table:
        return _search_shard(query_table, doc_table.sort_by("vec_id"), k, block_size)

    hits = cogrouped.applyInArrow(
        search_cogroup, "query_id long, query long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()
    return valid_df.withColumn("identity", F.xxhash64("vec_id", "vector"))


def _parts(vectors: DataFrame, shard_values: int) -> int:
    num_rows, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(math.ceil(num_rows * max(num_dims or 0, 16) / shard_values), 1)


def _assign_shard(num_shards: int) -> Column:
    return F.pmod("identity", F.lit(num_shards)).cast("int")


def _replicate_to_shards(num_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))


def _search_shard(
    query_table: pa.Table, doc_table: pa.Table, k: int, block_size: int
) -> pa.Table:
    if not query_table.num_rows or not doc_table.num_rows:
        return _HITS_SCHEMA.empty_table()
    queries, documents = _to_exact_matrices(
        query_table["vector"].combine_chunks(), doc_table["vector"].combine_chunks()
    )
    index = BlockIndex(doc_table["vec_id"].to_numpy(), documents, block_size)
    query_ids = query_table["vec_id"].to_numpy()
    query_hashes = query_table["identity"].to_numpy()
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, doc_ids, scores = index.search(query_ids[batch], queries[batch], k)
        hits.append(
            pa.record_batch(
                [
                    query_ids[batch][query_idx],
                    query_hashes[batch][query_idx],
                    doc_ids,
                    scores,
                ],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.Table.from_batches(hits)


def _to_exact_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices, using the fastest dtype that keeps inner products exact."""
    flattened = [from_list_array(column) for column in columns]
    num_dims = max(int(np.diff(offsets).max(initial=1)) for _, offsets in flattened)
    max_abs_score = num_dims * math.prod(
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in flattened
    )
    dtype = (
        np.float32
        if max_abs_score < 1 << 24
        else np.float64 if max_abs_score < 1 << 53 else object
    )
    matrices = [np.zeros((len(column), num_dims), dtype) for column in columns]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[get_parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrices


class BlockIndex:
    """Block-max index over vectors sorted by ascending id, with term maxima and a forward index per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.rows = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        clamped_rows = np.minimum(self.rows, len(ids) - 1)
        self.ids, self.forward, self.is_padding = (
            ids[clamped_rows],
            vectors[clamped_rows],
            self.rows >= len(ids),
        )
        self.term_maxima = np.hstack(
            [self.forward.max(axis=1), (-self.forward).max(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, document ids and scores of each query's top ``k`` hits."""
        clip_to_int64 = partial(np.clip, min=_INT64.min, max=_INT64.max)
        upper_bounds = clip_to_int64(
            np.maximum(np.hstack([queries, -queries]), 0) @ self.term_maxima.T
        )
        top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        top_rows = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            active = active[
                upper_bounds[active, blocks[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = blocks[active]
            self.blocks_scored += len(blocks)
            scores = clip_to_int64(
                (self.forward[blocks] @ queries[active, :, None])[:, :, 0]
            )
            scores[
                self.is_padding[blocks] | (self.ids[blocks] == query_ids[active, None])
            ] = -np.inf
            has_candidate = scores.max(axis=1) >= top_scores[active, -1]
            if has_candidate.any():
                to_update = active[has_candidate]
                scores = np.hstack([top_scores[to_update], scores[has_candidate]])
                rows = np.hstack(
                    [top_rows[to_update], self.rows[blocks[has_candidate]]]
                )
                top_idx = np.lexsort((rows, -scores))[:, :k]
                top_scores[to_update], top_rows[to_update] = np.take_along_axis(
                    scores, top_idx, 1
                ), np.take_along_axis(rows, top_idx, 1)
        is_hit = top_scores > -np.inf
        return (
            np.nonzero(is_hit)[0],
            self.ids.ravel()[top_rows[is_hit]],
            top_scores[is_hit].astype(np.int64),
        )
