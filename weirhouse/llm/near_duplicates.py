"""Near-duplicate detection (groups, pairs or neighbor counts) using an exact n-gram Jaccard similarity join.

1. Shingles are sorted rarest first, using a sketch of their document frequencies. Any ordering gives the same
   matches; this one keeps boilerplate out of the prefixes.
2. Distinct texts are joined on their prefix shingles. Most share none, or only a few by chance.
3. Likely matches are partitioned into size-bounded *blocks*; every other text forms a singleton block. A *tile* is a
   pair of blocks. A text is assigned to the tile of its own block and another if they share a prefix shingle that
   passes the length and positional filters. Each pair of texts belongs to one tile, where it is filtered further and
   verified, so candidate pairs within a group are never materialized as rows.
4. For groups, tiles with a leading block run first and connect most of each group. The remaining tiles only compare
   texts that are still in different components, so the cost of a huge group of near duplicates is roughly linear
   rather than quadratic. For pairs and neighbor counts, all tiles run in a single pass.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.llm.arrays import (
    Batches,
    chunk_batches,
    from_list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_list_array,
    align_batches_to_groups,
)
from weirhouse.llm.corpus import Store, content_hash, doc_id, texts, workspace
from weirhouse.llm.prefix_join import JaccardThreshold, PrefixIndex, shingle_sets
from weirhouse.llm.repeats import KeyLists, find_repeated_keys
from weirhouse.operators.components import connected_components
from weirhouse.operators.joins import broadcast_if_small, join_lookup

type _Comparison = Callable[[PrefixIndex, pa.RecordBatch], pa.RecordBatch]

_SKETCH_SLICE_SIZE = 1 << 12
_OUTPUT_BATCH_ROWS = 1 << 16
# A text with more shingles than this counts as multiple slots toward the block size.
_SHINGLES_PER_SLOT = 2048
# When more texts than this share a prefix shingle, they are grouped into blocks regardless of estimated similarity.
_HOT_KEY_THRESHOLD = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    block_texts: int = 256,
    counters: int = 1 << 22,
) -> DataFrame:
    """Group documents into connected components, linking those with a Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct shingles of ``words`` words (ASCII-lowercased), or by all its words if
    it has fewer. Returns one row per input row with ``doc_id``, ``address`` (the content hash), ``n_shingles``,
    ``component_id`` (the minimum id in the group) and ``representative`` (true for the group's minimum id and
    address). ``block_texts`` sets the block size and ``counters`` the size of the frequency sketch, which is broadcast
    at one byte per counter; neither affects the result.

    A null, empty or blank text has no shingles and forms a singleton group. Duplicate rows are treated as exact copies
    and get identical results. Null ids are matched like any other but sort last, so ``component_id`` is null only if
    every id in the group is null. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    with workspace(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, words, percent, block_texts, counters, store)
        assignments = store(
            _initial_tile_assignments(join.blocks, active=F.col("leading"))
        )
        candidate_texts = store(join.texts_of(assignments))
        edges = store(
            join.in_tiles(assignments, candidate_texts, _tile_edges, "a long, b long")
        )
        labels = connected_components(edges)
        if not (
            remaining_assignments := store(_remaining_block_probes(join.blocks, labels))
        ).isEmpty():
            remaining_edges = store(
                join.in_tiles(
                    remaining_assignments,
                    candidate_texts,
                    _tile_edges,
                    "a long, b long",
                )
            )
            labels = connected_components(edges.unionByName(remaining_edges))
        return storage.materialize(
            _assign_component_ids(join.members, join.nodes, labels)
        )


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    block_texts: int = 256,
    counters: int = 1 << 22,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    A text is keyed by its ``address`` and represented by its minimum ``doc_id``; exact duplicates are never expanded
    into pairs. Each pair appears once, with the smaller id on the left, as ``left_id``, ``right_id``,
    ``left_address``, ``right_address``, ``common`` (the number of shared shingles) and ``jaccard``. The mapping has
    ``doc_id`` and ``address`` for each input row. A group of n near duplicates yields up to n(n-1)/2 pairs, so prefer
    ``count_similar_documents`` or ``find_near_duplicate_groups`` for large groups. See the latter for parameters and
    edge cases.
    """
    with workspace(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, words, percent, block_texts, counters, store)
        pairs = join.in_all_tiles(_tile_similar_pairs, "a long, b long, common long")
        for side in "ab":
            text_info = F.struct(F.isnull("doc_id"), "doc_id", "address", "size").alias(
                f"text_{side}"
            )
            pairs = join_lookup(
                pairs, join.nodes.select(F.col("node").alias(side), text_info), [side]
            )
        ordered_pairs = pairs.selectExpr(
            "least(text_a, text_b) AS a", "greatest(text_a, text_b) AS b", "common"
        )
        scored_pairs = ordered_pairs.selectExpr(
            "a.doc_id AS left_id",
            "b.doc_id AS right_id",
            "a.address AS left_address",
            "b.address AS right_address",
            "common",
            "common / (a.size + b.size - common) AS jaccard",
        )
        return storage.materialize(scored_pairs), storage.materialize(
            join.members.select("doc_id", "address")
        )


def count_similar_documents(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    block_texts: int = 256,
    counters: int = 1 << 22,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links`` for each input row: the number of other similar rows, including exact copies.

    Counts are aggregated within each tile, so pairs are never materialized as rows. A text without shingles has a
    count of zero. See ``find_near_duplicate_groups`` for parameters and edge cases.
    """
    with workspace(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, words, percent, block_texts, counters, store)
        neighbor_counts = (
            join.in_all_tiles(_tile_neighbor_counts, "node long, near long")
            .groupBy("node")
            .agg(F.sum("near").alias("near"))
        )
        text_counts = join.nodes.join(neighbor_counts, "node", "left").selectExpr(
            "address", "copies - 1 + nvl(near, 0) AS n_links"
        )
        doc_counts = join.members.join(text_counts, "address", "left")
        return storage.materialize(
            doc_counts.selectExpr("doc_id", "nvl(n_links, 0) AS n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep only the representative row of each group from ``find_near_duplicate_groups``, preserving all columns."""
    representatives = find_near_duplicate_groups(docs, words, percent).filter(
        "representative"
    )
    join_key = F.concat(
        "address", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    ).alias("key")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), doc_id(), content_hash()
    ).select("row", join_key)
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representatives.select(join_key).distinct(), "key")
        .select("row.*")
    )


class _SimilarityJoin:
    """Self-join state for a corpus: input rows (``members``), distinct texts (``nodes``) and their ``blocks``."""

    def __init__(
        self,
        docs: DataFrame,
        words: int,
        percent: int,
        block_texts: int,
        counters: int,
        store: Store,
    ):
        self.rows = texts(docs, content_hash())
        self.store = store
        self.shingling = (
            words,
            _estimate_frequency_classes(self.rows.select("text"), words, counters),
            JaccardThreshold(percent),
        )
        doc_prefixes = self.rows.mapInArrow(
            partial(_extract_prefixes, *self.shingling),
            "doc_id long, address binary, size long, prefix array<long>",
        )
        self.members = store(
            doc_prefixes.withColumn("row", F.monotonically_increasing_id())
        )
        by_text = self.members.filter("size > 0").groupBy("address", "size")
        node_id = F.min("row").alias("node")
        self.nodes = store(
            by_text.agg(
                node_id, F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        prefixes = by_text.agg(node_id, F.first("prefix").alias("prefix")).select(
            "node", "prefix"
        )
        postings = store(
            _build_postings(
                find_repeated_keys(prefixes, _iter_prefix_lists), self.nodes, percent
            )
        )
        self.blocks = store(_assign_blocks(postings, block_texts, store))

    def texts_of(self, assignments: DataFrame) -> DataFrame:
        """Return the text of each node that is assigned to a tile."""
        assigned_nodes = self.nodes.join(
            assignments.select("node").distinct(), "node"
        ).drop("doc_id")
        return (
            self.rows.join(assigned_nodes, "address")
            .select("node", "size", "copies", "text")
            .dropDuplicates(["node"])
        )

    def in_tiles(
        self,
        assignments: DataFrame,
        candidate_texts: DataFrame,
        compare: _Comparison,
        schema: str,
    ) -> DataFrame:
        """Partition the assigned texts by tile and return the result of applying ``compare`` to each tile."""
        tiles = (
            assignments.join(candidate_texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "size", "node")
        )
        return tiles.mapInArrow(
            partial(_compare_tiles, *self.shingling, compare), schema
        )

    def in_all_tiles(self, compare: _Comparison, schema: str) -> DataFrame:
        """Apply ``compare`` to every tile that could contain a match."""
        assignments = self.store(
            _initial_tile_assignments(self.blocks, active=F.lit(True))
        )
        return self.in_tiles(assignments, self.texts_of(assignments), compare, schema)


def _estimate_frequency_classes(
    texts_df: DataFrame, words: int, counters: int
) -> np.ndarray:
    """Return a frequency class per sketch counter: log2 of its document count in excess of its slice's median."""
    num_slices = -(-counters // _SKETCH_SLICE_SIZE)

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(num_slices * _SKETCH_SLICE_SIZE, np.uint32)
        for chunk in chunk_batches(batches):
            np.add.at(
                counts,
                shingle_sets(chunk["text"], words)[0] % len(counts),
                np.uint32(1),
            )
        if counts.any():
            payloads = [
                part.astype(np.min_scalar_type(part.max())).tobytes()
                for part in counts.reshape(num_slices, -1)
            ]
            yield pa.record_batch({"slice": np.arange(num_slices), "counts": payloads})

    def classify_counts(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for slice_id, payload in zip(
                batch["slice"].to_pylist(), batch["counts"].to_pylist()
            ):
                counts = np.frombuffer(
                    payload, f"u{len(payload) // _SKETCH_SLICE_SIZE}"
                )
                totals[slice_id] = totals.get(slice_id, 0) + counts.astype(np.int64)
        for slice_id, total in totals.items():
            classes = np.log2(1 + np.maximum(total - np.median(total), 0)).astype(
                np.uint8
            )
            yield pa.record_batch({"slice": [slice_id], "classes": [classes.tobytes()]})

    partial_counts = texts_df.mapInArrow(
        count_shingles, "slice long, counts binary"
    ).repartition("slice")
    rarity = np.zeros((num_slices, _SKETCH_SLICE_SIZE), np.uint8)
    for slice_id, classes in partial_counts.mapInArrow(
        classify_counts, "slice long, classes binary"
    ).collect():
        rarity[slice_id] = np.frombuffer(classes, np.uint8)
    return rarity.ravel()


def _extract_prefixes(
    words: int, rarity: np.ndarray, threshold: JaccardThreshold, batches: Batches
) -> Batches:
    for chunk in chunk_batches(batches):
        shingles, offsets = shingle_sets(chunk["text"], words, rarity)
        lengths = threshold.prefix(np.diff(offsets))
        prefixes = to_list_array(
            shingles[concat_ranges(offsets[:-1], lengths)], counts_to_offsets(lengths)
        )
        columns = [chunk["doc_id"], chunk["address"], np.diff(offsets), prefixes]
        yield pa.record_batch(columns, ["doc_id", "address", "size", "prefix"])


def _iter_prefix_lists(batches: Batches) -> KeyLists:
    for batch in batches:
        yield batch["node"].to_numpy(), *from_list_array(batch["prefix"])


def _build_postings(
    shared_shingles: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Build a posting for each shared prefix shingle of a text, with upper bounds on the size of a matching text.

    Both bounds assume this shingle is the first one the pair has in common. ``reach`` excludes all earlier shingles
    from the overlap. ``tight`` also excludes the later unshared prefix shingles, which is valid when the other text's
    prefix ends no earlier. A match must therefore satisfy both ``reach`` bounds and at least one ``tight`` bound.
    """

    def max_match_size_sql(overlap: str) -> str:
        return f"({overlap}) * {100 + percent} DIV {percent} - size"

    sorted_shingles = F.sort_array(F.collect_set(F.struct("position", "key"))).alias(
        "shared"
    )
    by_text = (
        shared_shingles.groupBy(F.col("owner").alias("node"))
        .agg(sorted_shingles)
        .join(nodes, "node")
    )
    exploded = by_text.selectExpr(
        "node",
        "size",
        "size(shared) AS n_shared",
        "posexplode(shared) AS (earlier, shingle)",
    )
    loose_bound = max_match_size_sql("size - shingle.position")
    tight_bound = max_match_size_sql(
        f"({percent} * size - 1) DIV 100 + n_shared - earlier"
    )
    return exploded.selectExpr(
        "shingle.key",
        "node",
        "size",
        f"{loose_bound} AS reach",
        f"{tight_bound} AS tight",
    )


def _assign_blocks(postings: DataFrame, block_texts: int, store: Store) -> DataFrame:
    """Return each ``node`` with its pruned ``postings``, its ``block`` and a flag for whether that block is ``leading``.

    Shingles with identical posting lists are deduplicated, keeping the earliest. A shingle's hub is the text with the
    least unshared content. A text that could match another of the same size is assigned to the hub of its most widely
    shared shingle. Each hub's texts are split into as many blocks as needed, and the first is the leading block.
    """
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("texts"),
        F.expr("struct(min(node), bit_xor(xxhash64(node))) AS members"),
        F.expr("max(struct(tight - size, node)).node AS hub"),
        F.expr("bool_or(reach >= size) AS useful"),
    )
    deduplicated_keys = (
        key_stats.filter("useful")
        .groupBy("members", "texts")
        .agg(F.expr("min(struct(key, hub)) AS first"))
    )
    hub_assignments = store(
        postings.join(deduplicated_keys.select("texts", "first.*"), "key")
        .groupBy("node", "size")
        .agg(
            F.expr(
                f"max(if(tight >= size OR texts > {_HOT_KEY_THRESHOLD}, struct(texts, key, hub), NULL)).hub AS followed"
            ),
            F.collect_list(F.struct("key", "reach", "tight")).alias("postings"),
        )
        .withColumn("hub", F.coalesce("followed", "node"))
    )
    total_slots = F.sum(F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(1.0)))
    oversized_hubs = (
        hub_assignments.groupBy("hub")
        .agg(F.ceil(total_slots / block_texts).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.expr("if(node = hub OR parts IS NULL, 0, pmod(xxhash64(node), parts))")
    with_split_counts = hub_assignments.join(
        broadcast_if_small(oversized_hubs), "hub", "left"
    )
    return with_split_counts.withColumns(
        {"block": F.xxhash64("hub", salt), "leading": salt == 0}
    )


def _initial_tile_assignments(blocks: DataFrame, active: Column) -> DataFrame:
    """Assign texts to intra-block tiles, and to cross-block tiles where at least one block is ``active``."""
    singletons = blocks.withColumn("component", F.col("node"))
    intra_block = singletons.filter("followed IS NOT NULL").selectExpr(
        "node", "component", "block AS tile", "0 AS side"
    )
    return _block_probes(
        singletons.select("*", F.inline("postings"), active.alias("active"))
    ).unionByName(intra_block)


def _remaining_block_probes(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign texts to the tiles between non-leading blocks.

    A new edge must involve a text outside the most common component among the texts that share the shingle.
    """
    non_leading = blocks.filter("NOT leading").join(labels, "node", "left")
    postings = non_leading.selectExpr(
        "node", "size", "block", "nvl(component, node) AS component", "inline(postings)"
    )
    counts_by_key = postings.groupBy("key", "component").count().groupBy("key")
    main_components = counts_by_key.agg(
        F.expr("max(struct(count, component)).component AS main"),
        F.count("*").alias("components"),
    )
    cross_component_postings = join_lookup(
        postings, main_components.filter("components > 1"), ["key"]
    )
    return _block_probes(
        cross_component_postings.withColumn("active", F.expr("component != main"))
    )


def _block_probes(postings: DataFrame) -> DataFrame:
    """Return a text's ``tile`` and ``side`` for each other block that may hold a match, if either is ``active``."""
    block_stats = postings.groupBy(
        "key", F.col("block").alias("host"), F.col("active").alias("host_active")
    ).agg(
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
        F.max("tight").alias("host_tight"),
        F.expr(
            "if(min(component) = max(component), min(component), NULL) AS host_component"
        ),
    )
    probes = postings.withColumn(
        "host_active", F.explode(F.expr("if(active, array(true, false), array(true))"))
    )
    joined = probes.join(block_stats, ["key", "host_active"]).filter(
        "block != host AND NOT component <=> host_component"
    )
    candidates = joined.filter(
        "host_size <= reach AND size <= host_reach AND (host_size <= tight OR size <= host_tight)"
    )
    tile = "xxhash64(least(block, host), greatest(block, host)) AS tile"
    return candidates.selectExpr(
        "node", "component", tile, "if(block < host, 1, 2) AS side"
    ).distinct()


def _compare_tiles(
    words: int,
    rarity: np.ndarray,
    threshold: JaccardThreshold,
    compare: _Comparison,
    batches: Batches,
) -> Batches:
    results, buffered_rows = [], 0
    for batch in align_batches_to_groups(batches, "tile"):
        for start, stop in pairwise(
            find_run_offsets(batch["tile"].to_numpy()).tolist()
        ):
            if stop - start > 1:
                tile_rows = batch[start:stop]
                results.append(
                    compare(
                        PrefixIndex(
                            *shingle_sets(tile_rows["text"], words, rarity), threshold
                        ),
                        tile_rows,
                    )
                )
                buffered_rows += results[-1].num_rows
            if buffered_rows > _OUTPUT_BATCH_ROWS or (
                results and stop == batch.num_rows
            ):
                yield pa.concat_batches(results)
                results, buffered_rows = [], 0


def _tile_edges(tile: PrefixIndex, visitors: pa.RecordBatch) -> pa.RecordBatch:
    edges = np.array(
        list(tile.links(visitors["side"].to_numpy(), visitors["component"].to_numpy())),
        np.int64,
    )
    return pa.record_batch(
        list(visitors["node"].to_numpy()[edges.reshape(-1, 2).T]), ["a", "b"]
    )


def _tile_similar_pairs(tile: PrefixIndex, visitors: pa.RecordBatch) -> pa.RecordBatch:
    probes, match_lists, overlaps = zip(*tile.pairs(visitors["side"].to_numpy()))
    pair_indices = np.repeat(
        probes, [len(matches) for matches in match_lists]
    ), np.concatenate(match_lists)
    return pa.record_batch(
        [*map(visitors["node"].take, pair_indices), np.concatenate(overlaps)],
        ["a", "b", "common"],
    )


def _tile_neighbor_counts(
    tile: PrefixIndex, visitors: pa.RecordBatch
) -> pa.RecordBatch:
    copies = visitors["copies"].to_numpy()
    neighbor_counts = np.zeros(visitors.num_rows, np.int64)
    for probe, matches, _ in tile.pairs(visitors["side"].to_numpy()):
        neighbor_counts[probe] += copies[matches].sum()
        neighbor_counts[matches] += copies[probe]
    return pa.record_batch({"node": visitors["node"], "near": neighbor_counts}).filter(
        neighbor_counts > 0
    )


def _assign_component_ids(
    members: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    labeled_nodes = nodes.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL, doc_id, address)) AS least")
    )
    representative_lookup = join_lookup(
        labeled_nodes, representatives, ["component"]
    ).select("address", "least")
    return members.join(representative_lookup, "address", "left").selectExpr(
        "doc_id",
        "address",
        "size AS n_shingles",
        "if(size = 0, doc_id, least.doc_id) AS component_id",
        "size = 0 OR (doc_id <=> least.doc_id AND address = least.address) AS representative",
    )
