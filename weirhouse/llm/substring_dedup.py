"""Exact substring deduplication using suffix sorting over a prefix-free parse.

1. Parse all texts into phrases and group the phrases by fingerprint. Every long repeat contains a complete phrase, so
   suffixes that lead into a unique phrase do not need to be sorted.
2. Build a *context* for each occurrence of a repeated phrase. It represents all corpus suffixes that start between
   the previous trigger and this one. Equal substrings lead into the same phrase, so contexts are bucketed by phrase.
3. Within each bucket, combine the dictionary and parse suffix orders and mark adjacent suffixes with a long common
   prefix. Buckets too large for one task are exploded into suffixes and matched by 128-bit fingerprint instead.

Shuffles carry one narrow row per phrase rather than per byte, and only repetitive text is sorted.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.llm.arrays import (
    Batches,
    chunk_batches,
    from_list_array,
    counts_to_offsets,
    align_batches_to_groups,
)
from weirhouse.llm.corpus import content_hash, texts, workspace
from weirhouse.llm.prefix_free import PrefixFreeParser
from weirhouse.llm.repeats import KeyLists, find_repeated_keys
from weirhouse.operators.joins import broadcast_if_small, join_lookup

_CONTEXT_SCHEMA = "address binary, bucket long, before binary, after binary, phrase_ends array<int>, triggers array<long>"
_CONTEXT_FIELDS = {
    "address": pa.binary(),
    "bucket": pa.int64(),
    "before": pa.binary(),
    "after": pa.binary(),
    "phrase_ends": pa.list_(pa.int32()),
    "triggers": pa.list_(pa.int64()),
}
_RESULT_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>, kept binary"
_PARSE_CHUNK_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, bucket_limit: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, the maximal removed ``spans`` (``start`` and ``end`` as UTF-8 byte
    offsets) and the ``kept`` bytes, which may begin or end mid-character. All occurrences are removed, including the
    first. Occurrences may overlap or be in the same document, but never cross document boundaries. ``bucket_limit``
    is the maximum number of contexts per phrase to sort in one task and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Ids are not used for matching, so
    they may be null or duplicated; duplicate rows count as repeats. Texts are never truncated. An empty input returns
    an empty result.
    """
    parser = PrefixFreeParser(length)
    texts_df = texts(docs, content_hash())
    with workspace(docs.sparkSession) as materialize:
        contexts = materialize(_build_contexts(texts_df, parser))
        bucket_sizes = contexts.groupBy("bucket").count()
        skewed_buckets = broadcast_if_small(
            bucket_sizes.filter(F.col("count") > bucket_limit).select("bucket")
        )
        depths = _match_by_partition_sort(
            contexts.join(skewed_buckets, "bucket", "left_anti"), parser
        )
        depths = depths.unionByName(
            _match_by_fingerprint(
                contexts.join(skewed_buckets, "bucket", "left_semi"), length
            )
        )
        depths = depths.unionByName(_match_within_text(contexts, length))
        repeat_spans = depths.withColumn("at", F.explode("triggers")).selectExpr(
            "address", "at - greatest AS start", f"at - least + {length} AS end"
        )
        repeat_spans = repeat_spans.unionByName(_find_duplicate_texts(texts_df, length))
        spans_by_text = repeat_spans.groupBy("address").agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
        spans = storage.materialize(
            spans_by_text.selectExpr(
                "address", "spans.start AS starts", "spans.end AS ends"
            )
        )
    span_cols = [F.coalesce(name, F.array()).alias(name) for name in ("starts", "ends")]
    return (
        texts_df.join(spans, "address", "left")
        .select("doc_id", "text", *span_cols)
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_duplicate_texts(texts_df: DataFrame, length: int) -> DataFrame:
    """Return a full-text span for each duplicated text of at least ``length`` bytes, as duplicates are parsed once."""
    text_counts = texts_df.groupBy(
        "address", F.octet_length("text").alias("end")
    ).count()
    return text_counts.filter(f"count > 1 AND end >= {length}").selectExpr(
        "address", "0 AS start", "end"
    )


def _build_contexts(texts_df: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    def extract_phrase_keys(batches: Batches) -> KeyLists:
        for chunk in chunk_batches(batches, _PARSE_CHUNK_BYTES):
            yield chunk["owner"].to_numpy(), *parser.parse(chunk["text"])[2:]

    hashed_df = texts_df.withColumn("owner", F.xxhash64("text"))
    repeated_keys = find_repeated_keys(
        hashed_df.select("owner", "text"), extract_phrase_keys
    )
    annotated_df = join_lookup(
        hashed_df,
        repeated_keys.groupBy("owner").agg(F.collect_set("position").alias("repeated")),
        ["owner"],
    )
    deduplicated_df = annotated_df.drop("doc_id", "owner").dropDuplicates(["address"])
    return deduplicated_df.mapInArrow(
        partial(_extract_contexts, parser), _CONTEXT_SCHEMA
    )


def _extract_contexts(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Extract each text's distinct contexts, skipping those where every long substring contains a unique phrase."""
    for chunk in chunk_batches(batches, _PARSE_CHUNK_BYTES):
        all_starts, all_ends, buckets, offsets = parser.parse(chunk["text"])
        repeat_positions, repeat_offsets = from_list_array(chunk["repeated"])
        contexts = {}
        for row, (first, last) in enumerate(pairwise(offsets)):
            text_hash = chunk["address"][row].as_py()
            text = chunk["text"][row].as_buffer().to_pybytes()
            starts = all_starts[first:last]
            ends = all_ends[first:last]
            unique_cumsum = counts_to_offsets(
                ~np.isin(
                    np.arange(last - first),
                    repeat_positions[repeat_offsets[row] : repeat_offsets[row + 1]],
                )
            )
            context_starts = np.append(0, starts + 1)[:-1]
            first_window_stops = np.searchsorted(
                ends, context_starts + parser.length, "right"
            )
            last_window_stops = np.searchsorted(ends, starts + parser.length, "right")
            is_candidate = (unique_cumsum[first_window_stops] == unique_cumsum[:-1]) & (
                context_starts + parser.length <= len(text)
            )
            for phrase_idx in np.flatnonzero(is_candidate).tolist():
                trigger_pos = int(starts[phrase_idx])
                before = text[context_starts[phrase_idx] : trigger_pos]
                after = text[trigger_pos : trigger_pos + parser.length]
                if (key := (text_hash, before, after)) not in contexts:
                    phrase_ends = (
                        ends[phrase_idx : last_window_stops[phrase_idx]] - trigger_pos
                    ).tolist()
                    contexts[key] = (
                        text_hash,
                        buckets[first + phrase_idx],
                        before,
                        after,
                        phrase_ends,
                        [],
                    )
                contexts[key][-1].append(trigger_pos)
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(contexts.values()), pa.struct(_CONTEXT_FIELDS))
        )


def _match_by_partition_sort(
    contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    def find_repeat_depths(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "bucket"):
            min_depths, max_depths = parser.repeated_depths(batch)
            columns = [batch["address"], batch["triggers"], min_depths, max_depths]
            yield pa.record_batch(
                columns, ["address", "triggers", "least", "greatest"]
            ).filter(max_depths >= 0)

    partitioned_df = contexts.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        find_repeat_depths,
        "address binary, triggers array<long>, least long, greatest long",
    )


def _match_by_fingerprint(contexts: DataFrame, length: int) -> DataFrame:
    """Explode contexts to one row per suffix, so skewed buckets can be matched with a regular aggregation and join."""
    suffixes = contexts.withColumn(
        "depth", F.expr(f"explode(sequence({length} - length(after), length(before)))")
    )
    prefix = F.expr(
        f"substring(concat(before, after), length(before) - depth + 1, {length})"
    )
    hash_cols = [
        F.xxhash64(F.lit(name), prefix).alias(name) for name in ("high", "low")
    ]
    fingerprints = suffixes.select("address", "triggers", "depth", *hash_cols)
    duplicates = fingerprints.groupBy("high", "low").count().filter("count > 1")
    matches = join_lookup(fingerprints, duplicates, ["high", "low"], "left_semi")
    return matches.groupBy("address", "triggers").agg(
        F.min("depth").alias("least"), F.max("depth").alias("greatest")
    )


def _match_within_text(contexts: DataFrame, length: int) -> DataFrame:
    repeated_df = contexts.filter("size(triggers) > 1")
    return repeated_df.selectExpr(
        "address",
        "triggers",
        f"{length} - length(after) AS least",
        "length(before) AS greatest",
    )


def _remove_spans(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in chunk_batches(batches):
        spans = [
            _merged(*bounds)
            for bounds in zip(chunk["starts"].to_pylist(), chunk["ends"].to_pylist())
        ]
        cleaned_texts = [
            b"".join(
                text[start:end]
                for (_, start), (end, _) in pairwise(
                    [(0, 0), *removed_spans, (None, None)]
                )
            )
            for text, removed_spans in zip(
                chunk["text"].cast(pa.binary()).to_pylist(), spans
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "spans": pa.array(spans, spans_type),
                "kept": cleaned_texts,
            }
        )


def _merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    intervals = []
    for start, end in zip(starts, ends):
        if intervals and start <= intervals[-1][1]:
            intervals[-1] = (intervals[-1][0], max(intervals[-1][1], end))
        else:
            intervals.append((start, end))
    return intervals
