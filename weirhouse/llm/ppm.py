"""Language-model scoring with prediction by partial matching (Cleary and Witten, 1984) and a word unigram baseline.

The model is a trie of byte contexts, stored as one table per depth and counted over all training texts. It is never
collected to a single machine: the probability of each n-gram in the corpus is computed by joining each depth to its
parent depth. A node has at most 256 children and 256 symbols, so these joins have no hot keys. A text's score is the
sum of its n-grams' log probabilities. The most frequent keys are looked up in a size-bounded broadcast table, and the
rest are resolved with a join.

N-grams and words share one key column: an n-gram key is its bytes packed into an integer, and a word key is a negative
62-bit fingerprint.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.llm.arrays import (
    Batches,
    chunk_batches,
    sliding_uint64,
    sum_lists,
    find_run_offsets,
    split_words,
    to_list_array,
    get_utf8_buffers,
)
from weirhouse.llm.corpus import Store, texts, workspace

_ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads contexts at the start of a text and serves as the end-of-text symbol.
_BOUNDARY_BYTE = 0xFF
_END_OF_WORDS = -1
_MAX_ORDER = 6
_COUNT_BUFFER_SIZE = 1_500_000
_PARTIAL_SCORES_SCHEMA = "doc_id long, trained boolean, n_bytes long, n_tokens long, n_known long, words double, grams double"


def score_texts(
    docs: DataFrame, training: Column, order: int = 4, broadcast_keys: int = 500_000
) -> DataFrame:
    """Train on the documents where ``training`` is true and score all documents. Texts are ASCII-lowercased first.

    Returns one row per input row with ``doc_id``, ``trained`` and:

    - ``score``: the log10 probability of the text's bytes and end symbol under PPM with contexts of up to ``order``
      bytes, escape method C and full exclusion. ``bits_per_byte`` is that code length divided by ``n_bytes`` + 1.
    - ``base_score``: the log10 probability of the text's ``n_tokens`` tokens (its words plus an end token) under a
      unigram model with add-one smoothing, fitted on ``train_tokens`` tokens. ``n_known`` is the number of the text's
      tokens that were seen in training.

    ``broadcast_keys`` limits the size of the broadcast table and does not affect the result. A null text is treated as
    empty, so only its end symbol is scored. A null in ``training`` is treated as false; with no training rows, all
    bytes are equally likely. Ids may be null or duplicated, and each duplicate row counts in training. Texts are never
    truncated. Empty input returns an empty DataFrame.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")
    texts_df = texts(docs, F.coalesce(training, F.lit(False)).alias("trained"))
    with workspace(docs.sparkSession) as store:
        partial_counts = texts_df.drop("doc_id").mapInArrow(
            partial(_count_keys, order), "key long, count long, uses long"
        )
        counts = store(
            partial_counts.groupBy("key").agg(
                F.sum("count").alias("count"), F.sum("uses").alias("uses")
            )
        )
        word_counts = counts.where("key < 0")
        ngram_counts = counts.where("key >= 0")
        train_tokens, vocab_size = word_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
        ).first()

        key_scores = store(_log_probabilities(ngram_counts, order, store))
        key_scores = key_scores.unionByName(
            word_counts.selectExpr("key", "uses", "log10(count + 1) AS value")
        )
        min_frequency = _find_frequency_threshold(counts, broadcast_keys)
        frequent_table = (
            key_scores.where(F.col("uses") >= min_frequency)
            .select("key", "value")
            .toArrow()
        )
        score_fn = partial(
            _score_frequent_keys,
            order,
            frequent_table["key"].to_numpy(),
            frequent_table["value"].to_numpy(),
        )
        partial_scores = texts_df.mapInArrow(
            score_fn,
            f"{_PARTIAL_SCORES_SCHEMA}, rare_words array<long>, rare_grams array<long>",
        )
        partial_scores = store(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )

        rare_keys = partial_scores.select(
            "row", F.explode(F.concat("rare_words", "rare_grams")).alias("key")
        )
        rare_scores = (
            rare_keys.join(key_scores.where(F.col("uses") < min_frequency), "key")
            .groupBy("row")
            .agg(
                F.expr("count_if(key < 0 AND value > 0) AS more_known"),
                F.expr("sum(if(key < 0, value, 0)) AS more_words"),
                F.expr("sum(if(key < 0, 0, value)) AS more_grams"),
            )
        )
        scores = partial_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "trained",
            "n_tokens",
            "n_known + coalesce(more_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"words + coalesce(more_words, 0) - n_tokens * log10({train_tokens + vocab_size + 1}) AS base_score",
            "grams + coalesce(more_grams, 0) AS score",
            "n_bytes",
        )
        return storage.materialize(
            scores.withColumn(
                "bits_per_byte", F.expr("-score * log2(10) / (n_bytes + 1)")
            )
        )


def _log_probabilities(ngram_counts: DataFrame, order: int, store: Store) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte given its context, as ``value``.

    The trie is processed top-down, with ``fallback`` holding a symbol's log probability after an escape from the
    current depth. A context's symbols are a subset of its parent's, so exclusion only requires subtracting their counts
    from the parent's totals.
    """
    context_window = Window.partitionBy(F.shiftright("key", 8))
    is_seen = F.col("count") > 0
    context_totals = {
        "total": F.sum("count").over(context_window),
        "symbols": F.count_if(is_seen).over(context_window),
    }
    levels = [ngram_counts]
    for depth in reversed(range(order)):
        levels.insert(
            0,
            store(
                levels[0]
                .groupBy(_truncate_context(depth).alias("key"))
                .agg(F.sum("count").alias("count"))
            ),
        )

    nodes = (
        levels[0]
        .withColumns(context_totals)
        .withColumn("fallback", -F.log10(_ALPHABET_SIZE - F.col("symbols")))
    )
    for depth, level in enumerate(levels[1:]):
        parents = nodes.select(
            F.struct("key", "count", "total", "symbols", "fallback").alias("parent")
        )
        nodes = level.join(parents, _truncate_context(depth) == F.col("parent.key"))
        nodes = nodes.withColumns(
            context_totals
            | {
                "excluded": F.sum(is_seen.cast("int") * F.col("parent.count")).over(
                    context_window
                )
            }
        )
        remaining_totals = F.expr("parent.total - excluded"), F.expr(
            "parent.symbols - symbols"
        )
        nodes = nodes.withColumn(
            "fallback",
            _symbol_log_probability(
                F.col("parent.count"), *remaining_totals, F.col("parent.fallback")
            ),
        )
    log_prob = _symbol_log_probability(
        *map(F.col, ("count", "total", "symbols", "fallback"))
    )
    return nodes.select("key", "uses", log_prob.alias("value"))


def _truncate_context(depth: int) -> Column:
    """Truncate the key to its symbol and the last ``depth`` bytes of its context."""
    return F.col("key").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _symbol_log_probability(
    count: Column, total: Column, num_symbols: Column, fallback: Column
) -> Column:
    """Return a symbol's log10 probability under escape method C.

    The escape count is the number of distinct symbols in the context. An empty context is skipped at no cost.
    """
    escape_term = F.log10(F.greatest(num_symbols, F.lit(1))) + fallback
    return F.when(count > 0, F.log10(count)).otherwise(escape_term) - F.log10(
        F.greatest(total + num_symbols, F.lit(1))
    )


def _find_frequency_threshold(counts: DataFrame, max_keys: int) -> int:
    """Return the smallest power of two such that at most ``max_keys`` keys occur at least that many times."""
    num_keys = 0
    for bit_length, count in sorted(
        counts.groupBy(F.length(F.bin("uses"))).count().collect(), reverse=True
    ):
        num_keys += count
        if num_keys > max_keys:
            return 1 << bit_length
    return 1


def _ngram_keys(lowercased: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_utf8_buffers(lowercased)
    symbols = np.concatenate(
        [np.zeros(7, np.uint8), np.insert(data, offsets[1:], _BOUNDARY_BYTE)]
    )
    offsets = offsets + np.arange(len(offsets))
    keys = sliding_uint64(symbols, ">i8")[: offsets[-1]].astype(np.int64)
    for position in range(order):
        keys[offsets[:-1][np.diff(offsets) > position] + position] |= -1 << 8 * (
            position + 1
        )
    keys &= (1 << 8 * (order + 1)) - 1
    return keys, offsets


def _word_keys(lowercased: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(lowercased)
    keys = ~(words.hashes() >> 2).view(np.int64)
    return np.insert(keys, words.offsets[1:], _END_OF_WORDS), words.offsets + np.arange(
        len(words.offsets)
    )


def _count_keys(order: int, batches: Batches) -> Batches:
    """Pre-aggregate key counts within a task using a bounded buffer. A buffered key's low bit flags training data."""

    def merge_counts(partial_counts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, frequencies = map(np.concatenate, zip(*partial_counts))
        sort_order = np.argsort(keys, kind="stable")
        run_offsets = find_run_offsets(keys[sort_order])
        return keys[sort_order[run_offsets[:-1]]], sum_lists(
            frequencies[sort_order], run_offsets
        )

    def to_record_batch(
        flagged_keys: np.ndarray, frequencies: np.ndarray
    ) -> pa.RecordBatch:
        run_offsets = find_run_offsets(flagged_keys >> 1)
        columns = [
            flagged_keys[run_offsets[:-1]] >> 1,
            sum_lists(frequencies * (flagged_keys & 1), run_offsets),
            sum_lists(frequencies, run_offsets),
        ]
        return pa.record_batch(columns, ["key", "count", "uses"])

    partial_counts = []
    for chunk in chunk_batches(batches):
        lowercased = pc.ascii_lower(chunk["text"])
        is_training = chunk["trained"].to_numpy(zero_copy_only=False)
        for keys, offsets in (_ngram_keys(lowercased, order), _word_keys(lowercased)):
            partial_counts.append(
                np.unique(
                    keys << 1 | np.repeat(is_training, np.diff(offsets)),
                    return_counts=True,
                )
            )
        if sum(len(keys) for keys, _ in partial_counts) > _COUNT_BUFFER_SIZE:
            partial_counts = [merge_counts(partial_counts)]
            if 3 * len(partial_counts[0][0]) > 2 * _COUNT_BUFFER_SIZE:
                yield to_record_batch(*partial_counts.pop())
    if partial_counts:
        yield to_record_batch(*merge_counts(partial_counts))


def _score_frequent_keys(
    order: int, frequent_keys: np.ndarray, frequent_values: np.ndarray, batches: Batches
) -> Batches:
    """Sum the values of each text's frequent keys, and list its rare keys for a later join."""
    key_index = pd.Index(frequent_keys)
    values = np.append(frequent_values, 0.0)

    def look_up(keys: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        positions = key_index.get_indexer(keys)
        missing = np.flatnonzero(positions < 0)
        return values[positions], to_list_array(
            keys[missing], np.searchsorted(missing, offsets)
        )

    for chunk in chunk_batches(batches):
        lowercased = pc.ascii_lower(chunk["text"])
        (word_keys, word_offsets), (ngram_keys, ngram_offsets) = _word_keys(
            lowercased
        ), _ngram_keys(lowercased, order)
        word_values, rare_words = look_up(word_keys, word_offsets)
        ngram_values, rare_ngrams = look_up(ngram_keys, ngram_offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "trained": chunk["trained"],
                "n_bytes": np.diff(ngram_offsets) - 1,
                "n_tokens": np.diff(word_offsets),
                "n_known": sum_lists(word_values > 0, word_offsets),
                "words": sum_lists(word_values, word_offsets, np.float64),
                "grams": sum_lists(ngram_values, ngram_offsets, np.float64),
                "rare_words": rare_words,
                "rare_grams": rare_ngrams,
            }
        )
