"""Heuristic quality filters based on repetition counts and tokenizer fertility under public vocabularies.

A tokenizer trained on ordinary text splits noise, all-caps text and markup into many short tokens, uses byte fallback
for unknown characters, and produces few distinct tokens for repetitive text. Typical values vary by language and
script, so each metric is checked against outlier bounds computed from documents in the same language and script.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.functions.sql import to_ddl
from weirhouse.llm.arrays import (
    Batches,
    chunk_batches,
    dictionary_encode_words,
    is_duplicated,
    sum_lists,
    hash_ngrams,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    splitmix64,
    split_by_size,
    get_utf8_buffers,
)
from weirhouse.llm.corpus import texts, workspace
from weirhouse.llm.vocabularies import Vocabulary, WordEncoder
from weirhouse.operators.joins import broadcast_if_small, join_lookup

_SYMBOLS = b"#*$%&|<>"
# Unicode scripts that get their own outlier bounds.
_SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")
_WORD_DEDUP_CHUNK_BYTES = 4 << 20
_ENCODE_CHUNK_SIZE = 1 << 11
_COUNT_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A metric's bounds lie ``fence`` interquartile ranges beyond the quartiles for the document's language and script,
    and at least the metric's tolerance from the median. A language with fewer than ``min_peers`` documents passing the
    base checks falls back to its script's bounds; a script with fewer has no bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    chars_per_token_tolerance: float = 0.25
    fallback_share_tolerance: float = 0.05
    token_entropy_tolerance: float = 1.5
    min_peers: int = 10


def apply_rules(
    docs: DataFrame,
    vocabularies: Sequence[str | Path],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics for each document and check them against ``rules``. The ``lang`` column is optional.

    Returns one row per input row, with ``doc_id``, the dominant ``script`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words covered by a repeated trigram); ``base_failed`` if too short or too repetitive.
    - ``chars_per_token``, ``fallback_share`` and ``token_entropy`` (bits), averaged over the tokenizer files in
      ``vocabularies``; null if the document has no words.
    - ``kept`` and, for rejected documents, the ``reason``: ``base`` or the name of an out-of-bounds metric.

    Null text is treated as empty and fails as too short. A null language forms its own group. Null and duplicate ids
    are allowed, and duplicate rows each count towards the bounds. Texts are never truncated. Empty input gives empty
    output.
    """
    if not vocabularies:
        raise ValueError("At least one vocabulary is needed")
    language = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    fields = to_ddl(
        dict.fromkeys(_COUNT_COLUMNS, "long") | dict.fromkeys(_METRIC_COLUMNS, "double")
    )
    compute_metrics = partial(
        _compute_metrics, [Vocabulary.read(path) for path in vocabularies]
    )
    metrics_df = texts(docs, language).mapInArrow(
        compute_metrics, f"doc_id long, lang string, script string, {fields}"
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    reason = """CASE WHEN base_failed THEN 'base'
        WHEN fallback_share > bands.fallback_share.high THEN 'fallback_share'
        WHEN token_entropy < bands.token_entropy.low THEN 'token_entropy'
        WHEN chars_per_token NOT BETWEEN bands.chars_per_token.low AND bands.chars_per_token.high
        THEN 'chars_per_token' END"""
    with workspace(docs.sparkSession) as materialize:
        metrics_df = materialize(
            metrics_df.withColumn("base_failed", F.expr(base_failed))
        )
        result_df = metrics_df
        for bounds_column, keys in (
            ("of_language", ["lang", "script"]),
            ("of_script", ["script"]),
        ):
            result_df = join_lookup(
                result_df,
                _compute_iqr_bounds(metrics_df, keys, bounds_column, rules),
                keys,
                "left",
            )
        result_df = result_df.withColumn(
            "bands", F.coalesce("of_language", "of_script")
        ).withColumn("reason", F.expr(reason))
        columns = [
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            "reason IS NULL AS kept",
            "reason",
            "script",
            *_METRIC_COLUMNS,
        ]
        return storage.materialize(result_df.selectExpr(*columns))


def _compute_iqr_bounds(
    metrics_df: DataFrame, keys: list[str], bounds_column: str, rules: QualityRules
) -> DataFrame:
    """Compute the outlier bounds of each metric, grouped by ``keys``.

    Metrics are rounded to limit their cardinality, so each task shuffles only a small histogram per group.
    """

    def build_bounds(metric: str) -> Column:
        quartiles = F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
        margin = rules.fence * (quartiles[2] - quartiles[0])
        tolerance = getattr(rules, f"{metric}_tolerance")
        low = F.least(quartiles[0] - margin, quartiles[1] - tolerance)
        high = F.greatest(quartiles[2] + margin, quartiles[1] + tolerance)
        return F.struct(low.alias("low"), high.alias("high")).alias(metric)

    bounds = F.struct(*map(build_bounds, _METRIC_COLUMNS)).alias(bounds_column)
    bounds_df = (
        metrics_df.filter("NOT base_failed")
        .groupBy(*keys)
        .agg(bounds, F.count("*").alias("peers"))
    )
    return broadcast_if_small(
        bounds_df.filter(F.col("peers") >= rules.min_peers).drop("peers")
    )


def _compute_metrics(vocabularies: list[Vocabulary], batches: Batches) -> Batches:
    """Yield per-document counts and metrics, analyzing and tokenizing each distinct word only once per chunk."""
    encoders = [vocabulary.encoder() for vocabulary in vocabularies]
    for chunk in chunk_batches(batches, _WORD_DEDUP_CHUNK_BYTES):
        distinct_words, all_word_ids, all_offsets = dictionary_encode_words(
            chunk["text"]
        )
        data, byte_offsets = get_utf8_buffers(distinct_words)
        lengths = pc.utf8_length(distinct_words).to_numpy()
        script_ids = _detect_scripts(distinct_words)
        symbol_counts = sum_lists(
            np.isin(np.arange(256), list(_SYMBOLS))[data], byte_offsets
        )
        encodings = [
            (encoder, *_tokenize_words(distinct_words, encoder)) for encoder in encoders
        ]
        for start, stop in split_by_size(np.diff(all_offsets), _COUNT_CHUNK_SIZE):
            rows, offsets = (
                chunk.slice(start, stop - start),
                all_offsets[start : stop + 1] - all_offsets[start],
            )
            word_ids = all_word_ids[all_offsets[start] : all_offsets[stop]]
            script_counts = np.zeros((rows.num_rows, len(_SCRIPTS) + 1), np.int64)
            np.add.at(
                script_counts.ravel(),
                get_parent_indices(offsets) * script_counts.shape[1]
                + script_ids[word_ids],
                1,
            )
            script = pa.array(["Other", *_SCRIPTS]).take(script_counts.argmax(axis=1))
            char_counts = sum_lists(lengths[word_ids], offsets)
            counts = [
                np.diff(offsets),
                char_counts,
                sum_lists(symbol_counts[word_ids], offsets),
            ]
            counts += [
                _count_duplicate_lines(rows["text"]),
                _count_repeated_words(word_ids, offsets),
            ]
            metrics = np.mean(
                [
                    _compute_fertility(word_ids, offsets, char_counts, *encoding)
                    for encoding in encodings
                ],
                axis=0,
            )
            metrics = [pa.array(metric, mask=char_counts == 0) for metric in metrics]
            columns = [rows["doc_id"], rows["lang"], script, *counts, *metrics]
            yield pa.record_batch(
                columns, ["doc_id", "lang", "script", *_COUNT_COLUMNS, *_METRIC_COLUMNS]
            )


def _detect_scripts(words: pa.Array) -> np.ndarray:
    """Return the 1-based index of the first script in ``_SCRIPTS`` that occurs in each word, or 0 if none does."""
    script_ids = np.zeros(len(words), np.int64)
    unmatched = np.arange(len(words))
    for script_id, name in enumerate(_SCRIPTS, start=1):
        is_match = pc.match_substring_regex(
            words.take(unmatched), rf"\p{{{name}}}"
        ).to_numpy(zero_copy_only=False)
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    return script_ids


def _count_duplicate_lines(column: pa.Array) -> np.ndarray:
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in column.cast(pa.binary()).to_pylist()
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    trigrams, trigram_offsets = hash_ngrams(
        splitmix64(get_parent_indices(offsets) << 32 | word_ids), offsets, 3
    )
    starts = concat_ranges(offsets[:-1], np.diff(trigram_offsets))[
        is_duplicated(trigrams)
    ]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return sum_lists(covered, offsets)


def _tokenize_words(
    words: pa.Array, encoder: WordEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's tokens, with offsets. Words too long to encode at once are split and encoded in parts."""
    parts, chunk_size = (
        pc.replace_substring(words, "▁", "_").to_pylist(),
        _ENCODE_CHUNK_SIZE,
    )
    lengths = pc.utf8_length(words).to_numpy()
    parts_per_word = -(-lengths // chunk_size)
    if parts_per_word.sum() > len(parts):
        parts = [
            word[i : i + chunk_size]
            for word in parts
            for i in range(0, len(word), chunk_size)
        ]
        lengths = np.fromiter(map(len, parts), np.int64)
    encoded = [
        _encode_words(parts[start:stop], encoder)
        for start, stop in split_by_size(lengths, chunk_size)
    ]
    tokens, counts = map(np.concatenate, zip((np.empty(0, np.int32),) * 2, *encoded))
    return tokens, counts_to_offsets(counts)[counts_to_offsets(parts_per_word)]


def _encode_words(
    words: list[str], encoder: WordEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens and the token count of each word.

    Uses a single encoder call, falling back to one call per word if unusual whitespace makes word boundaries ambiguous.
    """
    tokens = encoder.encode(" ".join(words)).astype(np.int32)
    starts = np.flatnonzero(encoder.starts_word[tokens])
    if len(starts) == len(words):
        return tokens, np.diff(starts, append=len(tokens))
    word_tokens = [encoder.encode(word).astype(np.int32) for word in words]
    return np.concatenate(word_tokens), np.array(list(map(len, word_tokens)))


def _compute_fertility(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    char_counts: np.ndarray,
    encoder: WordEncoder,
    word_tokens: np.ndarray,
    word_offsets: np.ndarray,
) -> list[np.ndarray]:
    """Return each document's characters per token, fraction of fallback tokens, and token entropy."""
    tokens_per_word = word_offsets[word_ids + 1] - word_offsets[word_ids]
    tokens = word_tokens[concat_ranges(word_offsets[word_ids], tokens_per_word)]
    token_offsets = counts_to_offsets(tokens_per_word)[offsets]
    num_tokens = np.maximum(np.diff(token_offsets), 1)
    vocab_size = len(encoder.is_fallback)
    doc_token_keys, counts = np.unique(
        get_parent_indices(token_offsets) * vocab_size + tokens, return_counts=True
    )
    entropy = (
        np.log2(num_tokens)
        - np.bincount(
            doc_token_keys // vocab_size, counts * np.log2(counts), len(num_tokens)
        )
        / num_tokens
    )
    return [
        char_counts / num_tokens,
        sum_lists(encoder.is_fallback[tokens], token_offsets) / num_tokens,
        entropy,
    ]
