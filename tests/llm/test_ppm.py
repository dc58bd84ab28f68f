"""Tests for PPM language model scoring, compared with a byte-level trie reference implementation."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    corpus,
    ascii_lower,
    make_edge_case_rows,
    reference_ppm_scores,
    words,
)
from tests.support import assert_same_rows
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.ppm import score_texts

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def expected_scores(
    rows: list[tuple], training_texts: list[str | None], order: int
) -> list[tuple]:
    def tokenize(text):
        return [*words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total, results = counts.total(), []
    for (doc_id, text), score in zip(
        rows, reference_ppm_scores(training_texts, [text for _, text in rows], order)
    ):
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        results.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                base_score,
                score,
            )
        )
    return results


def test_escapes_and_exclusions_match_hand_computed_score(spark):
    scores_df = score_texts(
        corpus(spark, [(1, "aab"), (2, "B")]), F.col("doc_id") == 1, order=1
    )
    # "b" escapes from the start context, which has seen only "a". With "a" excluded, the order-0 context
    # has one count each for "b" and the end marker, plus an escape count of two.
    assert scores_df.filter("doc_id = 2").first().score == pytest.approx(
        math.log10(1 / 2 * 1 / 4 * 1 / 2)
    )


@pytest.mark.parametrize(("order", "broadcast_keys"), [(0, 0), (6, 200)])
def test_edge_cases_match_reference_with_and_without_broadcast(
    spark, order, broadcast_keys
):
    rows = make_edge_case_rows()
    scores_df = score_texts(
        corpus(spark, rows), F.col("doc_id").between(900, 903), order, broadcast_keys
    )
    training_texts = [text for doc_id, text in rows if doc_id in range(900, 904)]
    assert_same_rows(
        scores_df.select(*COLUMNS), expected_scores(rows, training_texts, order)
    )


@pytest.mark.parametrize("rows", [[], [(1, "ab")]])
def test_untrained_model_scores_eight_bits_per_byte(spark, rows):
    scores_df = score_texts(corpus(spark, rows), F.lit(None), order=1)
    assert_same_rows(
        scores_df.select("bits_per_byte", "base_score"), [(8.0, 0.0)] * len(rows)
    )


def test_language_model_scores_query_matches_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores_df = queries.language_model_scores(spark, small_dir)
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    assert_same_rows(
        scores_df.select(*COLUMNS), expected_scores(rows, training_texts, order=4)
    )
    assert {
        row.doc_id for row in scores_df.filter("held_out").collect()
    } == held_out_ids
