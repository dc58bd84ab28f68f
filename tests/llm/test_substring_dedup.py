"""Tests for substring deduplication, compared with a brute-force substring count."""

import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    generate_text,
    reference_substring_dedup,
)
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.prefix_free import PrefixFreeParser
from weirhouse.llm.substring_dedup import remove_repeated_substrings


def collect_dedup_results(spark, rows, **options):
    results = remove_repeated_substrings(corpus(spark, rows), **options).collect()
    return to_multiset(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


def test_removes_400_byte_duplicate_and_keeps_399_byte_duplicate(spark):
    long_text = generate_text(1, 200)[:400]
    short_text = generate_text(2, 200)[:399]
    rows = [
        (1, f"<{long_text}>{short_text}!"),
        (2, f"[[{long_text}]"),
        (3, f"({short_text})"),
        (4, long_text[:200]),
        (5, long_text[200:]),
    ]
    assert collect_dedup_results(spark, rows) == to_multiset(
        [
            (1, ((1, 401),), f"<>{short_text}!".encode()),
            (2, ((2, 402),), b"[[]"),
            (3, (), f"({short_text})".encode()),
            (4, (), long_text[:200].encode()),
            (5, (), long_text[200:].encode()),
        ]
    )


def test_edge_case_and_periodic_texts_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 400),
        (2, "b" * 401),
        (3, "x" + "cd" * 100_000 + "y"),
        (4, "short"),
        (5, "short"),
    ]
    assert collect_dedup_results(spark, rows) == to_multiset(
        reference_substring_dedup(rows, 400)
    )


@pytest.mark.parametrize(
    ("length", "bucket_limit"), [(10, 1000), (23, 1000), (23, 3), (60, 1000), (60, 1)]
)
def test_overlapping_fragments_match_reference_in_sorted_and_oversized_buckets(
    spark, length, bucket_limit
):
    rng = random.Random(length)
    source_text = "".join(rng.choices("ab\0é", k=60 * length))

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.randrange(2 * length)
        ] + "a" * rng.choice([0, 0, 1, length - 3])

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(5))))
        for doc_id in range(60)
    ]
    assert collect_dedup_results(
        spark, rows, length=length, bucket_limit=bucket_limit
    ) == to_multiset(reference_substring_dedup(rows, length))


@pytest.mark.parametrize("text", [generate_text(3, 400), "a" * 500, "abc" * 200])
def test_phrases_are_prefix_free_and_every_window_contains_a_phrase(text):
    starts, ends, _, _ = PrefixFreeParser(50).parse(pa.array([text]))
    phrases = {text[start:end] for start, end in zip(starts, ends)}
    assert not any(
        phrase != other and other.startswith(phrase)
        for phrase in phrases
        for other in phrases
    )
    assert all(
        ((starts >= offset) & (ends <= offset + 50)).any()
        for offset in range(len(text) - 49)
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_dedup_results(spark, [])


def test_repeated_substrings_query_matches_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(deduplicated) + n_removed_bytes,
            n_removed_bytes,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in reference_substring_dedup(rows, 400)
        for n_removed_bytes in [sum(end - start for start, end in spans)]
    ]
    assert any(row[2] for row in expected)
    assert to_multiset(queries.repeated_substrings(spark, small_dir)) == to_multiset(
        expected
    )
