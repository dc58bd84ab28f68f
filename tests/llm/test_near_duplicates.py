"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    to_multiset,
    corpus,
    reference_jaccard_components,
    make_edge_case_rows,
    generate_text,
    reference_shingles,
)
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.near_duplicates import (
    drop_near_duplicates,
    count_similar_documents,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from weirhouse.llm.prefix_join import JaccardThreshold, PrefixIndex


def collect_duplicate_groups(spark, rows, **options):
    return to_multiset(
        find_near_duplicate_groups(corpus(spark, rows), **options).select(
            "doc_id", "n_shingles", "component_id"
        )
    )


def make_near_threshold_duplicates(seed):
    rng, rows = random.Random(seed), []
    for doc_id in range(240):
        tokens = generate_text(doc_id % 2, 80).split()
        for position in rng.sample(range(4, 76, 3), 2):
            tokens[position] = f"edit{rng.randrange(12)}"
        rows.append((doc_id, " ".join(tokens[: rng.choice([80, 70, 60, 50])])))
    return rows


def meets_jaccard_threshold(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))


def test_grouping_handles_threshold_boundary_short_texts_transitivity_and_edge_cases(
    spark,
):
    def make_text(start, stop):
        return " ".join(f"w{i}" for i in range(start, stop))

    rows = [
        (1, make_text(0, 104)),
        (2, make_text(0, 79)),
        (3, make_text(200, 304)),
        (4, make_text(200, 278)),
    ]
    rows += [
        (5, "Two Words"),
        (6, "two\nwords"),
        (7, "two words more"),
        (None, "TWO WORDS"),
        (8, "É"),
        (9, "é"),
    ]
    rows += [
        (10 + step, make_text(400 + 10 * step, 500 + 10 * step)) for step in range(12)
    ]
    expected = reference_jaccard_components(rows + make_edge_case_rows())
    assert [row[2] for row in expected[:22]] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        5,
        8,
        9,
        *[10] * 12,
    ]
    assert collect_duplicate_groups(spark, rows + make_edge_case_rows()) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("width", "percent", "block_texts"), [(5, 75, 3), (2, 88, 8)])
def test_groups_near_threshold_duplicates_across_blocks(
    spark, width, percent, block_texts
):
    rows = make_near_threshold_duplicates(seed=width)
    expected = reference_jaccard_components(rows, width, percent)
    assert 2 < len({row[2] for row in expected}) < 200
    assert collect_duplicate_groups(
        spark, rows, words=width, percent=percent, block_texts=block_texts, counters=1
    ) == to_multiset(expected)


def test_returns_each_similar_pair_exactly_once(spark):
    rows = make_near_threshold_duplicates(seed=1)
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    shingle_sets = sorted(
        (doc_id, reference_shingles(text)) for text, doc_id in min_id_by_text.items()
    )
    expected = [
        (left_id, right_id, len(a & b), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(a, b)
    ]
    pairs_df, membership_df = find_similar_pairs(
        corpus(spark, rows + make_edge_case_rows()), block_texts=16
    )
    assert len(shingle_sets) < len(rows) and len(expected) > 100
    assert to_multiset(
        pairs_df.select("left_id", "right_id", "common", "jaccard")
    ) == to_multiset(expected)
    assert to_multiset(membership_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, _ in rows + make_edge_case_rows()
    )
    assert (
        pairs_df.selectExpr("left_id", "left_address").subtract(membership_df).isEmpty()
    )


def test_counts_exact_and_near_duplicates_per_row(spark):
    rows = make_near_threshold_duplicates(seed=2) + make_edge_case_rows()
    shingle_sets = [reference_shingles(text) for _, text in rows]
    counts = [
        sum(meets_jaccard_threshold(a, b) for b in shingle_sets if b is not a)
        for a in shingle_sets
    ]
    expected = [(doc_id, count) for (doc_id, _), count in zip(rows, counts)]
    assert to_multiset(
        count_similar_documents(corpus(spark, rows), block_texts=16)
    ) == to_multiset(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=2, max_size=2),
    st.integers(1, 100),
)
def test_prefix_index_filters_have_no_false_negatives(sets, percent):
    small, large = sorted(sets, key=len)
    offsets = np.array([0, len(small), len(small) + len(large)])
    index = PrefixIndex(
        np.array(sorted(small) + sorted(large)), offsets, JaccardThreshold(percent)
    )
    is_similar = 100 * len(small & large) >= percent * len(small | large)
    assert list(index.links(np.zeros(2), np.arange(2))) == [(1, 0)] * is_similar


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 100)
    docs = corpus(
        spark,
        [
            (2, text),
            (2, text),
            (3, f"{text} more"),
            (None, text),
            (4, None),
            (5, ""),
            (None, "alone"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(2, text), (4, None), (5, ""), (None, "alone")]
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_duplicate_groups(spark, [])
    assert all(
        df.isEmpty()
        for df in (
            count_similar_documents(corpus(spark, [])),
            *find_similar_pairs(corpus(spark, [])),
        )
    )


def test_near_duplicate_components_query_matches_reference(spark, small_dir):
    expected = reference_jaccard_components(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert to_multiset(
        queries.near_duplicate_components(spark, small_dir)
    ) == to_multiset(expected)
