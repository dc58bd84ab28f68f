"""Tests for source mixing: hand-computed targets and sampling properties."""

from collections import defaultdict

import pytest

from tests.llm.support import to_multiset, corpus, make_edge_case_rows, words
from weirhouse.llm import queries
from weirhouse.llm.mixing import MixtureConfig, allocate_copies, mix_corpus

SCHEMA = "doc_id long, text string, source string"


def group_by_source(allocation_df) -> dict[str | None, list]:
    rows_by_source = defaultdict(list)
    for row in allocation_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_near_target(rows: list) -> None:
    assert rows[0].source_size == sum(row.size for row in rows)
    abs_error = abs(sum(row.size * row.copies for row in rows) - rows[0].target)
    assert abs_error <= max(row.size for row in rows) / 2 + 1e-6
    assert all(0 <= row.copies <= 2 for row in rows)


def test_redistributes_excess_budget_until_no_target_exceeds_its_cap(spark):
    doc_counts = {"B": 2, "a": 40, "b": 100, "é": 0, None: 58}
    rows = [
        (doc_id, "w " * 10, source)
        for source, count in doc_counts.items()
        for doc_id in range(count)
    ]
    rows_by_source = group_by_source(
        allocate_copies(
            corpus(spark, [*rows, (None, None, "é")], SCHEMA), MixtureConfig(budget=1.2)
        )
    )
    # The budget is 2,400 words: B is capped at 40, a at 800 and é at 0; b and null split the remaining 1,560 1:2.
    targets = {"B": 40, "a": 800, "b": 520, "é": 0, None: 1040}
    assert {
        source: group[0].target for source, group in rows_by_source.items()
    } == pytest.approx(targets)
    assert {
        source: sum(row.size * row.copies for row in group)
        for source, group in rows_by_source.items()
    } == targets


def test_document_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    rows = [(doc_id, "w " * (1, 8, 200)[doc_id % 3], "only") for doc_id in range(3000)]
    config = MixtureConfig(budget=(200 + 8 * 0.6 + 0.15) / 209, count_documents=True)
    totals = (
        allocate_copies(corpus(spark, rows, SCHEMA), config)
        .groupBy("size", "probability")
        .sum("copies")
        .collect()
    )
    probabilities, counts = zip(*(row[1:] for row in sorted(totals)))
    assert probabilities == pytest.approx((0.15, 0.6, 1))
    assert (
        sum(counts) == 1750
        and counts[2] == 1000
        and counts[:2] == pytest.approx((150, 600), abs=35)
    )


def test_mix_corpus_replicates_full_rows_regardless_of_input_order(spark):
    rows = [(*row, "long" if row[0] == -905 else None) for row in make_edge_case_rows()]
    docs = corpus(spark, rows, SCHEMA)
    rows_by_source = group_by_source(allocate_copies(docs))
    for group in rows_by_source.values():
        assert_near_target(group)
    mixed_df = mix_corpus(corpus(spark, rows[::-1], SCHEMA).repartition(3))
    assert mixed_df.columns == docs.columns
    expected = [
        (row.doc_id, row.size)
        for group in rows_by_source.values()
        for row in group
        for _ in range(row.copies)
    ]
    assert to_multiset(
        (row.doc_id, len(words(row.text))) for row in mixed_df.collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert allocate_copies(corpus(spark, [], SCHEMA)).isEmpty()


def test_source_mixture_query_approximates_every_source_target(spark, sample_dir):
    rows_by_source = group_by_source(queries.source_mixture(spark, sample_dir))
    for rows in rows_by_source.values():
        assert_near_target(rows)
        assert all(row.taken == row.size * row.copies for row in rows)
    sizes, targets = zip(
        *(
            (rows[0].source_size, rows[0].target)
            for _, rows in sorted(rows_by_source.items())
        )
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    scale = max(target / weight for target, weight in zip(targets, weights))
    assert targets == pytest.approx(
        [min(2 * size, scale * weight) for size, weight in zip(sizes, weights)]
    )
