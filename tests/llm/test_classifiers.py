"""Tests for the quality and toxicity classifiers and their shared training code. Toxic and junk texts are synthetic."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import corpus, make_edge_case_rows, generate_text
from tests.support import make_df
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table, get_training_labels
from weirhouse.llm.quality_classifier import QualityModel, log_count_ratios
from weirhouse.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from weirhouse.llm.toxicity import Sentences, ToxicityModel
from weirhouse.llm.training import SampleLimits, fit_linear_svm, collect_labelled_sample


def make_labelled_corpus(spark, examples: list[tuple[str | None, int | None]]):
    docs = corpus(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    return docs, make_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        "doc_id long, label int",
    )


def test_svm_finds_max_margin_or_raises_if_not_converged():
    examples = [
        (slice(None), np.array(point))
        for point in ([2.0, 0.0], [5.0, -3.0], [0.0, 4.0], [-7.0, 1.0])
    ]
    labels = np.array([True, True, False, False])
    assert fit_linear_svm(
        examples, labels, 2, cost=100, tolerance=1e-9
    ) == pytest.approx([0.5, -0.25])
    with pytest.raises(ArithmeticError):
        fit_linear_svm(examples, labels, 2, cost=100, max_passes=1)


def test_labelled_sample_respects_limits_and_ignores_nulls_and_duplicates(spark):
    docs = corpus(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e" * 100)]
    )
    labels = make_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (5, 1)],
        "doc_id long, label int",
    )
    texts, is_positive = collect_labelled_sample(
        docs, labels, SampleLimits(text_bytes=50)
    )
    assert sorted(zip(texts.to_pylist(), is_positive)) == [("", False), ("a", True)]
    assert len(collect_labelled_sample(docs, labels, SampleLimits(rows=1))[0]) == 1


def test_training_labels_exclude_held_out_documents(spark):
    labels = get_training_labels(
        spark.range(50).selectExpr("id AS doc_id", "1 AS toxic"), "toxic"
    )
    assert [row.doc_id for row in labels.collect()] == [
        key for key in range(50) if zlib.crc32(b"%d" % key) % 5
    ]


def test_log_count_ratio_sign_matches_feature_class():
    feature_sets = [
        np.array(features) for features in ([0, 1], [0, 1, 3], [0, 2], [0, 2, 4])
    ]
    ratios = log_count_ratios(
        feature_sets, np.array([True, True, False, False]), width=5
    )
    assert ratios == pytest.approx([0, math.log(3), -math.log(3), 0, 0])


def test_subsequence_kernel_matches_brute_force():
    def subsequence_weights(word):
        padded, weights = f" {word} ".encode(), Counter()
        for indices in combinations(range(len(padded)), 3):
            if indices[-1] - indices[0] < 5:
                weights[bytes(padded[i] for i in indices)] += 0.7 ** (
                    indices[-1] - indices[0] - 2
                )
        return weights

    def kernel(a, b):
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        return (
            sum(weight * b[subsequence] for subsequence, weight in a.items())
            / (norm_product or 1)
        ) ** 4

    landmarks = ["idiot", "banana", "é"]
    query_words = ["idiot", "idxiot", "", "a", "nanana", "éé", "weir"]
    index = LandmarkIndex(pa.array(landmarks), SubsequenceKernel())
    expected = [
        [
            kernel(subsequence_weights(word), subsequence_weights(landmark))
            for landmark in landmarks
        ]
        for word in query_words
    ]
    assert index.similarities(pa.array(query_words)) == pytest.approx(
        np.array(expected)
    )
    features = index.similarities(index.words) @ index.whitening()
    assert features @ features.T == pytest.approx(index.similarities(index.words))


def test_evidence_accumulates_over_borderline_sentences_but_not_repeated_words_or_length():
    texts = [
        "hm",
        "hm hm HM",
        "hm. ok. hm",
        "hm. hm. hm",
        "hm. " * 500,
        "ok. " * 500,
        "",
    ]
    sentences = Sentences.of(pa.array(texts))
    word_scores = np.array(
        [word == "hm" for word in sentences.vocabulary.to_pylist()], float
    )
    assert sentences.evidence(word_scores, bias=-1.5) == pytest.approx(
        np.tanh([-0.5, -0.5, 0, 0.5, 0.5, -1.5, -1.5])
    )


def test_detects_obfuscated_insults_at_any_position(spark):
    insults = ["dimwit", "nitwit", "blockhead"]
    examples = [
        (f"{generate_text(seed, 4)} {insults[seed % 3]} {generate_text(-seed, 3)}.", 1)
        for seed in range(1, 121)
    ]
    examples += [(f"{generate_text(seed, 8)}.", 0) for seed in range(200, 500)]
    model = ToxicityModel.fit(*make_labelled_corpus(spark, examples))
    toxic = [
        "DIMWIT!",
        "ba d.i.m.w.i.t ko",
        "ba n i t w i t ko",
        "ba dimxwit",
        "blocckhead",
    ]
    toxic.append(f"{generate_text(1, 20_000)} nitwit")
    clean = ["", "ba block ko", "a dim light", "ko" * 500_000, generate_text(1, 20_000)]
    scores = (
        corpus(spark, list(enumerate(toxic + clean)))
        .select("text", model.score())
        .collect()
    )
    assert {text for text, score in scores if score >= 0.5} == set(toxic)


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    "examples",
    [
        [],
        [("a", 0), ("b", 0)],
        [(None, 1), ("", 0), ("x", None)],
        [("a b", 1), ("c", 0)],
    ],
)
def test_scores_all_edge_case_rows_with_degenerate_training_data(
    spark, model, examples
):
    score_col = model.fit(*make_labelled_corpus(spark, examples)).score()
    scores = [
        value
        for (value,) in corpus(spark, make_edge_case_rows()).select(score_col).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= value <= 1 for value in scores
    )
    assert examples != [("a", 0), ("b", 0)] or scores == pytest.approx(
        [0.25] * len(scores), abs=1e-3
    )
    assert corpus(spark, []).select(score_col).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, data_root, query, label, least
):
    sample_dir = str(data_root / "sf0.1")
    scores_df = query(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    recalls = (
        held_out_df.selectExpr(label, f"int(predicted = {label}) AS right")
        .groupBy(label)
        .avg("right")
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= least for _, recall in recalls)
    assert scores_df.count() == read_table(spark, sample_dir, "documents").count()
