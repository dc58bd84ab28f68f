"""Tests for quality rules, compared with reference counts and per-word tokenization. Low-quality texts are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
import sentencepiece

from tests.llm.support import (
    to_multiset,
    corpus,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.quality_rules import QualityRules, apply_rules
from weirhouse.llm.vocabularies import resolve_tokenizer_path

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture
def vocabularies():
    return [resolve_tokenizer_path(name) for name in queries.FERTILITY_VOCABULARIES]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(doc_words) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_counts_match_reference(spark, vocabularies):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c x a b c\n \n \n<a>\n<a>\n<a> "),
        (2, "a b c"),
        (3, "x" * 50_000 + " ▁a▁b \u2003 \x1c"),
    ]
    assert reference_counts(*rows[-3]) == (1, 10, 16, 6, 1, 6, True)
    rows.append((4, "\xa0 \xa0\xa0 \xa0\xa0\xa0"))
    result_df = apply_rules(
        corpus(spark, rows),
        [*vocabularies, resolve_tokenizer_path("byte_bpe_50k.tiktoken")],
    )
    assert to_multiset(result_df.select(*COUNT_COLUMNS)) == to_multiset(
        reference_counts(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_fertility_matches_per_word_tokenization(spark, vocabularies):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(vocabularies[0]))
    rows = [(1, generate_text(1, 900)), (2, "the 𐍈𐍈 weir\nthe 水位")]
    expected = [(3, None, None, None)]
    for doc_id, text in rows:
        token_counts = Counter(
            token for word in words(text) for token in tokenizer.encode(word)
        )
        token_shares = {
            token: count / token_counts.total() for token, count in token_counts.items()
        }
        fallback_share = sum(
            (
                share
                for token, share in token_shares.items()
                if tokenizer.is_byte(token)
            ),
            0.0,
        )
        entropy = -sum(share * math.log2(share) for share in token_shares.values())
        expected.append(
            (
                doc_id,
                len("".join(words(text))) / token_counts.total(),
                fallback_share,
                entropy,
            )
        )
    result_df = apply_rules(corpus(spark, [*rows, (3, " ")]), vocabularies[:1])
    assert_same_rows(
        result_df.select(
            "doc_id", "chars_per_token", "fallback_share", "token_entropy"
        ),
        expected,
    )


def test_thresholds_are_computed_per_language_and_script(spark, vocabularies):
    noise = "".join(random.Random(0).choices(string.ascii_letters + " " * 8, k=1500))
    latin_to_greek = str.maketrans("abegiklnopuvwz", "αβεγικλνοπυφωζ")
    rows = [(None, generate_text(seed, 200), "xx") for seed in range(12)] + [
        (None, generate_text(12, 200), "rare")
    ]
    rows += [
        (None, generate_text(seed, 200).translate(latin_to_greek), None)
        for seed in range(12)
    ]
    rows += [
        (1, noise, "xx"),
        (2, generate_text(21, 200).replace(" ", " 𐍈 ", 22), "rare"),
    ]
    rows += [(3, "ba li " * 100, "xx")]
    rules = QualityRules(max_repeat_percent=100)
    result_df = apply_rules(
        corpus(spark, rows, "doc_id long, text string, lang string"),
        vocabularies,
        rules,
    )
    expected = [(1, "chars_per_token"), (2, "fallback_share"), (3, "token_entropy")]
    assert to_multiset(
        result_df.filter("NOT kept").select("doc_id", "reason")
    ) == to_multiset(expected)
    assert to_multiset(result_df.select("script")) == {("Latin",): 16, ("Greek",): 12}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_keeps_no_documents(spark, vocabularies, rows):
    assert [
        row.kept for row in apply_rules(corpus(spark, rows), vocabularies).collect()
    ] == [False] * len(rows)


def test_quality_verdicts_query_keeps_good_and_rejects_most_low_quality_documents(
    spark, sample_dir
):
    result_df = queries.quality_verdicts(spark, sample_dir)
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(result_df.select(*COUNT_COLUMNS)) == to_multiset(
        reference_counts(*row) for row in rows
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.5
