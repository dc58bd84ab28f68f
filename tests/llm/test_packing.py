"""Tests for sequence packing: lossless token round trips and packing efficiency against a best-fit baseline."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.support import to_multiset, corpus, make_edge_case_rows
from tests.support import make_df
from weirhouse.llm import queries
from weirhouse.llm.corpus import read_table
from weirhouse.llm.genetic import GeneticIsland
from weirhouse.llm.packing import (
    EvolutionConfig,
    tokenize_and_split,
    pack_pieces,
    assemble_sequences,
)
from weirhouse.llm.vocabularies import load_text_encoder, resolve_tokenizer_path

TOKENIZER_EDGE_CASES = [" ", "\n", "'s", "ing", "<|endoftext|>", "\xa0", "\x85", "\x1c"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode_quickly(tokenizer_path):
    return load_text_encoder(tokenizer_path.read_text(encoding="utf-8"))


def reference_pieces(rows, encode) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = [*encode(text), 0]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return chunks


def validate_sequence_lengths(packed_df, capacity: int = 2048) -> list[int]:
    """Assert that each sequence has no gaps or overlaps and fits within ``capacity``, and return the lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TOKENIZER_EDGE_CASES) | st.characters(max_codepoint=0x600))
)
def test_tokenizer_libraries_produce_identical_token_ids(encode, encode_quickly, parts):
    assert encode_quickly(pa.array(["".join(parts)]))[0].tolist() == encode(
        "".join(parts)
    )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tokenizer_path, encode):
    rows = [*make_edge_case_rows(), (1, " a" * 2047), (2, " a" * 2048)]
    packed_df = pack_pieces(tokenize_and_split(corpus(spark, rows), tokenizer_path))
    expected = reference_pieces(rows, encode)
    assert [chunk[:4] for chunk in expected[-3:]] == [
        (1, 0, 0, 2048),
        (2, 0, 0, 1),
        (2, 1, 1, 2048),
    ]
    assert sum(validate_sequence_lengths(packed_df)) == sum(
        chunk[3] for chunk in expected
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_genetic_packing_uses_fewer_sequences_than_best_fit(spark):
    lengths = np.array([51, 27, 26, 23, 23] * 24)
    best_fit_bins = (
        GeneticIsland(lengths, 100, np.random.default_rng(0)).founder(noise=0).max() + 1
    )
    chunks_df = make_df(
        spark,
        [(int(length), "old") for length in lengths],
        "length long, offset string",
    )
    packed_df = pack_pieces(chunks_df, 100, EvolutionConfig(region_pieces=60))
    assert sum(validate_sequence_lengths(packed_df, 100)) == lengths.sum()
    assert len(validate_sequence_lengths(packed_df, 100)) < best_fit_bins


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=60))
def test_crossover_assigns_each_item_once_within_capacity(lengths):
    island = GeneticIsland(np.array(lengths), 20, np.random.default_rng(0))
    bin_loads = np.bincount(
        island.crossover(island.founder(0.5), island.founder(0.5)), lengths
    )
    assert 0 < bin_loads.min() and bin_loads.max() <= 20
    assert -(-sum(lengths) // 20) <= island.fewest_bins() <= len(bin_loads)


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark, tokenizer_path):
    assert pack_pieces(tokenize_and_split(corpus(spark, []), tokenizer_path)).isEmpty()
    with pytest.raises(PySparkException, match="not in 1..10"):
        pack_pieces(make_df(spark, [(11,)], "length long"), 10)


def test_packed_pieces_query_packs_all_documents_near_optimally(
    spark, small_dir, encode
):
    chunks = reference_pieces(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect(),
        encode,
    )
    packed_df = queries.packed_pieces(spark, small_dir)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert (
        len(validate_sequence_lengths(packed_df))
        <= sum(chunk[3] for chunk in chunks) / 2048 + 2
    )
