"""Tests for finding repeated keys across Arrow batch and partition boundaries."""

import random
from collections import Counter

import pytest

from tests.llm.support import corpus
from weirhouse.llm.arrays import from_list_array
from weirhouse.llm.repeats import find_repeated_keys


@pytest.mark.parametrize("batch_rows", [1, 5, 1000])
def test_finds_all_occurrences_of_repeated_keys(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(0)
    keys_by_id = {
        text_id: [rng.choice([7, rng.randint(-200, 200)]) for _ in range(text_id % 6)]
        for text_id in range(150)
    }
    df = corpus(
        spark,
        [*keys_by_id.items(), *list(keys_by_id.items())[::3]],
        "text_id long, keys array<long>",
    )

    def extract_keys(batches):
        return (
            (batch["text_id"].to_numpy(), *from_list_array(batch["keys"]))
            for batch in batches
        )

    key_counts = Counter(key for keys in keys_by_id.values() for key in keys)
    expected = {
        (key, text_id, pos)
        for text_id, keys in keys_by_id.items()
        for pos, key in enumerate(keys)
        if key_counts[key] > 1
    }
    assert set(map(tuple, find_repeated_keys(df, extract_keys).collect())) == expected
