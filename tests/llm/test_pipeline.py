"""End-to-end tests for the corpus pipeline. The insults and the password are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import to_multiset, corpus, generate_text
from tests.support import make_df
from weirhouse import storage


@pytest.fixture
def docs(spark, tmp_path):
    texts = [
        generate_text(doc_id, 60) + " dimwit" * (doc_id < 20) for doc_id in range(60)
    ]
    texts += [
        texts[30],
        f"{texts[31]} more",
        f"{generate_text(62, 40)} password=made-up-1",
        f"dimwit {generate_text(63, 500)}",
        None,
    ]
    rows = [
        (doc_id, text, None, f"source {doc_id % 2}", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[40], (None, generate_text(70, 3000), None, None, None)]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(60)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    df = corpus(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return storage.materialize_to_parquet(df, str(tmp_path / "documents.parquet"))


def test_pipeline_applies_every_stage(spark, docs, tmp_path, monkeypatch):
    inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            inputs[name] = input_df.collect()
            return stage(spark, input_df, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in inputs.items()
    }

    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [*range(20), 63]
    )
    assert id_counts["near_duplicates"] - id_counts["secrets"] == Counter([40, 60, 61])
    (redacted_row,) = set(inputs["mixing"]) - set(inputs["secrets"])
    assert (
        redacted_row.text == f"{generate_text(62, 40)} [REDACTED]"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert (
        set(inputs["packing"]) <= set(inputs["mixing"])
        and max(id_counts["packing"].values()) == 2
    )
    assert to_multiset(packed_df.filter("piece = 0").select("doc_id")) == to_multiset(
        (row.doc_id,) for row in inputs["packing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, docs, tmp_path, name, stage):
    result_df = stage(spark, docs.limit(0), str(tmp_path))
    assert result_df.isEmpty() and (
        result_df.dtypes == docs.dtypes or name == "packing"
    )
