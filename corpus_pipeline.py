"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input data directory. Every stage except the
last preserves its input columns; the last returns one row per packed chunk. See the operators in ``weirhouse.llm``
for how each stage handles nulls, duplicate rows and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirhouse import storage
from weirhouse.llm import mixing, near_duplicates, packing
from weirhouse.llm.corpus import read_table, get_training_labels, workspace
from weirhouse.llm.queries import PACKING_TOKENIZER, TOXICITY_THRESHOLD
from weirhouse.llm.secret_scan import SecretLedger
from weirhouse.llm.toxicity import ToxicityModel
from weirhouse.llm.vocabularies import resolve_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``data_dir`` and filter out toxic documents."""
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    model = ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for the redacted documents."""
    return SecretLedger.scratch(spark).redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    return mixing.mix_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the chunks of every document, including upsampled copies, into 2,048-token sequences."""
    return packing.build_packing_layout(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return storage.materialize(final_stage(spark, docs, data_dir))
