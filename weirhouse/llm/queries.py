"""Queries that run each corpus operator with its standard parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm import (
    mixing,
    near_duplicates,
    packing,
    ppm,
    quality_rules,
    substring_dedup,
    top_k,
)
from weirhouse.llm.corpus import doc_id, held_out, read_table, get_training_labels
from weirhouse.llm.quality_classifier import QualityModel
from weirhouse.llm.secret_scan import BASE_RULES, SecretLedger
from weirhouse.llm.toxicity import ToxicityModel
from weirhouse.llm.vocabularies import resolve_tokenizer_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
PACKING_TOKENIZER = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return base rule counts and a digest, plus all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    findings_df = SecretLedger.scratch(spark).scan(
        read_table(spark, data_dir, "documents")
    )
    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes of each document covered by duplicate 400-byte substrings, and a digest of the remainder."""
    removed_bytes = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes} AS n_bytes",
        f"{removed_bytes} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte model and a word baseline, holding out 1 of 7 folds."""
    scores_df = ppm.score_texts(
        read_table(spark, data_dir, "documents"), ~held_out(folds=7, fold=2)
    )
    return scores_df.select(
        "doc_id", (~F.col("trained")).alias("held_out"), *scores_df.columns[2:]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors, by integer inner product, of each embedding whose id is divisible by 50."""
    vectors_df = top_k.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors_df.filter("vec_id % 50 = 0"), vectors_df)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near duplicates."""
    groups_df = near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and tokenizer fertility, and whether it passes the quality rules."""
    vocabularies = [resolve_tokenizer_path(name) for name in FERTILITY_VOCABULARIES]
    return quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), vocabularies
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _classify_documents(
        docs,
        QualityModel.fit(docs, get_training_labels(labels, "quality")).score(),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _classify_documents(
        docs,
        ToxicityModel.fit(docs, get_training_labels(labels, "toxic")).score(),
        TOXICITY_THRESHOLD,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights 5:2:1 and a budget of 1.5x the corpus."""
    allocation_df = mixing.allocate_copies(read_table(spark, data_dir, "documents"))
    return allocation_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return the position and token checksum of each piece."""
    return packing.build_packing_layout(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )


def _classify_documents(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        doc_id(), held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
