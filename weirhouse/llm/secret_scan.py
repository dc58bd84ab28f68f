"""Incremental secret scanning backed by a content-addressed scan cache.

Each version of a file or document is a blob, addressed by the SHA-256 of its text. The cache records the rule versions
each blob has been scanned with, and their findings. A run scans only the uncached (blob, rule version) pairs, so a
copied, renamed or reverted file needs no scan, and editing a rule reruns only that rule. Findings are then joined back
to every path that contains the blob. The cache stores positions, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.llm.arrays import Batches
from weirhouse.llm.corpus import content_hash, sanitized_text, workspace
from weirhouse.operators.joins import join_lookup

_SCAN_CACHE_SCHEMA = "address binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of ``pattern``.

    The pattern must be valid in both RE2 and Python. A match is dropped if its capture ``group`` has fewer than
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        definition = repr((self.kind, self.pattern, self.group, self.min_length))
        return hashlib.sha256(definition.encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end of each match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1, 6),
)


@dataclass(frozen=True)
class SecretLedger:
    """An append-only cache of scan results, stored in ``folder``, which is created if missing.

    Each row records a scan together with its findings, so an interrupted run can lose work but never a finding.
    Duplicate records of a scan count once.

    In all methods, null text is treated as empty and has no findings, texts are never truncated, and null or duplicate
    keys are allowed. Each input row gives one output row, and empty input gives empty output.
    """

    folder: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    @classmethod
    def scratch(cls, spark: SparkSession) -> "SecretLedger":
        """Create an empty cache in the shared scratch folder."""
        return cls(storage.new_scratch_path(spark, "secret_ledger"))

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per blob scan: its ``address``, the versions of the ``rules`` run, and their ``findings``."""
        return spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(
            storage.ensure_folder(spark, self.folder)
        )

    def update(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> None:
        """Run the uncached scans for ``docs``, whose ``keys`` (e.g. path and commit) identify each ``text``.

        Pending scans are determined from content hashes alone, and one representative row supplies each pending text.
        When few scans are pending, Spark broadcasts that list and no text is shuffled.
        """
        spark = docs.sparkSession
        hashed_df = docs.select(
            content_hash(),
            F.xxhash64(*keys).alias("holder"),
            sanitized_text().alias("text"),
        )
        blobs_df = hashed_df.groupBy("address").agg(F.min("holder").alias("holder"))
        scanned_df = (
            self.entries(spark)
            .groupBy("address")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.array_except(
            self._versions(), F.coalesce("seen", F.array())
        ).alias("rules")
        pending_df = (
            blobs_df.join(scanned_df, "address", "left")
            .select("address", "holder", pending_rules)
            .filter("size(rules) > 0")
        )
        with workspace(spark) as materialize:
            to_scan_df = hashed_df.join(
                materialize(pending_df), ["address", "holder"]
            ).drop("holder")
            to_scan_df.mapInArrow(
                partial(_scan_blobs, self.rules), _SCAN_CACHE_SCHEMA
            ).write.mode("append").parquet(self.folder)

    def scan(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the cache, and return the ``keys`` and ``spans`` of every row in ``docs``.

        A span has a ``kind``, ``start`` and exclusive ``end``, in code points. Spans are sorted by start, then rule.
        """
        self.update(docs, keys)
        hashed_df = docs.select(F.struct(*keys).alias("row"), content_hash())
        return self._with_spans(hashed_df).select("row.*", "spans")

    def redact(
        self,
        docs: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        marker: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Update the cache, and return ``docs`` with each group of overlapping spans replaced by ``marker``.

        If given, ``length_column`` is set to the new length of each redacted text. All other values are unchanged.
        """
        self.update(docs, keys)

        @F.arrow_udf("string")
        def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), spans.to_pylist())
            return pa.array(
                [
                    text and _redact_spans(text, text_spans, marker)
                    for text, text_spans in pairs
                ],
                pa.string(),
            )

        spans_df = self._with_spans(
            docs.select(F.struct("*").alias("row"), content_hash())
        )
        text_to_redact = F.when(F.size("spans") > 0, F.make_valid_utf8("row.text"))
        row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
        if length_column:
            row = row.withField(
                length_column,
                F.coalesce(F.length("masked"), F.col("row")[length_column]),
            )
        return (
            spans_df.withColumn("masked", redact_texts(text_to_redact, "spans"))
            .select(row.alias("row"))
            .select("row.*")
        )

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules]).cast("array<string>")

    def _with_spans(self, df: DataFrame) -> DataFrame:
        kinds = F.lit([rule.kind for rule in self.rules]).cast("array<string>")
        findings_df = self.entries(df.sparkSession).select(
            "address", F.inline("findings")
        )
        current_df = findings_df.withColumn(
            "rule", F.array_position(self._versions(), F.col("rule"))
        ).filter("rule > 0")
        sorted_spans = F.sort_array(
            F.collect_set(
                F.struct("start", F.col("rule").cast("int").alias("rule"), "end")
            )
        )

        def resolve_kind(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        spans_df = current_df.groupBy("address").agg(
            F.transform(sorted_spans, resolve_kind).alias("spans")
        )
        return join_lookup(df, spans_df, ["address"], "left").withColumn(
            "spans", F.coalesce("spans", F.array())
        )


def _scan_blobs(rules: Sequence[SecretRule], batches: Batches) -> Batches:
    """Run each blob's pending rules. Texts are prefiltered with RE2, so only the few that match are decoded."""
    for batch in batches:
        findings = [[] for _ in range(batch.num_rows)]
        rule_versions = batch["rules"].flatten()
        row_indices = pc.list_parent_indices(batch["rules"])
        for rule in rules:
            version = rule.version
            pending_rows = row_indices.filter(pc.equal(rule_versions, version))
            for row in pending_rows.filter(
                pc.match_substring_regex(batch["text"].take(pending_rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (version, *span) for span in rule.spans(batch["text"][row].as_py())
                ]
        yield batch.select(["address", "rules"]).append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _redact_spans(text: str, spans: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], marker]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
