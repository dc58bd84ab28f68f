"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "address row key size count owner node spans score trained label piece length copies target".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a two-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        make_df(spark, rows, schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = "ba be ko ku la li na ne pa pe ve wa ze ga".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII and long texts."""
    duplicate_text = generate_text(901, 90)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, generate_text(902, 70)),
        (903, duplicate_text),
        (903, duplicate_text),
        (903, generate_text(903, 60)),
        (904, "Ünï\u00a0cödé 水位 😀 \x00 İK " * 30),
        (-905, generate_text(905, 40_000)),
    ]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (ID, removed spans, remaining bytes) per row by counting every substring of ``length`` bytes."""
    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, encoded):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
            )
        )
    return results


def reference_shingles(text: str | None, width: int = 5) -> set[int]:
    tokens = words(ascii_lower(text))
    return {
        hash(tuple(tokens[i : i + width]))
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_jaccard_components(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in the connected component) per row by comparing all pairs."""
    shingle_sets = [reference_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    min_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def reference_ppm_scores(
    train_texts: list[str | None], eval_texts: list[str | None], order: int
) -> list[float]:
    """Compute PPM log10 probabilities with a byte-level trie, escape method C and an explicit exclusion set."""

    def count_ngrams(text):
        padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
        return Counter(
            (padded[i - order : i], padded[i]) for i in range(order, len(padded))
        ).items()

    trie = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), freq in count_ngrams(text):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += freq

    def probability(context, symbol):
        excluded, escape_prob = set(), 1.0
        for backoff in range(order + 1):
            counts = {
                byte: count
                for byte, count in trie[context[backoff:]].items()
                if byte not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return [
        sum(
            freq * math.log10(probability(*ngram)) for ngram, freq in count_ngrams(text)
        )
        for text in eval_texts
    ]
