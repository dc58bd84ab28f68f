"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target word count is some multiple of its size. The integer part of that multiple is the number of
guaranteed copies of each document. The remainder is a fixed-size sample without replacement. Each document has an
inclusion probability and is ranked by the odds of a uniform random draw divided by the odds of that probability.
The lowest ranks are selected until the sample is full.

The result is a sampling *plan* with one row per source, from which each document's copy count is computed directly.
No source is sorted in full, and applying a plan small enough to broadcast does not shuffle any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.llm.corpus import Store, doc_id, sanitized_text, workspace
from weirhouse.operators.joins import broadcast_if_small, join_lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 52


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` are assigned round-robin to sources in code point order, nulls last. The sources share a total of
    ``budget`` times the corpus word count. Each target is capped at ``max_copies`` times its source's size, and the
    excess is redistributed by weight.

    A document's inclusion probability is proportional to the bit length of its word count, raised to
    ``length_preference``. The default slightly favors full articles over fragments, and 0 gives equal probabilities.
    Sample size is fixed in words or, with ``count_documents``, in documents as the sum of the inclusion probabilities.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_copies: int = 2
    length_preference: float = 1.0
    count_documents: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "Weights must be positive, the budget not negative and max_copies at least 1"
            )


def allocate_copies(
    docs_df: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture, based on its ``source``.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, the ``probability`` of one extra copy beyond those guaranteed, and ``copies``. When samples are sized in
    words, each source is within half a document of its target. Random draws depend only on the ID, text and seed, so
    reruns are deterministic.

    Null text is treated as empty, and a text with no words gets only the guaranteed copies. A null source is treated
    as its own source. IDs may be null or duplicated. Rows with the same ID, text and source tie in rank, and are
    sampled together as one larger document. Texts are never truncated for counting. Empty input gives empty output.
    """
    output_cols = (
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "probability",
        "copies",
    )
    return _add_copy_counts(docs_df.select(*_sampling_columns(config)), config).select(
        *output_cols
    )


def mix_corpus(
    docs_df: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the mixed corpus, repeating each row with all its columns by its ``allocate_copies`` count."""
    allocated_df = _add_copy_counts(
        docs_df.select(F.struct("*").alias("row"), *_sampling_columns(config)), config
    )
    return allocated_df.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), doc_id(), sanitized_text()), 64 - _DRAW_BITS
    )
    word_count = F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("long")
    uniform_draw = (hash_bits + 0.5) / 2**_DRAW_BITS
    return [
        doc_id(),
        F.col("source").cast("string").alias("source"),
        word_count.alias("size"),
        uniform_draw.alias("draw"),
    ]


def _add_copy_counts(df: DataFrame, config: MixtureConfig) -> DataFrame:
    with workspace(df.sparkSession) as checkpoint:
        units_df = checkpoint(
            df.groupBy("source", "size", "draw").agg(F.count("*").alias("rows"))
        )
        targets_df = checkpoint(_compute_source_targets(units_df, config, checkpoint))
        plan_df = broadcast_if_small(
            join_lookup(
                targets_df,
                _compute_probability_scales(units_df, targets_df, config),
                ["source"],
                "left",
            )
        )
        cutoffs_df = _compute_rank_cutoffs(
            _add_pareto_rank(units_df, plan_df, config), config
        )
        plan_df = broadcast_if_small(
            join_lookup(plan_df, checkpoint(cutoffs_df), ["source"], "left")
        )
    is_sampled = F.coalesce(F.col("rank") <= F.col("cutoff"), F.lit(False))
    return _add_pareto_rank(df, plan_df, config).withColumn(
        "copies", (F.col("certain") + is_sampled.cast("int")).cast("int")
    )


def _compute_source_targets(
    units_df: DataFrame, config: MixtureConfig, checkpoint: Store
) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies per document (``certain``) and words to sample (``rest``)."""
    sizes_df = units_df.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("units")
    )
    weights = F.lit([float(weight) for weight in config.weights])
    indexed_df = _add_row_index(
        sizes_df.orderBy(F.asc_nulls_last("source")), checkpoint
    )
    sources_df = checkpoint(
        indexed_df.withColumn("weight", weights[F.col("number") % len(config.weights)])
    )

    source_size = F.col("source_size")
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = (
            source_size * config.max_copies <= F.col("weight") * words_per_weight
        )
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(source_size) * config.budget
            - F.sum(is_capped.cast("int") * source_size) * config.max_copies,
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
    target = F.least(
        source_size * float(config.max_copies), F.col("weight") * words_per_weight
    )
    guaranteed_copies = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    target_cols = {
        "target": target,
        "certain": guaranteed_copies,
        "rest": target - guaranteed_copies * source_size,
    }
    return sources_df.withColumns(target_cols).select(
        "source", "source_size", "units", *target_cols
    )


def _add_row_index(sorted_df: DataFrame, checkpoint: Store) -> DataFrame:
    """Add a zero-based index to sorted rows without moving them to a single partition.

    Relies on ``monotonically_increasing_id`` encoding each row's partition ID and position within that partition.
    """
    with_ids_df = checkpoint(
        sorted_df.withColumn("id", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("id", 33))
    partition_stats_df = with_ids_df.groupBy("part").agg(
        F.count("*").alias("rows"), F.min("id").alias("first")
    )
    offsets_df = partition_stats_df.select(
        "part", F.expr("sum(rows) OVER (ORDER BY part) - rows - first AS shift")
    )
    return with_ids_df.join(F.broadcast(offsets_df), "part").withColumn(
        "number", F.col("id") + F.col("shift")
    )


def _length_weight(config: MixtureConfig) -> Column:
    return F.pow(F.length(F.bin("size")), config.length_preference)


def _compute_probability_scales(
    units_df: DataFrame, targets_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's ``scale`` so that ``min(1, scale * preference)`` samples ``rest`` words in expectation.

    Documents are bucketed by preference. Assuming probability 1 for all buckets above a given one yields a lower bound
    on the scale. The bound is exact for one bucket, so the maximum is used.
    """
    buckets = units_df.filter("size > 0").groupBy(
        "source", _length_weight(config).alias("preference")
    )
    buckets = join_lookup(
        buckets.agg(F.expr("sum(size * rows) AS words")), targets_df, ["source"]
    )
    cumulative_window = Window.partitionBy("source").orderBy("preference")
    words_above = F.col("source_size") - F.sum("words").over(cumulative_window)
    scale = (F.col("rest") - words_above) / F.sum(
        F.col("words") * F.col("preference")
    ).over(cumulative_window)
    return (
        buckets.withColumn("scale", scale)
        .groupBy("source")
        .agg(F.max("scale").alias("scale"))
    )


def _add_pareto_rank(
    df: DataFrame, plan_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add the inclusion ``probability`` and the Pareto ``rank``, which is null where the probability is 0."""
    probability = F.when(
        F.col("size") > 0, F.least(F.col("scale") * _length_weight(config), F.lit(1.0))
    ).otherwise(0.0)
    # The 1e-30 floor prevents ties between documents with probability 1 while still ranking them first.
    rank = F.expr(
        "draw / (1 - draw) * try_divide(greatest(1 - probability, 1e-30), probability)"
    )
    return (
        join_lookup(df, plan_df, ["source"])
        .withColumn("probability", probability)
        .withColumn("rank", rank)
    )


def _compute_rank_cutoffs(ranked_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's cutoff: the rank of the last document that fits at least halfway in the sample budget.

    A source with n documents is aggregated into about sqrt(n) rank bins. Each bin is sorted independently, and its
    running total is offset by the total of the preceding bins.
    """
    cost = F.col("rows") * (1 if config.count_documents else F.col("size"))
    quantile_sql = "1 - (source_size - rest) / (source_size - rest + rank * rest)"
    rank_bin = F.floor(F.expr(quantile_sql) * F.sqrt("units"))
    binned_df = ranked_df.filter("rank IS NOT NULL").withColumns(
        {"cost": cost, "bin": rank_bin}
    )
    expected_cost = (F.col("cost") * F.col("probability")).cast("decimal(28, 9)")
    bin_totals_df = binned_df.groupBy("source", "bin").agg(
        F.sum("cost").alias("total"), F.sum(expected_cost).alias("expected")
    )
    source_window = Window.partitionBy("source")
    remaining_budget = (
        F.sum("expected").over(source_window)
        - F.sum("total").over(source_window.orderBy("bin"))
        + F.col("total")
    )
    eligible_bins_df = bin_totals_df.select(
        "source", "bin", remaining_budget.cast("double").alias("room")
    ).filter("room > 0")
    midpoint_cost = (
        F.sum("cost").over(Window.partitionBy("source", "bin").orderBy("rank"))
        - F.col("cost") / 2
    )
    sampled_df = (
        join_lookup(binned_df, eligible_bins_df, ["source", "bin"])
        .withColumn("filled", midpoint_cost)
        .filter("filled <= room")
    )
    return sampled_df.groupBy("source").agg(F.max("rank").alias("cutoff"))
