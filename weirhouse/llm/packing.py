"""Sequence packing for training data, splitting only documents that exceed the sequence length.

Pieces are partitioned into size-bounded *regions*, stratified by length so that each resembles the whole corpus and
little is lost by packing them independently. Each region runs an island-model genetic algorithm, where every island
is a population that evolves in its own task. Between epochs, a shuffle migrates each island's best packing to the
next island in its region. The search uses only lengths and packings; the tokens stay in a materialized table until
their placements are known.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.llm.arrays import (
    Batches,
    chunk_batches,
    counts_to_offsets,
    concat_ranges,
    to_list_array,
)
from weirhouse.llm.corpus import texts, workspace
from weirhouse.llm.genetic import GeneticIsland
from weirhouse.llm.vocabularies import load_text_encoder

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_INITIAL_POPULATION_NOISE = 0.05


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings: pieces per region, islands per region, packings per island and offspring per epoch."""

    region_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.region_pieces, self.islands, self.epochs) < 1
            or self.population < 2
        ):
            raise ValueError(
                "A search needs at least one region, island and epoch, and two packings per island"
            )


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text with the ``tokenizer`` JSON file, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Every piece of a document except the first has exactly ``capacity`` tokens.

    A null text is treated as empty and yields one piece containing only the end token. Document ids may be null or
    duplicated, and duplicate rows are split independently. Texts are never truncated. Empty input returns an empty
    DataFrame.
    """
    return texts(docs).mapInArrow(
        partial(
            _tokenize_batches,
            Path(tokenizer).read_text(encoding="utf-8"),
            capacity,
            end_id,
        ),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using the fewest sequences the search finds.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Sequences are filled contiguously from offset 0, and no
    region uses more sequences than best-fit decreasing would. Duplicate rows are placed separately. Empty input
    returns an empty DataFrame.
    """
    length = F.col("length").cast("long")
    validated_length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"A length is not in 1..{capacity}")
    )
    with workspace(pieces.sparkSession) as store:
        sorted_pieces = pieces.select(
            F.struct("*").alias("row"), validated_length.alias("length")
        ).sortWithinPartitions("length")
        items = storage.materialize(
            sorted_pieces.withColumn("item", F.monotonically_increasing_id())
        )
        regions = store(
            _assign_regions(
                items.filter(F.col("length") < capacity), evolution.region_pieces
            )
        )

        # Rows are few but compute-heavy, so set the partition count explicitly instead of deriving it from shuffle size.
        num_partitions = int(
            pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        islands = regions.selectExpr(
            "region",
            "lengths",
            f"explode(sequence(0, {evolution.islands - 1})) AS island",
        )
        populations = islands.withColumn(
            "population", F.array().cast("array<array<int>>")
        )
        for epoch in range(evolution.epochs):
            evolve_fn = partial(_evolve, capacity, evolution, epoch)
            repartitioned = populations.repartition(num_partitions, "region", "island")
            evolved = store(
                repartitioned.mapInArrow(
                    evolve_fn, "region long, island int, population array<array<int>>"
                )
            )
            populations = islands.join(
                _migrate_best_packings(evolved, evolution.islands), ["region", "island"]
            )

        min_bins_packing = F.expr(
            "min_by(population[0], struct(array_max(population[0]), island))"
        )
        best_packings = evolved.groupBy("region").agg(min_bins_packing.alias("best"))
        placements = regions.join(best_packings, "region").mapInArrow(
            _emit_placements, "item long, sequence_id long, offset long"
        )
        placed_items = items.join(storage.materialize(placements), "item", "left")
    # Full-length pieces belong to no region, so each gets its own sequence.
    row = F.col("row").withField("sequence_id", F.coalesce("sequence_id", "item"))
    return placed_items.select(
        row.withField("offset", F.coalesce("offset", F.lit(0))).alias("row")
    ).select("row.*")


def build_packing_layout(
    docs: DataFrame, tokenizer: str | Path, capacity: int = 2048
) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with their checksum, ``ids_crc32``."""
    pieces = tokenize_and_split(docs, tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concat_ids_sql = (
        "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids"
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.selectExpr(
        "sequence_id",
        concat_ids_sql,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_batches(
    definition: str, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encode = None
    for chunk in chunk_batches(batches):
        encode, piece_counts, starts, pieces = (
            encode or load_text_encoder(definition),
            [],
            [],
            [],
        )
        for ids in encode(chunk["text"]):
            ids = np.append(ids, end_id).astype("<u4")
            bounds = [
                0,
                *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
            ]
            piece_counts.append(len(bounds) - 1)
            starts += bounds[:-1]
            pieces += [ids[start:stop] for start, stop in pairwise(bounds)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(
                    np.repeat(np.arange(len(piece_counts)), piece_counts)
                ),
                "piece": concat_ranges(0, piece_counts).astype(np.int32),
                "start": starts,
                "length": [len(piece) for piece in pieces],
                "ids": [piece.tobytes() for piece in pieces],
            }
        )


def _assign_regions(items: DataFrame, region_size: int) -> DataFrame:
    """Assign items to regions round-robin. An item id encodes its partition and its rank by length within it."""
    num_regions = max(math.ceil(items.count() / region_size), 1)
    region = F.pmod(
        F.col("item") + F.hash(F.shiftright("item", 33)), F.lit(num_regions)
    ).alias("region")
    grouped = items.groupBy(region).agg(
        F.sort_array(F.collect_list(F.struct("length", "item"))).alias("members")
    )
    return grouped.selectExpr(
        "region", "members.item AS items", "members.length AS lengths"
    )


def _evolve(
    capacity: int, evolution: EvolutionConfig, epoch: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row in range(batch.num_rows):
            region_id = batch["region"][row].as_py()
            island_id = batch["island"][row].as_py()
            rng = np.random.default_rng([evolution.seed, region_id, island_id, epoch])
            island = GeneticIsland(
                batch["lengths"][row].values.to_numpy(), capacity, rng
            )
            population = [
                packing.values.to_numpy().astype(np.int64)
                for packing in batch["population"][row]
            ]
            for index in range(len(population), evolution.population):
                population.append(
                    island.founder(
                        _INITIAL_POPULATION_NOISE if index or island_id else 0.0
                    )
                )
            flat_packings = np.concatenate(
                island.evolve(population, evolution.children)
            ).astype(np.int32)
            packings = to_list_array(
                flat_packings, np.arange(len(population) + 1) * len(island.lengths)
            )
            keys = batch.select(["region", "island"]).slice(row, 1)
            yield keys.append_column(
                "population", to_list_array(packings, np.array([0, len(packings)]))
            )


def _migrate_best_packings(evolved: DataFrame, num_islands: int) -> DataFrame:
    """Replace each island's worst packing with the previous island's best, using a ring topology."""
    elites = evolved.selectExpr(
        "region",
        f"(island + 1) % {num_islands} AS island",
        "slice(population, 1, 1) AS elite",
    )
    population_sql = (
        "concat(slice(population, 1, size(population) - 1), elite) AS population"
    )
    return evolved.join(elites, ["region", "island"]).selectExpr(
        "region", "island", population_sql
    )


def _emit_placements(batches: Batches) -> Batches:
    """Yield item placements from each region's best packing. A sequence's id is the id of its first item."""
    for batch in batches:
        for row in range(batch.num_rows):
            items, lengths, bins = (
                batch[name][row].values.to_numpy()
                for name in ("items", "lengths", "best")
            )
            order = np.argsort(bins, kind="stable")
            token_offsets = counts_to_offsets(lengths[order])
            bin_starts = counts_to_offsets(np.bincount(bins))[bins[order]]
            columns = [
                items[order],
                items[order][bin_starts],
                token_offsets[:-1] - token_offsets[bin_starts],
            ]
            yield pa.record_batch(columns, ["item", "sequence_id", "offset"])
