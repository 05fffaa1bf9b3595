"""Pack document pieces into training sequences with little padding and no further truncation.

Pieces are hash-partitioned into partitions of bounded size, and each is packed with best-fit decreasing (Ding et al.,
"Fewer truncations improve language modeling", 2024). Nearly full bins are final. Underfull bins are promoted up a
merge tree, where bins from several partitions are repacked as items, until no two of them fit into one sequence.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from instalake.workspace import materialize_and_clean_up, materialize

# A bin id encodes the tree level, the partition and the bin's index within that partition.
_LEVEL_SHIFT, _PARTITION_SHIFT = 56, 24


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    A sequence holds `capacity` tokens. A bin with at most `slack` tokens of free space is final.

    Each level uses enough partitions to hold about `partition_items` items in each. Best fit leaves at most one bin
    per partition half full or less; such bins from `fan_in` partitions are combined at the next level.
    """

    capacity: int = 2048
    slack: int = 8
    partition_items: int = 32_768
    fan_in: int = 32

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.partition_items <= 1 << (_PARTITION_SHIFT - 2):
            raise ValueError(
                "fan_in must be 2 or more, and partition_items from fan_in to 4,194,304"
            )


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = DEFAULT_PACKING_CONFIG
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset`, packed contiguously from 0.

    Other columns are preserved, but existing `sequence_id` and `offset` columns are replaced. Duplicate rows are
    separate pieces, and ties are broken by a hash of `doc_id` and `piece`, so the layout does not depend on the input
    partitioning. Raises ValueError if a length is null, below 1 or above the capacity. Empty input returns no rows.
    """
    return materialize_and_clean_up(
        pieces.sparkSession, lambda: _pack(pieces.drop("sequence_id", "offset"), config)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence: `sequence_id`, `ids` and ordered `pieces`."""
    # The collected list is bounded, since a sequence cannot have more pieces than tokens.
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it. Return the items' bins and offsets."""
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while some bin has exactly r tokens of free space.
    free_space_mask = 0
    n_bins = 0
    bins = []
    offsets = []
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_idx = n_bins
            n_bins = n_bins + 1
        bins.append(bin_idx)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_idx)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _pack(pieces: DataFrame, config: PackingConfig) -> DataFrame:
    indexed_pieces = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("item")
        )
    )
    length = col("row.length").cast("long")
    n_total, n_valid = indexed_pieces.agg(
        count("*"), count_if(length.between(1, config.capacity))
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length from 1 to {config.capacity}"
        )

    n_partitions = math.ceil(max(n_total, 1) / config.partition_items)
    levels = []
    items = indexed_pieces.select(
        "item", length.alias("length"), xxhash64("row.doc_id", "row.piece").alias("tie")
    )
    items = items.withColumn("partition", pmod("tie", lit(n_partitions)))
    n_branches = n_partitions
    while True:
        packer = _make_partition_packer(config, len(levels))
        placements = items.groupBy("partition").applyInArrow(
            packer, "item long, bin long, offset long, rising long"
        )
        levels.append(materialize(placements))
        n_branches = math.ceil(n_branches / config.fan_in)
        if n_partitions == 1 or not (
            next_level := _build_next_level(levels[-1], n_branches, config)
        ):
            break
        items, n_partitions = next_level
    layout = reduce(_compose_placements, reversed(levels))
    return indexed_pieces.join(layout, "item").select(
        "row.*", col("bin").alias("sequence_id"), "offset"
    )


def _build_next_level(
    placements: DataFrame, n_branches: int, config: PackingConfig
) -> tuple[DataFrame, int] | None:
    """Return a level's underfull bins as items, with the partition count they need, or None if no two can be merged.

    If two bins fit together, at least one is half full or less. Such bins go to the first `n_branches` partitions,
    and the two emptiest always share a partition, so the tree ends at most one level after reaching a single branch.
    """
    item, length = col("item"), col("length")
    bins = (
        placements.where(isnotnull("rising"))
        .select("bin", "rising", "bin")
        .toDF("item", "length", "tie")
    )
    emptiest_bins = bins.orderBy(length, item).take(2)
    if (
        len(emptiest_bins) < 2
        or sum(row.length for row in emptiest_bins) > config.capacity
    ):
        return None
    # A bin that cannot be merged with the emptiest bin cannot be merged with any other, at this or any later level.
    bins = bins.where(length + emptiest_bins[0].length <= config.capacity)
    n_partitions = math.ceil(bins.count() / config.partition_items)
    partition_key = (
        when(item.isin([row.item for row in emptiest_bins]), 0)
        .when(
            2 * length <= config.capacity,
            shiftright(item, _PARTITION_SHIFT) % n_branches,
        )
        .otherwise(xxhash64(item))
    )
    return (
        bins.withColumn("partition", pmod(partition_key, lit(n_partitions))),
        n_partitions,
    )


def _compose_placements(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Reassign the items of each promoted `inner` bin to its `outer` bin, shifting their offsets accordingly."""
    joined = inner.join(
        outer.select("item", "bin", "offset").toDF("bin", "outer_bin", "shift"),
        "bin",
        "left",
    )
    offset = col("offset") + zeroifnull("shift")
    return joined.select(
        "item", coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
    )


def _make_partition_packer(config: PackingConfig, level: int):
    """A function that packs one partition. The first item of a bin that goes up has the bin's fill in `rising`."""

    def pack_partition(items: pa.Table) -> pa.Table:
        items = items.sort_by(
            [("length", "descending"), ("tie", "ascending"), ("item", "ascending")]
        )
        lengths = items["length"].to_numpy()
        bins, offsets = map(np.array, pack_best_fit(lengths.tolist(), config.capacity))
        bin_sizes = np.bincount(bins, lengths).astype(np.int64)
        is_underfull = bin_sizes < config.capacity - config.slack
        base_bin_id = (
            level << _LEVEL_SHIFT | items["partition"][0].as_py() << _PARTITION_SHIFT
        )
        promoted_sizes = pa.array(
            bin_sizes[bins], mask=~is_underfull[bins] | (offsets > 0)
        )
        return pa.table(
            {
                "item": items["item"],
                "bin": base_bin_id + bins,
                "offset": offsets,
                "rising": promoted_sizes,
            }
        )

    return pack_partition
