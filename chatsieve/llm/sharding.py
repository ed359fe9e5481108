"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots, and a small map assigns each slot to a shard. Rebalancing for new data or a different
shard count updates that map, moving a few whole slots instead of redistributing every record. Records are processed
only with DataFrame functions; just one total per slot is collected to the driver.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from chatsieve.llm.numbering import lookup_literal, row_number_in_group, totals
from chatsieve.sources import files
from chatsieve.sources.outputs import read_or_materialize, write_partitioned_table
from chatsieve.sources.workspace import checkpoint

DEFAULT_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 16

_NO_SHARD = -1


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping. Records in an `overfull` slot are rehashed individually across all slots."""

    version: int
    shards: tuple[int, ...]
    overfull: frozenset[int] = frozenset()

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Read the given version (the latest by default), or return None if the folder contains no map."""
        versions = [
            int(name.removeprefix("version="))
            for name in files.list_names(spark, folder)
        ]
        if not versions:
            return None
        version = max(versions) if version is None else version
        slots = sorted(spark.read.parquet(f"{folder}/version={version}").collect())
        return cls(
            version,
            tuple(row.shard for row in slots),
            frozenset(row.slot for row in slots if row.overfull),
        )

    def write(
        self, spark: SparkSession, folder: str, slot_bytes: Sequence[int]
    ) -> None:
        """Write this version as a table of `slot`, `shard`, `overfull` and `n_bytes`, keeping earlier versions."""
        slot = col("id")
        slots_df = spark.range(0, len(self.shards), numPartitions=1).select(
            slot.cast("int").alias("slot"),
            self.shard_of(slot).alias("shard"),
            slot.isin(sorted(self.overfull)).alias("overfull"),
            lookup_literal(slot_bytes, slot).alias("n_bytes"),
        )
        read_or_materialize(spark, f"{folder}/version={self.version}", lambda: slots_df)

    def slot_of(self, group_hash: Column, row_hash: Column) -> Column:
        primary_slot = pmod(group_hash, len(self.shards))
        fallback_slot = pmod(row_hash, len(self.shards))
        return (
            when(primary_slot.isin(sorted(self.overfull)), fallback_slot)
            .otherwise(primary_slot)
            .cast("int")
        )

    def shard_of(self, slot: Column) -> Column:
        return lookup_literal(self.shards, slot).cast("int")


def rebalance_slots(
    shards: Sequence[int], slot_bytes: Sequence[int], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Return a slot-to-shard assignment that balances shard sizes while moving few slots.

    Each shard keeps the slots that fit within the target (mean) size; the rest go, largest first, to the smallest
    shard. A valid assignment changes only if the max-min size spread shrinks by more than `tolerance` of the target.
    """
    target_bytes = sum(slot_bytes) / n_shards
    proposed = list(shards)
    loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        if (
            0 <= shards[slot] < n_shards
            and loads[shards[slot]] + slot_bytes[slot] <= target_bytes
        ):
            loads[shards[slot]] += slot_bytes[slot]
        elif slot_bytes[slot]:
            unassigned_slots.append(slot)
        else:
            proposed[slot] = slot % n_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, proposed[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], proposed[slot]))

    def get_spread(assignment: Sequence[int]) -> int:
        shard_bytes = [0] * n_shards
        for shard, n_bytes in zip(assignment, slot_bytes, strict=True):
            shard_bytes[shard] += n_bytes
        return max(shard_bytes) - min(shard_bytes)

    is_valid = all(0 <= shard < n_shards for shard in shards)
    return tuple(
        shards
        if is_valid
        and get_spread(shards) - get_spread(proposed) <= tolerance * target_bytes
        else proposed
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_folder: str,
    *,
    group: str = "text",
    n_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add `virtual_slot`, `shard`, `position` (contiguous from 0 within each shard) and `map_version` to every row.

    The latest map in `map_folder` is rebalanced for these rows and written as a new version if it changes.
    `n_slots` applies only to the first version. Concurrent writers to the folder are not supported.

    Rows with the same `group` value share a slot, and therefore a shard, unless that slot has ever exceeded the target
    shard size, in which case they are rehashed by `doc_id` and `text`. Nulls hash like any other value, and duplicate
    rows each get a position. Empty input returns no rows. Existing columns with the four names are overwritten.
    """
    spark = docs.sparkSession
    previous_map = SlotMap.read(spark, map_folder) or SlotMap(0, (_NO_SHARD,) * n_slots)
    n_slots = len(previous_map.shards)
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            f"the number of shards must lie between 1 and the {n_slots} slots"
        )

    hashed_df = docs.select(
        struct("*").alias("row"),
        xxhash64(group).alias("group_hash"),
        xxhash64("doc_id", "text").alias("row_hash"),
        record_size().alias("size"),
    )
    metadata_df = checkpoint(hashed_df.drop("row"))
    hash_cols = (col("group_hash"), col("row_hash"))
    slot_bytes = totals(metadata_df, pmod("group_hash", n_slots), n_slots, col("size"))
    target_bytes = sum(slot_bytes) / n_shards
    overfull = {
        slot for slot, n_bytes in enumerate(slot_bytes) if n_bytes > target_bytes
    }
    slot_map = replace(previous_map, overfull=previous_map.overfull | overfull)
    if slot_map.overfull:
        slot_bytes = totals(
            metadata_df, slot_map.slot_of(*hash_cols), n_slots, col("size")
        )
    slot_map = replace(
        slot_map,
        shards=rebalance_slots(previous_map.shards, slot_bytes, n_shards, tolerance),
    )
    if slot_map != previous_map:
        slot_map = replace(slot_map, version=previous_map.version + 1)
        slot_map.write(spark, map_folder, slot_bytes)

    slot = slot_map.slot_of(*hash_cols)
    shard = slot_map.shard_of(slot)
    position = row_number_in_group(
        metadata_df, shard, totals(metadata_df, shard, n_shards), col("row_hash")
    )
    new_cols = {
        "virtual_slot": slot,
        "shard": shard,
        "position": position,
        "map_version": lit(slot_map.version),
    }
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*new_cols).columns
    ]
    return hashed_df.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def write_shards(assigned_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of `assign_shards` partitioned by shard, and return the written table.

    Multiple tasks write to the same shard, each writing its own position ranges in sorted order.
    """
    return write_partitioned_table(
        assigned_df.sortWithinPartitions("shard", "position"), folder, "shard"
    )
