import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from chatsieve.llm import queries
from chatsieve.llm.sharding import SlotMap, assign_shards, rebalance_slots, write_shards
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)


def assert_contiguous_positions(shard_positions) -> None:
    by_shard = defaultdict(list)
    for shard, position in shard_positions:
        by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


def shard_imbalance(sizes, n_shards: int) -> float:
    loads = [0] * n_shards
    for shard, size in sizes:
        loads[shard] += size
    return (max(loads) - min(loads)) / (sum(loads) / n_shards)


def test_sample_documents_round_trip_through_balanced_shards_with_duplicates_colocated(
    spark, tables, sample_texts
):
    rows = queries.balanced_shards(spark, tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert shard_imbalance(((row.shard, row.size) for row in rows), 40) < 0.02
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        set(sample_texts.values())
    )
    assert_contiguous_positions((row.shard, row.slot) for row in rows)


def test_hot_key_is_distributed_across_shards(spark, tmp_path):
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(doc_id if doc_id % 3 else 0, 20))
            for doc_id in range(3000)
        ],
    )
    rows = assign_shards(docs, 10, str(tmp_path)).collect()
    assert shard_imbalance(((row.shard, len(row.text) + 16) for row in rows), 10) < 0.02
    assert len(SlotMap.read(spark, str(tmp_path)).overfull) == 1
    assert_contiguous_positions((row.shard, row.position) for row in rows)


def test_slot_map_version_increments_only_on_change_and_resharding_moves_few_rows(
    spark, tmp_path
):
    docs = documents(
        spark,
        [(doc_id, generate_prose(doc_id, 5 + doc_id % 30)) for doc_id in range(2000)],
    )
    map_dir = str(tmp_path)
    initial, rerun, resharded = (
        sorted(assign_shards(docs, n_shards, map_dir).collect())
        for n_shards in (10, 10, 11)
    )
    assert initial == rerun
    assert [rows[0].map_version for rows in (initial, rerun, resharded)] == [1, 1, 2]
    moved_rows = [
        old
        for old, new in zip(initial, resharded, strict=True)
        if old.shard != new.shard
    ]
    assert (
        0
        < sum(len(row.text) for row in moved_rows)
        < 0.11 * sum(len(row.text) for row in initial)
    )
    initial_map = SlotMap.read(spark, map_dir, version=1)
    assert all(initial_map.shards[row.virtual_slot] == row.shard for row in initial)


@pytest.mark.parametrize("n_shards", [1, 25, 41, 80])
def test_rebalance_slots_balances_load_for_any_shard_count(n_shards):
    slot_bytes = [Random(slot).randint(0, 1000) for slot in range(4096)]
    before = rebalance_slots([-1] * 4096, slot_bytes, 40, 0.02)
    after = rebalance_slots(before, slot_bytes, n_shards, 0.02)
    assert shard_imbalance(zip(after, slot_bytes, strict=True), n_shards) < 0.02
    moved_bytes = sum(
        size
        for old, new, size in zip(before, after, slot_bytes, strict=True)
        if old != new
    )
    assert moved_bytes / sum(slot_bytes) < abs(n_shards - 40) / max(n_shards, 40) + 0.01


def test_handles_edge_case_rows(spark, tmp_path):
    assigned_df = assign_shards(
        documents(spark, edge_case_rows(), clashing=True), 4, str(tmp_path / "map")
    )
    assert not re.search(
        "Python|Arrow|Join|SinglePartition", get_physical_plan(assigned_df)
    )
    rows = write_shards(assigned_df, str(tmp_path / "shards")).collect()
    assert Counter(row[:2] for row in rows) == Counter(edge_case_rows())
    assert {(row["row"], row["size"]) for row in rows} == {("extra", "extra")}
    assert_contiguous_positions((row.shard, row.position) for row in rows)


def test_handles_empty_input(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, []), 4, str(tmp_path / "map"))
    assert write_shards(assigned_df, str(tmp_path / "shards")).collect() == []
