import struct
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatsieve.llm import queries
from chatsieve.llm.packing import assemble_sequences, pack_pieces, split_token_pieces
from chatsieve.llm.packing_plan import (
    fit_repeats,
    enumerate_exact_patterns,
    plan_sequences,
)
from chatsieve.llm.tokenizer import Encoder, read_tokenizer
from tests.llm.support import documents, edge_case_rows, tricky_texts


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(doc_id, ids: list[int], capacity: int) -> list[tuple]:
    ends = sorted(range(len(ids), 0, -capacity))
    spans = enumerate(zip([0, *ends], ends, strict=False))
    return [
        (doc_id, piece, start, end - start, as_bytes(ids[start:end]))
        for piece, (start, end) in spans
    ]


def count_sequences(rows, capacity: int) -> int:
    """Assert that the packed sequences have no overlaps, gaps or overflow, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(read_tokenizer(spark))


@settings(max_examples=1000, deadline=None)
@given(tricky_texts())
def test_token_ids_match_reference_tokenizer(encoder, encode, texts):
    assert [
        ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
    ] == list(map(encode, texts))


def test_splits_and_packs_sample_documents_with_low_padding(
    spark, tables, sample_texts, encode
):
    rows = queries.packed_sequences(spark, tables).collect()
    pieces = [
        piece
        for doc_id, text in sample_texts.items()
        for piece in reference_chunks(doc_id, [*encode(text), 0], 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert count_sequences(rows, 2048) <= 1.005 * ceil(
        sum(row.length for row in rows) / 2048
    )


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = [0] * (len(counts) + 1)
    for contents, repeats in plan_sequences([0, *counts]):
        assert repeats > 0 and 0 < sum(
            length * n_pieces for length, n_pieces in contents
        ) <= len(counts)
        for length, n_pieces in contents:
            assigned_counts[length] += n_pieces * repeats
    assert assigned_counts == [0, *counts]


def test_exact_patterns_find_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([44, 28, 28] * 600, minlength=101)
    patterns = enumerate_exact_patterns(histogram)
    assert patterns.tolist() == [[44, 28, 28]]
    assert fit_repeats(patterns, histogram) == pytest.approx([600])
    assert sum(layout.repeats for layout in plan_sequences(histogram.tolist())) == 600


def test_plan_size_and_padding_stay_small_for_billions_of_pieces():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, 2_000_000).astype(int) % 2048 + 1
    )
    layouts = plan_sequences((5_000 * np.bincount(lengths)).tolist())
    assert len(layouts) < 50_000
    assert (
        sum(layout.repeats for layout in layouts) < 1.002 * 5_000 * lengths.sum() / 2048
    )


def test_edge_case_rows_round_trip_through_sequences(spark, encode):
    rows = [
        *edge_case_rows(),
        *((doc_id, "one common length") for doc_id in range(200)),
        (200, " a" * 63),
        (201, " a" * 64),
    ]
    packed_df = pack_pieces(
        split_token_pieces(documents(spark, rows, clashing=True), 64), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(pieces, 64) == len(sequences)
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in pieces
    ]
    expected = [
        piece
        for doc_id, text in rows
        for piece in reference_chunks(doc_id, [*encode(text), 0], 64)
    ]
    assert Counter(actual) == Counter(expected)


def test_preserves_extra_columns_and_validates_lengths(spark):
    pieces_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, 5 AS length, 'a' AS row, 'b' AS place, 'c' AS offset"
    )
    assert pack_pieces(pieces_df, 8).collect() == [(1, 0, 5, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_pieces(pieces_df, 4)


def test_handles_empty_input(spark):
    assert pack_pieces(split_token_pieces(documents(spark, []))).collect() == []
