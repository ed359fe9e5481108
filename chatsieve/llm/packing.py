"""Pack documents into training sequences with little padding, splitting only those longer than a sequence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chatsieve.llm.numbering import row_number_in_group, totals
from chatsieve.llm.packing_plan import SequenceLayout, plan_sequences
from chatsieve.llm.tokenizer import ID_BYTES, tokenize_documents
from chatsieve.sources.workspace import checkpoint

SEQUENCE_TOKENS = 2048
END_ID = 0


def split_token_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize and split each document, returning `doc_id`, a zero-based `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, and every piece after the first is full. Null or empty text
    produces a single piece containing `end_id`. Every row is treated as a document, including duplicates and rows
    with a null id. Other columns are ignored.
    """
    n_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    piece = col("piece")
    last_piece = floor((n_tokens - 1) / capacity)
    end = n_tokens - (last_piece - piece) * capacity
    start = greatest(end - capacity, lit(0))
    ids = col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int")
    )
    return (
        tokenize_documents(docs, end_id, tokenizer)
        .withColumn("piece", explode(sequence(lit(0), last_piece.cast("int"))))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )
    )


def _locate_piece(
    spark: SparkSession,
    layouts: list[SequenceLayout],
    length: Column,
    row_number: Column,
) -> Column:
    """Return a piece's `sequence_id` and `offset`, given its row number among pieces of the same length."""
    runs, first_sequence = [], 0
    for contents, repeats in layouts:
        offset = 0
        for piece_length, copies in contents:
            runs.append(
                (piece_length, first_sequence, offset, copies, copies * repeats)
            )
            offset += piece_length * copies
        first_sequence += repeats
    broadcast_runs = spark.sparkContext.broadcast(
        np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    )

    @arrow_udf("sequence_id BIGINT, offset BIGINT")
    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        piece_lengths, first_sequences, offsets, copies, run_sizes = (
            broadcast_runs.value
        )
        run_starts = np.cumsum(run_sizes) - run_sizes
        global_idx = run_starts[np.searchsorted(piece_lengths, lengths)] + np.asarray(
            row_numbers
        )
        run_idx = np.searchsorted(run_starts, global_idx, side="right") - 1
        repeat_idx, copy_idx = np.divmod(
            global_idx - run_starts[run_idx], copies[run_idx]
        )
        columns = [
            first_sequences[run_idx] + repeat_idx,
            offsets[run_idx] + copy_idx * piece_lengths[run_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return assign_slots(length, row_number)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset`, both zero-based and contiguous, to rows with `doc_id`, `piece` and `length`.

    Only the length histogram is collected to the driver for `plan_sequences`. Pieces of each length are then
    numbered, with common lengths spread across many tasks, and assigned to the planned slots in order. Pieces of
    equal length are ordered by a hash of their id. Existing `sequence_id` and `offset` columns are overwritten and
    other columns are preserved. Empty input returns no rows. Raises ValueError if a length is null or outside the
    range 1 to `capacity`.
    """
    checkpointed = checkpoint(pieces.drop("sequence_id", "offset"))
    length = col("length")
    histogram = totals(
        checkpointed,
        when(length.between(1, capacity), length).otherwise(0),
        capacity + 1,
    )
    if histogram[0]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    row_number = row_number_in_group(
        checkpointed, length, histogram, xxhash64("doc_id", "piece")
    )
    slot = _locate_piece(
        pieces.sparkSession, plan_sequences(histogram), col("row.length"), col("number")
    )
    numbered = checkpointed.select(struct("*").alias("row"), row_number.alias("number"))
    return numbered.select("row", slot.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed `split_token_pieces` rows by `sequence_id` into `ids`, `doc_ids` and `offsets`."""
    grouped = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
