import os
from collections import Counter

import pytest
from hypothesis import example, given, settings

from chatsieve.llm import queries
from chatsieve.llm.token_counts import (
    PrefixCounter,
    chars_within_budget,
    count_prefix_tokens,
    tokens_in_prefix,
    total_tokens,
)
from chatsieve.llm.tokenizer import read_tokenizer
from tests.llm.support import documents, edge_case_rows, get_physical_plan, tricky_texts


@pytest.fixture(scope="module")
def counter(spark):
    return PrefixCounter(read_tokenizer(spark))


@settings(max_examples=1500, deadline=None)
@given(tricky_texts())
@example(["we'll see\n\n\n  it<|endoftext|> " + "=" * 150 + "a" * 70 + " " * 40])
def test_prefix_counts_match_reference_tokenizer(counter, encode, texts):
    expected = [
        [len(encode(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter.counts([text.encode() for text in texts]).to_pylist() == expected


def test_sample_document_counts_match_reference_tokenizer(
    spark, tables, sample_texts, encode
):
    rows = queries.token_counts(spark, tables).collect()
    assert len(rows) == len(sample_texts)
    for doc_id, n_bytes, n_tokens, over_limit, n_chars in rows:
        text = sample_texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(encode(text)),
            n_tokens > 512,
        )
        assert len(encode(text[:n_chars])) <= 512
        assert n_chars == len(text) or len(encode(text[: n_chars + 1])) > 512


def test_budget_queries_handle_non_monotonic_stored_counts(spark, encode, tmp_path):
    text = "An extraordinary misunderstanding"
    counts = [len(encode(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    count_prefix_tokens(documents(spark, [(1, text)])).write.parquet(
        str(tmp_path / "counts")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts"))

    max_prefix_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(5)
    ]
    assert list(counts_df.select(*map(chars_within_budget, range(-1, 5))).first()) == [
        None,
        *max_prefix_lengths,
    ]
    assert list(counts_df.select(*map(tokens_in_prefix, [0, 11, 999])).first()) == [
        0,
        counts[11],
        counts[-1],
    ]


def test_handles_edge_case_rows(spark, encode):
    counts_df = count_prefix_tokens(documents(spark, edge_case_rows(), clashing=True))
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(
        counts_df.select("doc_id", "n_bytes", total_tokens()).collect()
    ) == Counter(expected)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_prefix_tokens(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
