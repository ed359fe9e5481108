"""Encode text as token ids using a byte-level BPE tokenizer loaded from a `tokenizers` JSON file."""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from chatsieve.llm.batches import MemoCache, cache_per_worker, map_text_table
from chatsieve.llm.bpe import MergeRules
from chatsieve.llm.chunks import WHITE_SPACE, map_chunks
from chatsieve.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read tokenizer JSON from a local path or Spark-readable URI, defaulting to DEFAULT_TOKENIZER in TOKENIZER_DIR.

    Raises ValueError unless the tokenizer is plain byte-level BPE, because others may use context across chunks.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
            )
        path = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    tokenizer_json = (
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    ).decode()
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
    )
    for token in config["added_tokens"]:
        is_bracketed = re.fullmatch(f"[<\\[][^{WHITE_SPACE}]+", token["content"])
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            not is_bracketed,
        ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class Encoder:
    """Produces the same ids as `tokenizers`, but encodes plain words several times faster using prefix tables."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges = MergeRules(json.loads(tokenizer_json)["model"]["merges"])
        symbols = sorted(self._merges.numbers, key=self._merges.numbers.get)
        self._ids = np.array(list(map(self._tokenizer.token_to_id, symbols)), "<u4")
        self._by_chunk = MemoCache(self._chunk_ids)

    def _chunk_ids(self, chunk: str) -> bytes:
        return np.array(
            self._tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _piece_ids(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token end positions and ids by backtracking from the end of each piece, one token at a time."""
        last_tokens, _ = self._merges.prefix_tables(data, boundaries)
        is_token_end = np.zeros(len(data), bool)
        starts = boundaries[:-1]
        positions = boundaries[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._merges.sizes[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return np.flatnonzero(is_token_end), self._ids[last_tokens[is_token_end]]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, offsets = map_chunks(texts, self._piece_ids, self._by_chunk.__getitem__)
        return [ids[start:end] for start, end in pairwise(offsets)]


def tokenize_documents(
    docs: DataFrame, eos_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Return `doc_id` and `ids`: the text's token ids followed by `eos_id`, packed as little-endian uint32 values.

    Null text is treated as empty. Special token strings in the text are encoded as those special tokens.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer(docs.sparkSession, tokenizer)
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [ids.tobytes() + eos_bytes for ids in get_encoder().encode(texts)],
            pa.binary(),
        )

    return map_text_table(encode, "ids", "BINARY", docs).drop("n_bytes")
