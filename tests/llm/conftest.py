import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chatsieve.llm.tokenizer import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a full text to token IDs using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
