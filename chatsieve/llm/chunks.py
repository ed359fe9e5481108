"""Split texts into chunks (a word plus its leading whitespace) so each distinct chunk is processed only once.

A byte-level BPE tokenizer never merges a word with trailing whitespace, so chunks can be encoded independently.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode White_Space characters. Python's definition of whitespace includes four additional control codes.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

_CHUNK = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A plain chunk is a short Latin or Cyrillic word plus trailing punctuation. The tokenizer always splits the two.
_PUNCTUATION = '!"#$%&()*,.:;?'
PLAIN_CHUNK = f"[ \n]?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]{{1,40}}[{_PUNCTUATION}]{{0,8}}"


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's data and offset buffers. Inverse of `_to_binary_array`."""
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries and the starts of ASCII whitespace runs, except runs after possible Unicode whitespace."""
    is_space = (data == 0x20) | ((data >= 0x9) & (data <= 0xD))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _find_piece_boundaries(data: np.ndarray, chunk_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the tokenizer splits plain chunks: after a newline and before punctuation."""
    is_punctuation = np.isin(np.arange(256), list(_PUNCTUATION.encode()))[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[:-1] == 0xA) | (is_punctuation[1:] & ~is_punctuation[:-1])
    is_boundary[chunk_offsets] = True
    return np.flatnonzero(is_boundary)


def map_chunks(
    texts: list[bytes],
    encode_pieces: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    encode_chunk: Callable[[str], bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts chunk by chunk and return the concatenated numeric values and each text's offset into them.

    Plain chunks are passed to `encode_pieces` in one batch, as bytes and piece boundaries. It returns byte positions
    and one value per position. Other chunks are passed to `encode_chunk`, which returns values as packed bytes.
    """
    data, text_offsets = _from_binary_array(pa.array(texts, pa.large_binary()))
    boundaries = _find_chunk_boundaries(data, text_offsets)
    chunks = _to_binary_array(data, boundaries).dictionary_encode()
    is_plain = pc.match_substring_regex(
        chunks.dictionary.view(pa.large_string()), f"^{PLAIN_CHUNK}$"
    )

    plain_data, offsets = _from_binary_array(chunks.dictionary.filter(is_plain))
    positions, values = encode_pieces(
        plain_data, _find_piece_boundaries(plain_data, offsets)
    )
    others = [
        chunk.decode(errors="replace")
        for chunk in chunks.dictionary.filter(pc.invert(is_plain)).to_pylist()
    ]
    other_values = pa.array(
        [b"".join(map(encode_chunk, _CHUNK.findall(chunk))) for chunk in others],
        pa.large_binary(),
    )
    encoded = pa.concat_arrays(
        [
            other_values,
            _to_binary_array(values, positions.searchsorted(offsets) * values.itemsize),
        ]
    )

    indices = pc.subtract(pc.rank(is_plain), 1).take(chunks.indices)
    packed, offsets = _from_binary_array(encoded.take(indices))
    return (
        packed.view(values.dtype),
        offsets[boundaries.searchsorted(text_offsets)] // values.itemsize,
    )
