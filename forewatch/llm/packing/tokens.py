"""Tokenize texts and count their tokens using a byte-level BPE vocabulary."""

import base64
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from forewatch.llm.support.batches import (
    MEGABYTE,
    to_bytes,
    to_strings,
    concat_ranges,
    make_text_udf,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization regex that byte-level BPE uses to split a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Produces the same splits. The regex engine stores a backtracking entry per repetition and fails
# at one million, so long whitespace runs are matched in blocks.
_BLOCKWISE_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{4096})*\s+(?!\S)")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Larger batches deduplicate more words, but a batch uses about 30 times its size in memory.
_CHUNK_BYTES = 2 * MEGABYTE


def read_encoding(
    vocabulary_file: str | None = None, pattern: str = _BLOCKWISE_PATTERN
) -> tiktoken.Encoding:
    """Load a BPE rank file, defaulting to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory.

    `END_OF_TEXT` is assigned the token id after the highest rank.
    """
    if vocabulary_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass a vocabulary file, or set TOKENIZER_DIR to a folder of them"
            )
        vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    lines = map(bytes.split, Path(vocabulary_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(vocabulary_file).stem,
        pat_str=pattern,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: max(ranks.values()) + 1},
    )


def count_tokens(text: Column | str, vocabulary_file: str | None = None) -> Column:
    """Return the exact token count of the full text, or 0 if it is null or empty.

    The vocabulary is serialized with the UDF, so only the driver needs the file.
    """
    encoding = read_encoding(vocabulary_file)
    return make_text_udf(lambda texts: _count(encoding, texts), "long", _CHUNK_BYTES)(
        text
    )


def encode_tokens(text: Column | str, vocabulary_file: str | None = None) -> Column:
    """Return the ids of the tokens counted by `count_tokens`, followed by `END_OF_TEXT`."""
    encoding = read_encoding(vocabulary_file)
    return make_text_udf(
        lambda texts: _encode(encoding, texts), "array<int>", _CHUNK_BYTES
    )(text)


def _count(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    distinct_chunks, chunk_ids, text_offsets = _split_distinct_chunks(texts)
    lengths = np.fromiter(map(len, map(encoding.encode_ordinary, distinct_chunks)), int)
    return pa.array(np.diff(np.append(0, np.cumsum(lengths[chunk_ids]))[text_offsets]))


def _encode(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.Array:
    distinct_chunks, chunk_ids, text_offsets = _split_distinct_chunks(texts)
    encoded = list(map(encoding.encode_ordinary, distinct_chunks))
    lengths = np.fromiter(map(len, encoded), int)
    flat_tokens = np.fromiter(chain.from_iterable(encoded), np.int32)
    tokens = flat_tokens[
        concat_ranges((np.cumsum(lengths) - lengths)[chunk_ids], lengths[chunk_ids])
    ]
    offsets = np.append(0, np.cumsum(lengths[chunk_ids]))[text_offsets]
    tokens_with_eot = np.insert(tokens, offsets[1:], encoding.eot_token)
    return pa.ListArray.from_arrays(
        (offsets + np.arange(len(offsets))).astype(np.int32), tokens_with_eot
    )


def _split_distinct_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct chunks, each chunk's dictionary index, and each text's chunk offset.

    Texts are split just before the space that precedes a word. No token spans that boundary, so
    each distinct chunk only needs to be encoded once.
    """
    text_bytes = to_bytes(texts)
    byte_offsets = np.cumsum([0, *map(len, text_bytes)])
    data = np.frombuffer(b"".join([*text_bytes, b"\0"]), np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    next_bytes = data[spaces + 1]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[
        spaces[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return (
        to_strings(chunks.dictionary),
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, byte_offsets),
    )
