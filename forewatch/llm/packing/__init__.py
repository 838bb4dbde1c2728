"""Pack documents into token-budget batches using length buckets that minimize padding."""

from forewatch.llm.packing.batching import pack_batches, pack_texts
from forewatch.llm.packing.buckets import optimal_boundaries
from forewatch.llm.packing.tokens import count_tokens, encode_tokens

__all__ = [
    "count_tokens",
    "encode_tokens",
    "optimal_boundaries",
    "pack_batches",
    "pack_texts",
]
