"""Mix overlapping sources to target weights while minimizing document repetition."""

from forewatch.llm.mixing.mixture import cyclic_weights, mix_sources, repeat_documents

__all__ = ["cyclic_weights", "mix_sources", "repeat_documents"]
