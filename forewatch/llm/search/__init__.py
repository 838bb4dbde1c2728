"""Exact top-k maximum inner product search."""

from forewatch.llm.search.top_k import top_inner_products

__all__ = ["top_inner_products"]
