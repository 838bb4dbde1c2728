"""Prefix trie over conversation turns, with the tokens saved by prefix sharing."""

from forewatch.llm.trie.build import prefix_trie

__all__ = ["prefix_trie"]
