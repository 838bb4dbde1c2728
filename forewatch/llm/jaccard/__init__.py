"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from forewatch.llm.jaccard.join import drop_near_duplicates, jaccard_components

__all__ = ["drop_near_duplicates", "jaccard_components"]
