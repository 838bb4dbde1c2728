"""K-means clustering of integer vectors, using exact arithmetic for deterministic results."""

from forewatch.llm.clustering.lloyd import Clustering, assign_clusters, cluster_vectors

__all__ = ["Clustering", "assign_clusters", "cluster_vectors"]
