"""Clustering algorithms, cluster quality metrics and 2D embeddings."""
