"""DataFrame operators of the clustering engine."""
