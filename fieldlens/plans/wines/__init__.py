"""Wine analysis: quality regression, dimensionality reduction and clustering."""
