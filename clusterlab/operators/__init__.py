"""DataFrame operators: cleaning, indexing, k-means, agglomerative clustering, ranking, graphs."""
