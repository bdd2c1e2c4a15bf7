"""Jobs and named queries assembled from the operators."""
