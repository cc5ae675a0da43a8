"""DataFrame operators: histograms, relational steps, graphs and clustering."""
