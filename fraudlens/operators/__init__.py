"""DataFrame -> DataFrame transformations: detection, checks, reports, graph, synthetic data."""
