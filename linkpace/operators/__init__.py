"""DataFrame operators for core position statistics and skew-tolerant transformations."""
