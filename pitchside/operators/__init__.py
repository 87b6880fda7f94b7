"""DataFrame-in, DataFrame-out operators for match analytics."""
