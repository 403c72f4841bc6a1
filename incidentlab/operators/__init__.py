"""DataFrame-in, DataFrame-out operators over incident tables."""
