"""DataFrame-in, DataFrame-out operators of the collocation jobs."""
