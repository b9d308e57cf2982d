"""DataFrame-in, DataFrame-out operators of snapshot change tracking."""
