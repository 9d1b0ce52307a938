"""DataFrame transformations. Each takes and returns DataFrames, does no I/O
and collects nothing, so it serves batch tables and streams alike."""
