"""Domain-independent DataFrame operators: joins, ranking, merges and graph algorithms."""
