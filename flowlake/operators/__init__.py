"""DataFrame operators: quality profiles, relational steps, rule matching."""
