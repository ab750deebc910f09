"""Column expressions: broadcast clock, text rules, metric block, request lines."""
