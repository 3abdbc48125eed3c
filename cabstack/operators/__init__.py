"""DataFrame building blocks: filters, aggregates, top-k, zone joins, checks, merges, sinks, retrieval."""
