"""Text operators for building training data: filters, near-duplicates, tokens, shards and threads."""
