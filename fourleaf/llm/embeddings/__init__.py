"""Near-duplicate detection for embeddings using robust-pruned graphs on overlapping shards. Entry point: `dedup`."""
