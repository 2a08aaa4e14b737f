"""Cross-document line deduplication, prefiltered by a pair of Bloom filters. The entry point is `dedup`."""
