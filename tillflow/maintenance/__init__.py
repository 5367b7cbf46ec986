"""Table maintenance: compaction, deduplication, merges and summaries."""
