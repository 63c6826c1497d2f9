"""General-purpose log maintenance: compaction, deduplication, decoding and auditing."""
