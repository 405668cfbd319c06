"""Writers: exports, table replacement, keyed upserts, compaction, stream appends."""
