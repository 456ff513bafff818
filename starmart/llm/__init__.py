"""Text corpus preparation for language model training: filtering, deduplication, encoding and packing."""
