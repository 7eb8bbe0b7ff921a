"""Building blocks for preparing text corpora: deduplication, filtering, scoring, mixing, sharding."""
