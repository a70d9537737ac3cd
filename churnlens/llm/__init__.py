"""Training-data operators: filtering, deduplication, mixing, packing and search over text corpora."""
