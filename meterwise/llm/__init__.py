"""Training-corpus operators: deduplication, filtering, mixing, packing and token files."""
