"""Training-data preparation: filters, deduplication, scoring and packing of text corpora."""
