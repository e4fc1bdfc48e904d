"""Operators for preparing text corpora: sharding, filtering, deduplication,
extraction, tokenization and packing, each a function from DataFrame to DataFrame."""
