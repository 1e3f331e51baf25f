"""Preparing text collections for language-model training: dedup, filters, scoring, packing, sharding."""
