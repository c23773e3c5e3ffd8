"""Column functions: masking hashes, keyed pseudonyms, free-text patterns, rendering."""
