"""Operators that prepare text corpora: identify, deduplicate, clean, mix, fingerprint and tokenize."""
