"""Operators for preparing text corpora: language, quality, duplicates, private data, mixing, tokens and chat."""
