"""Operators for preparing text corpora: counting and storing tokens, filtering,
deduplicating, mixing, packing and scoring documents."""
