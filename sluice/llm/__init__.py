"""Operators for building language-model training corpora: tokenizing, counting,
scoring, deduplicating, filtering and mixing documents at scale."""
