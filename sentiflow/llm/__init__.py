"""Preparation of language-model training text: deduplication, extraction, filtering, mixing, encoding."""
