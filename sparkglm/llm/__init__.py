"""Preparation of training text: deduplication, filtering, counting, mixing and sharding of documents."""
