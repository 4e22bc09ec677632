"""Text corpus preprocessing for language-model training: filtering, deduplication, privacy, tokenization and packing.

Nothing else in the library imports this package. It requires ``regex``, ``tokenizers``, ``xxhash`` and ``zstandard``.
"""
