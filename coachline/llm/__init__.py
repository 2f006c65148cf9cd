"""Preparation of text for training language models: deduplication, packing, cleaning, formatting and archives.

Nothing else in the library depends on this subpackage.
"""
