"""Corpus preparation for language-model training: filters, near-duplicates, extraction, sharding, packing.

Each module holds one operation from DataFrame to DataFrame; ``jobs`` applies them to a folder of tables.
"""
