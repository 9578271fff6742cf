"""Text preprocessing for language models: deduplication, scoring, tokenization, packing, archiving and search.

Nothing else in the library imports this subpackage.
"""
