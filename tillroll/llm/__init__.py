"""Prepare web pages and documents as training data for language models.

Nothing else in the library depends on this subpackage. It requires the ``llm`` extra.
"""
