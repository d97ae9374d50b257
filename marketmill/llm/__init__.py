"""Turn a text corpus into training data for language models.

The operators clean (``quality``, ``toxicity``, ``secrets``, ``licenses``), deduplicate
(``jaccard``, ``embeddings``), score (``language_model``) and format (``bpe``, ``chat``,
``packing``) documents. Nothing else in the library depends on this package.
"""
