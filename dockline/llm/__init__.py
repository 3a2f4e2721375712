"""Text preprocessing for language-model training: filtering, deduplication, redaction and tokenization.

The operators take documents as a DataFrame with ``doc_id`` and ``text``. Nothing else in dockline
depends on this package.
"""
