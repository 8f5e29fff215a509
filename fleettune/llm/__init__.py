"""Text corpus preparation for language model training: filtering, deduplication, tokenization, packing and archiving.

The rest of the library does not depend on this package. ``queries`` runs its operators on a directory of tables.
"""
