"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Nothing else in the library depends on this package. Its operators select only the columns they
need, usually ``doc_id`` and ``text``, so extra input columns cannot collide with internal ones.
"""
