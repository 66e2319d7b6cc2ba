"""Text corpus preparation for language-model training: cleaning, deduplication, scanning, mixing and packing.

Most operators take *documents*: rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
depends on this package.
"""
