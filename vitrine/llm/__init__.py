"""Prepare text corpora for language model training: filtering, cleaning, scoring and mixing.

Nothing else in the library depends on this package.
"""
