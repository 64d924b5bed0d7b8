"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output formats.

The rest of the library does not depend on this package.
"""
