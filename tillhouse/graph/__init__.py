"""The knowledge graph, stored as a triples table.

A triples table follows :data:`tillhouse.sources.ntriples.TRIPLE_SCHEMA`. This package uses set semantics
throughout: duplicate rows do not affect results, so graphs can be combined with a plain union.
"""
