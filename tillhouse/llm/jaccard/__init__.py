"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (VLDB 2017):

1. ``shingles`` converts each text to a shingle set, ordered by ascending frequency.
2. ``cells`` delta-encodes a set against a highly similar set, called its anchor.
3. ``index`` builds an inverted index of cells by their rarest shingles and finds candidates with positional filtering.
4. ``answers`` compares two anchors once and derives the results for all sets encoded against them.

``join`` combines the steps. No step loses a matching pair: the frequency and similarity heuristics only save work.
"""
