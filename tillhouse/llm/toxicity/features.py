"""Tokenization and feature extraction. A token is a run of ASCII alphanumeric or non-ASCII characters."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import TokenizedTexts, split_words

TOKEN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SEPARATORS_TO_SPACE = bytes(
    byte if TOKEN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
OUTER_PUNCTUATION = "«»“”„‘’¡¿…–— "

# Feature templates: the word, its suffix and its prefixes of these lengths. Prefixes generalise across inflections.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTH = 3
N_TEMPLATES = len(PREFIX_LENGTHS) + 2


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, SEPARATORS_TO_SPACE)


def token_features(tokens: pa.Array) -> pa.Array:
    """Return the features of all tokens as a flat array, ordered by template and then by token."""
    normalized = pc.utf8_lower(
        pc.utf8_trim(tokens.cast(pa.string()), OUTER_PUNCTUATION)
    )
    lengths = pc.utf8_length(normalized)

    def build_feature(name: str, *bounds: int) -> pa.Array:
        return pc.binary_join_element_wise(
            name, pc.utf8_slice_codeunits(normalized, *bounds), "="
        )

    prefixes = [
        pc.if_else(pc.greater(lengths, n), build_feature("stem", 0, n), f"length<={n}")
        for n in PREFIX_LENGTHS
    ]
    return pa.concat_arrays(
        [build_feature("word", 0), build_feature("ending", -SUFFIX_LENGTH), *prefixes]
    )


def build_feature_index(tokenized: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct features and a matrix of their indices, one row per template and one column per token."""
    encoded = token_features(tokenized.vocabulary).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().reshape(N_TEMPLATES, -1)[:, tokenized.codes],
    )


def lookup_feature_indices(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Look up token features in ``vocabulary``, one row per template. Unknown features map to ``len(vocabulary)``."""
    indices = pc.index_in(token_features(tokens), vocabulary).fill_null(len(vocabulary))
    return indices.to_numpy().reshape(N_TEMPLATES, -1)
