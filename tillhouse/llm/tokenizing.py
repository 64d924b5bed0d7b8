"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.batches import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    text_bytes,
)
from tillhouse.llm.shipping import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# A worker's token id cache is cleared once its distinct words exceed this many bytes.
MEMORY_BYTES = 32 << 20


def _byte_class(characters: str, *extra_bytes: int) -> np.ndarray:
    return np.isin(np.arange(256), [*characters.encode(), *extra_bytes])


ALPHANUMERIC = _byte_class(string.ascii_letters + string.digits)
PUNCTUATION = _byte_class(string.punctuation)
# Leading bytes of characters that cannot be whitespace. Multi-byte UTF-8 whitespace starts with C2 or E1 to E3.
VISIBLE = (
    ALPHANUMERIC | PUNCTUATION | _byte_class("", *range(0xC3, 0xE1), *range(0xE4, 0xF5))
)


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from ``$TOKENIZER_DIR``. Tasks receive it in their closure."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts without special tokens; special token strings in the input are treated as ordinary text.

    Byte-level BPE never merges across the start of a word. For such tokenizers, texts are pre-split there and
    each distinct piece is encoded once and cached. The ids are the same as when encoding the whole text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._by_pieces = _splits_at_word_boundaries(json.loads(definition))
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        if not self._by_pieces:
            return self._encode_each(texts.fill_null("").to_pylist())
        data, offsets = text_bytes(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        pieces = binary_array(data, split_offsets).dictionary_encode()
        id_bytes, piece_offsets = text_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(self.dtype),
            piece_offsets[np.searchsorted(split_offsets, offsets)]
            // self.dtype.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._known_pieces.nbytes > MEMORY_BYTES:
            self._known_pieces = self._known_ids = pa.array([], pa.large_binary())
        # Building the hash table on the small input and probing with the large cache is faster than the reverse.
        hits = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(misses)
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(misses)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.view(pa.large_string()).to_pylist()
        groups = (strings[start : start + 128] for start in range(0, len(strings), 128))
        ids, _ = self._encode_each(groups, is_pretokenized=True)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), text_bytes(pieces)[1]
        )
        return binary_array(ids, offsets * self.dtype.itemsize)

    def _encode_each(
        self, inputs: Iterable, is_pretokenized: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=is_pretokenized,
            add_special_tokens=False,
        )
        ids = [np.array(encode([item])[0].ids, self.dtype) for item in inputs]
        return np.concatenate([np.empty(0, self.dtype), *ids]), lengths_to_offsets(
            [len(part) for part in ids]
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder, which is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    carry: Sequence[str] = ("doc_id",),
    with_ids: bool = True,
) -> DataFrame:
    """Return the ``carry`` columns, ``n_tokens`` and optionally the untruncated ``ids``. Null text has no tokens."""
    ship_library(docs.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)
    schema = docs.select(*carry).schema.add("n_tokens", "long")
    ids_ddl = ", ids array<int>" if with_ids else ""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = worker_encoder(definition).encode(batch["text"])
            columns = {name: batch[name] for name in carry} | {
                "n_tokens": np.diff(offsets)
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(
        encode_batches, schema.toDDL() + ids_ddl
    )


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and definition.get("normalizer") is None
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer regex starts a new match regardless of context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    starts_word = VISIBLE[after]
    newline_before_word = (before == ord("\n")) & starts_word
    is_boundary[:-2] = (before == ord(" ")) & starts_word | newline_before_word
    is_boundary[1:-1] |= ALPHANUMERIC[before] & PUNCTUATION[after] | newline_before_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
