"""Hashed word shingling and a global ordering of shingles by ascending frequency."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillhouse.llm.batches import slice_batches, split_words

ASCII_LOWER_CASE = bytes(range(256)).lower()
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

COUNTER_BITS = 22
# The counters are broadcast, and take 256 MB at this limit.
MAX_COUNTER_BITS = 26
COUNTERS_PER_CHUNK = 1 << 12


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def links(
        self, size_sum: np.ndarray | int, difference_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets match, given the sum of their sizes and the size of their symmetric difference."""
        return 100 * (size_sum - difference_size) >= self.percent * (
            size_sum + difference_size
        )

    def overlap_needed(self, size_sum: np.ndarray) -> np.ndarray:
        return -(-self.percent * size_sum // (100 + self.percent))

    def largest_partner(self, size: int, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that matches one of ``size``, given ``overlap`` shared shingles."""
        return overlap * (100 + self.percent) // self.percent - size


@dataclass(frozen=True)
class RarityOrder:
    """Orders shingles by approximate frequency, using a fixed number of hashed counters.

    Any global order gives correct results; rarest first keeps posting lists short.
    """

    counters: Broadcast

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        counters = self.counters.value
        return counters[shingles & (len(counters) - 1)].astype(np.int64)

    def rarest_first(self, shingles: np.ndarray) -> np.ndarray:
        """Reorder hash-sorted shingles by ascending frequency; ties stay in ascending hash order."""
        sort_keys = (self.counts(shingles) << 31) | np.arange(len(shingles))
        return shingles[np.sort(sort_keys) & (2**31 - 1)]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words yields one shingle."""
    words = split_words(texts, ASCII_LOWER_CASE)
    vocabulary = words.vocabulary.view(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles never cross text boundaries and short texts fill a whole shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded), np.uint64)
    for offset in range(width):
        hashes[: len(padded) - offset] += padded[offset:]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    hashes, n_words = hashes.view(np.int64), np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def iter_rows_with_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each row without its ``text`` column, paired with that text's shingle set."""
    for batch in slice_batches(batches, "text"):
        yield from zip(
            batch.drop_columns("text").to_pylist(), shingle_sets(batch["text"], width)
        )


def count_shingles(
    docs: DataFrame, width: int, counter_bits: int = COUNTER_BITS
) -> RarityOrder:
    """Count the shingles of all documents in ``2 ** counter_bits`` hashed counters.

    Counts are pre-aggregated per partition, so individual shingles are never shuffled.
    """
    if not 12 <= counter_bits <= MAX_COUNTER_BITS:
        raise ValueError(f"counter_bits must lie between 12 and {MAX_COUNTER_BITS}")
    n_counters = 1 << counter_bits
    schema = "chunk long, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.uint32)
        for batch in slice_batches(batches, "text"):
            np.add.at(
                counters,
                np.concatenate(shingle_sets(batch["text"], width)) & (n_counters - 1),
                np.uint32(1),
            )
        yield from _serialise_counters(
            dict(enumerate(counters.reshape(-1, COUNTERS_PER_CHUNK)))
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(COUNTERS_PER_CHUNK, np.int64))
        for chunk_id, counts in _deserialise_counters(batches):
            totals[chunk_id] += counts
        yield from _serialise_counters(
            {
                chunk_id: total.clip(0, 2**32 - 1).astype(np.uint32)
                for chunk_id, total in totals.items()
            }
        )

    chunks = (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("chunk")
        .mapInArrow(merge_counts, schema)
    )
    merged_counters = np.zeros(n_counters, np.uint32)
    for chunk_id, counts in _deserialise_counters(chunks.toArrow().to_batches()):
        merged_counters.reshape(-1, COUNTERS_PER_CHUNK)[chunk_id] = counts
    return RarityOrder(docs.sparkSession.sparkContext.broadcast(merged_counters))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _serialise_counters(chunks: dict[int, np.ndarray]) -> list[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(1).compress
    rows = [
        {"chunk": chunk_id, "counts": compress(counts)}
        for chunk_id, counts in chunks.items()
        if counts.any()
    ]
    return [pa.RecordBatch.from_pylist(rows)] if rows else []


def _deserialise_counters(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in batch.to_pylist():
            yield row["chunk"], np.frombuffer(decompress(row["counts"]), np.uint32)
