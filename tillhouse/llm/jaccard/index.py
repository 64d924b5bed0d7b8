"""Candidate generation by prefix filtering, using an inverted index of each group's rarest shingles.

The position of the first shingle that two sets share gives an upper bound on their overlap (positional
filtering). Each position therefore has a ``reach``: the size of the largest set that could still match.
Posting lists are split into blocks by set size, each sorted by position. A probe reads only the blocks whose
set size is within its reach, and stops reading a block at the first entry whose reach is below the probe's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.batches import expand_ranges
from tillhouse.llm.jaccard.shingles import Similarity
from tillhouse.operators.joins import join_lookup

# Prefixes are long enough for matching sets to share this many posting lists, which filters out chance overlaps.
MIN_PREFIX_OVERLAP = 3
# Longer posting lists are split into segments, and each pair of segments is scanned independently.
SEGMENT_ENTRIES = 256
SCAN_ROWS = 4096


def index_entries(
    sets: Sequence[np.ndarray], similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle, size and reach of the index entries for ``sets``, each of which is sorted rarest first.

    Entries for the same shingle are merged, keeping the minimum size and maximum reach.
    """
    prefixes = [_prefix_entries(shingles, similarity) for shingles in sets]
    if len(prefixes) == 1:
        return prefixes[0]
    shingles, sizes, reaches = map(np.concatenate, zip(*prefixes))
    sort_order = np.argsort(shingles)
    unique_shingles, starts = np.unique(shingles[sort_order], return_index=True)
    return (
        unique_shingles,
        np.minimum.reduceat(sizes[sort_order], starts),
        np.maximum.reduceat(reaches[sort_order], starts),
    )


def candidate_groups(cells: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate group pairs (``left`` < ``right``), a superset of the pairs that contain matching sets."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan_posting_lists(batch, similarity)
            for batch in _rebatch_by_posting_list(batches)
        )

    posting_lists = (
        _split_posting_lists(_build_inverted_index(cells))
        .repartition("list")
        .sortWithinPartitions("list", "size", desc("reach"))
    )
    return (
        posting_lists.mapInArrow(scan_partition, "left long, right long, needed long")
        .groupBy("left", "right")
        .agg((count("*") >= F.min("needed")).alias("enough"))
        .where("enough")
        .drop("enough")
    )


def _prefix_entries(
    shingles: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = len(shingles)
    prefix = shingles[: size * (100 - similarity.percent) // 100 + MIN_PREFIX_OVERLAP]
    max_overlap = np.minimum(
        size + MIN_PREFIX_OVERLAP - 1 - np.arange(len(prefix)), size
    )
    return (
        prefix,
        np.full(len(prefix), size),
        similarity.largest_partner(size, max_overlap),
    )


def _build_inverted_index(cells: DataFrame) -> DataFrame:
    entry = inline(arrays_zip("entry_shingles", "entry_sizes", "entry_reaches")).alias(
        "shingle", "size", "reach"
    )
    merged_entries = (
        cells.where("n_parts > 1")
        .select("group", entry)
        .groupBy("group", "shingle")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    return cells.where("n_parts = 1").select("group", entry).unionByName(merged_entries)


def _split_posting_lists(entries: DataFrame) -> DataFrame:
    """Drop single-entry posting lists and split long ones into pairs of segments.

    ``side`` distinguishes the two segments of a pair; 0 marks a segment paired with itself.
    """
    segment_counts = (
        entries.groupBy("shingle")
        .count()
        .where(col("count") > 1)
        .select("shingle", ceil(col("count") / SEGMENT_ENTRIES).alias("segments"))
    )
    replicated_entries = join_lookup(entries, segment_counts, ["shingle"]).select(
        "*",
        pmod(xxhash64("group"), "segments").alias("own"),
        explode(sequence(lit(0), col("segments") - 1)).alias("other"),
    )
    return replicated_entries.select(
        xxhash64("shingle", least("own", "other"), greatest("own", "other")).alias(
            "list"
        ),
        (col("own") - col("other")).alias("side"),
        "group",
        "size",
        "reach",
    )


def _rebatch_by_posting_list(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no posting list spans two batches."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), SCAN_ROWS):
            entries = pa.concat_batches([*pending, batch.slice(start, SCAN_ROWS)])
            list_ids = entries["list"].to_numpy()
            last_list_start = np.searchsorted(list_ids, list_ids[-1])
            pending = [entries.slice(last_list_start)]
            yield entries.slice(0, last_list_start)
    yield from pending


def _scan_posting_lists(
    entries: pa.RecordBatch, similarity: Similarity
) -> pa.RecordBatch:
    list_ids, sides, groups, sizes, reaches = (
        column.to_numpy() for column in entries.columns
    )
    # Pack two sort keys into one integer so that a single vectorised binary search handles all probes.
    list_keys = np.unique(list_ids, return_inverse=True)[1] << 40
    block_keys, block_starts, block_ids = np.unique(
        list_keys + sizes, return_index=True, return_inverse=True
    )
    probes, probed_blocks = expand_ranges(
        block_ids, np.searchsorted(block_keys, list_keys + reaches, "right")
    )
    scan_ends = np.searchsorted(
        (block_ids << 40) - reaches, (probed_blocks << 40) - sizes[probes], "right"
    )
    range_ids, candidates = expand_ranges(
        np.maximum(block_starts[probed_blocks], probes + 1), scan_ends
    )
    probes = probes[range_ids]
    is_valid_pair = (sides[probes] == 0) | (sides[probes] != sides[candidates])
    probes = probes[is_valid_pair]
    candidates = candidates[is_valid_pair]
    return pa.record_batch(
        {
            "left": np.minimum(groups[probes], groups[candidates]),
            "right": np.maximum(groups[probes], groups[candidates]),
            "needed": np.minimum(
                similarity.overlap_needed(sizes[probes] + sizes[candidates]),
                MIN_PREFIX_OVERLAP,
            ),
        }
    )
