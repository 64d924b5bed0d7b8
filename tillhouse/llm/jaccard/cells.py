"""Delta encoding of near-duplicate shingle sets against an anchor set.

Sets are bucketed into families by a locality-sensitive hash, and each is then compared exactly with its
family's anchor. This yields three kinds of group, each identified by the id of one of its sets:

- sets that match the anchor, which are marked ``connected`` without pairwise comparison;
- sets that are close to the anchor but below the similarity threshold;
- a singleton group for each remaining set, which is its own anchor.

A group is stored in cells of bounded size, numbered by ``part``; part 0 of a connected group contains the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import lengths_to_offsets, record_batches
from tillhouse.llm.jaccard.index import index_entries
from tillhouse.llm.jaccard.shingles import (
    RarityOrder,
    Similarity,
    iter_rows_with_shingles,
)
from tillhouse.operators.joins import join_lookup

CELL_SETS = 512
SHINGLES_PER_CELL = 1 << 20

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "family": pa.int64(),
        "typicality": pa.float64(),
    }
)

INT64_LIST = pa.list_(pa.int64())
CELL_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "connected": pa.bool_(),
        "anchor_id": pa.int64(),
        "anchor_hash": pa.int64(),
        "doc_ids": INT64_LIST,
        "sizes": INT64_LIST,
        # Each set's symmetric difference with the anchor, concatenated.
        "differences": INT64_LIST,
        "difference_offsets": INT64_LIST,
        "entry_shingles": INT64_LIST,
        "entry_sizes": INT64_LIST,
        "entry_reaches": INT64_LIST,
    }
)


class Member(NamedTuple):
    doc_id: int
    shingles: np.ndarray
    difference: np.ndarray


def profile_sets(
    texts: DataFrame, similarity: Similarity, rarity_order: RarityOrder
) -> DataFrame:
    """Compute each shingle set's ``digest``, size, ``family`` hash and ``typicality`` score for anchor selection."""

    def build_profile(row: dict, shingles: np.ndarray) -> dict:
        # Edits introduce rare shingles, so drop the rarest quarter and key the family on the two smallest hashes left.
        common_shingles = np.sort(
            rarity_order.rarest_first(shingles)[len(shingles) // 4 :]
        )
        return row | {
            "digest": xxhash.xxh3_128_digest(shingles),
            "n_shingles": len(shingles),
            "family": xxhash.xxh3_64_intdigest(common_shingles[:2]) >> 1,
            "typicality": np.log1p(rarity_order.counts(shingles)).sum()
            / max(len(shingles), 1),
        }

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return record_batches(
            (
                build_profile(*pair)
                for pair in iter_rows_with_shingles(batches, similarity.shingle_words)
            ),
            PROFILE_SCHEMA,
        )

    return texts.mapInArrow(profile_partition, from_arrow_schema(PROFILE_SCHEMA))


def build_cells(
    texts: DataFrame,
    profiles: DataFrame,
    similarity: Similarity,
    rarity_order: RarityOrder,
) -> DataFrame:
    """Build cells from ``profiles``, which has one :func:`profile_sets` row per distinct shingle set."""

    def build_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_rows_with_shingles(batches, similarity.shingle_words)
        parts = groupby(rows, key=lambda pair: (pair[0]["anchor_id"], pair[0]["part"]))
        cells = (
            cell
            for _, part_rows in parts
            for cell in _group_into_cells(part_rows, similarity, rarity_order)
        )
        return record_batches(cells, CELL_SCHEMA, rows=256)

    assigned_texts = texts.join(_partition_families(profiles), ["doc_id", "text_hash"])
    families = assigned_texts.where("has_family").repartition("anchor_id", "part")
    anchor_first = families.sortWithinPartitions(
        "anchor_id", "part", col("doc_id") != col("anchor_id")
    )
    return anchor_first.unionByName(assigned_texts.where("NOT has_family")).mapInArrow(
        build_partition_cells, from_arrow_schema(CELL_SCHEMA)
    )


def _partition_families(profiles: DataFrame) -> DataFrame:
    """Hash-partition each family into parts of bounded size, replicating the anchor to every part."""
    required_parts = greatest(
        count("*") / CELL_SETS, F.sum("n_shingles") / SHINGLES_PER_CELL
    )
    families = profiles.groupBy("family").agg(
        max_by("doc_id", struct("typicality", "doc_id")).alias("anchor_id"),
        ceil(required_parts).alias("n_parts"),
        (count("*") > 1).alias("has_family"),
    )
    part_ids = when(
        col("doc_id") == col("anchor_id"), sequence(lit(0), col("n_parts") - 1)
    ).otherwise(array(pmod(xxhash64("doc_id"), "n_parts")))
    return join_lookup(profiles, families, ["family"]).select(
        "doc_id",
        "text_hash",
        "anchor_id",
        "has_family",
        "n_parts",
        explode(part_ids).alias("part"),
    )


def _group_into_cells(
    rows: Iterator[tuple[dict, np.ndarray]],
    similarity: Similarity,
    rarity_order: RarityOrder,
) -> Iterator[dict]:
    def build_cell(
        anchor_row: dict, members: list[Member], **overrides: int | bool
    ) -> dict:
        entries = index_entries(
            [rarity_order.rarest_first(member.shingles) for member in members],
            similarity,
        )
        return {
            "group": min(member.doc_id for member in members),
            "part": 0,
            "n_parts": 1,
            "connected": True,
            "anchor_id": anchor_row["doc_id"],
            "anchor_hash": anchor_row["text_hash"],
            "doc_ids": [member.doc_id for member in members],
            "sizes": [len(member.shingles) for member in members],
            "differences": np.concatenate([member.difference for member in members]),
            "difference_offsets": lengths_to_offsets(
                [len(member.difference) for member in members]
            ),
            **dict(zip(["entry_shingles", "entry_sizes", "entry_reaches"], entries)),
        } | overrides

    anchor, anchor_shingles = next(rows)
    matches = (
        [Member(anchor["doc_id"], anchor_shingles, anchor_shingles[:0])]
        if anchor["part"] == 0
        else []
    )
    partial_matches = []
    for row, shingles in rows:
        member = Member(
            row["doc_id"],
            shingles,
            np.setxor1d(anchor_shingles, shingles, assume_unique=True),
        )
        if similarity.links(
            len(anchor_shingles) + len(shingles), len(member.difference)
        ):
            matches.append(member)
        elif len(member.difference) < len(shingles):
            partial_matches.append(member)
        else:
            yield build_cell(row, [member._replace(difference=shingles[:0])])
    if matches:
        yield build_cell(
            anchor,
            matches,
            group=anchor["doc_id"],
            part=anchor["part"],
            n_parts=anchor["n_parts"],
        )
    if partial_matches:
        yield build_cell(anchor, partial_matches, connected=len(partial_matches) == 1)
