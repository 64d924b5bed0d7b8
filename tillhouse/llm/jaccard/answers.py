"""Verify which sets in two cells are similar, using a single comparison of the cells' anchors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import slice_batches, lengths_to_offsets, record_batches
from tillhouse.llm.jaccard.shingles import Similarity, shingle_sets

MATRIX_COLUMNS = 4096
LINKS_SCHEMA = pa.schema(
    {
        "left": pa.int64(),
        "right": pa.int64(),
        "settled": pa.bool_(),
        "nodes": pa.list_(pa.int64()),
        "others": pa.list_(pa.int64()),
    }
)


class Cell(NamedTuple):
    group: int
    connected: bool
    doc_ids: np.ndarray
    sizes: np.ndarray
    differences: np.ndarray
    difference_offsets: np.ndarray

    @classmethod
    def read(cls, value: pa.StructScalar) -> Cell:
        group, connected, *arrays = value.values()
        return cls(
            group.as_py(),
            connected.as_py(),
            *[array.values.to_numpy() for array in arrays],
        )

    @property
    def nodes(self) -> np.ndarray:
        """The graph node id of each set. A connected group is collapsed into a single node."""
        return (
            np.full(len(self.doc_ids), self.group) if self.connected else self.doc_ids
        )


def compare_cells(
    tiles: DataFrame, cells: DataFrame, similarity: Similarity, *, all_links: bool
) -> DataFrame:
    """Return the similarity links of each tile as parallel ``nodes`` and ``others`` arrays.

    A tile is a pair of cells (``left``, ``left_part``, ``right``, ``right_part``). ``cells`` must include the
    anchor's ``text``. Unless ``all_links`` is set, only enough links to preserve the connected components are
    returned, and ``settled`` indicates that all sets in both cells belong to one component.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slice_batches(batches, "left_text", "right_text"):
            anchors = [
                shingle_sets(batch[name], similarity.shingle_words)
                for name in ("left_text", "right_text")
            ]
            cells_by_side = [
                map(Cell.read, batch[name]) for name in ("left_cell", "right_cell")
            ]
            for left, right, *anchor_sets in zip(*cells_by_side, *anchors):
                diff_sizes = symmetric_difference_sizes(
                    left, right, np.setxor1d(*anchor_sets, assume_unique=True)
                )
                linked = similarity.links(left.sizes[:, None] + right.sizes, diff_sizes)
                if linked.any():
                    links = (_all_links if all_links else _spanning_links)(
                        left, right, linked
                    )
                    yield {"left": left.group, "right": right.group} | links

    for side in ("left", "right"):
        tiles = tiles.join(
            cells.select(
                col("group").alias(side),
                col("part").alias(f"{side}_part"),
                col("text").alias(f"{side}_text"),
                struct(*Cell._fields).alias(f"{side}_cell"),
            ),
            [side, f"{side}_part"],
        )
    return tiles.mapInArrow(
        lambda batches: record_batches(verify_tiles(batches), LINKS_SCHEMA, rows=64),
        from_arrow_schema(LINKS_SCHEMA),
    )


def symmetric_difference_sizes(
    left: Cell, right: Cell, anchor_diff: np.ndarray
) -> np.ndarray:
    """Return the size of the symmetric difference for every pair of a left set and a right set.

    Start from the size of the anchors' symmetric difference. Each shingle in which a set differs from its anchor
    adds one, or subtracts one if it is in ``anchor_diff``. If both sets differ from their anchors in the same
    shingle, the two adjustments cancel.
    """

    def get_adjustments(shingles: np.ndarray) -> np.ndarray:
        in_anchor_diff = np.searchsorted(
            anchor_diff, shingles, "right"
        ) - np.searchsorted(anchor_diff, shingles)
        return 1 - 2 * in_anchor_diff

    def sum_adjustments(cell: Cell) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(get_adjustments(cell.differences))[
                cell.difference_offsets
            ]
        )

    sizes = len(anchor_diff) + sum_adjustments(left)[:, None] + sum_adjustments(right)
    shared_diffs = np.intersect1d(left.differences, right.differences)
    for start in range(0, len(shared_diffs), MATRIX_COLUMNS):
        shingles = shared_diffs[start : start + MATRIX_COLUMNS]
        shared_adjustments = (
            _incidence_matrix(left, shingles)
            * get_adjustments(shingles).astype(np.float32)
        ) @ _incidence_matrix(right, shingles).T
        sizes -= 2 * shared_adjustments.astype(np.int64)
    return sizes


def _incidence_matrix(cell: Cell, shingles: np.ndarray) -> np.ndarray:
    """Build a set-by-shingle matrix with 1 where a set differs from its anchor. ``shingles`` must be ascending."""
    rows = np.repeat(np.arange(len(cell.sizes)), np.diff(cell.difference_offsets))
    columns = np.searchsorted(shingles, cell.differences).clip(max=len(shingles) - 1)
    is_match = shingles[columns] == cell.differences
    matrix = np.zeros((len(cell.sizes), len(shingles)), np.float32)
    matrix[rows[is_match], columns[is_match]] = 1
    return matrix


def _all_links(left: Cell, right: Cell, linked: np.ndarray) -> dict:
    same_cell = left.doc_ids[0] == right.doc_ids[0]
    rows, columns = np.nonzero(np.triu(linked, 1) if same_cell else linked)
    return {
        "settled": False,
        "nodes": left.doc_ids[rows],
        "others": right.doc_ids[columns],
    }


def _spanning_links(left: Cell, right: Cell, linked: np.ndarray) -> dict:
    """Link each node to the smallest node id reachable within the tile, using label propagation."""
    left_labels = left.nodes
    right_labels = right.nodes
    sentinel = np.iinfo(np.int64).max
    while (linked & (left_labels[:, None] != right_labels)).any():
        right_labels = np.minimum(
            right_labels, np.where(linked, left_labels[:, None], sentinel).min(axis=0)
        )
        left_labels = np.minimum(
            left_labels, np.where(linked, right_labels, sentinel).min(axis=1)
        )
    nodes = np.concatenate([left.nodes, right.nodes])
    labels = np.concatenate([left_labels, right_labels])
    all_nodes_linked = (left.connected or linked.any(axis=1).all()) and (
        right.connected or linked.any(axis=0).all()
    )
    is_single_component = all_nodes_linked and (left.connected or right.connected)
    is_relabelled = nodes != labels
    return {
        "settled": bool(is_single_component),
        "nodes": nodes[is_relabelled],
        "others": labels[is_relabelled],
    }
