"""Bin packing of documents into training sequences of several allowed lengths.

Uses best-fit decreasing: pieces are placed longest first, each into the open sequence with the tightest fit.
If none has capacity, a new one is opened at the length with the lowest cost per token that fits the piece.
Finally, each sequence shrinks to the cheapest length that fits its contents (Crainic, Perboli, Rei and Tadei,
"Efficient lower bounds and heuristics for the variable cost and size bin packing problem", 2011).

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Every shard reflects
the corpus's length distribution, so sharding wastes about one sequence per shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import index_range
from tillhouse.llm.repeats import repeat_rows
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.scratch import stage, stage_and_measure

PIECES_PER_SHARD = 50_000
DOCUMENT_KEY = ["doc_id", "doc_tokens"]
PLACEMENT_COLUMNS = [
    *DOCUMENT_KEY,
    "copy",
    "token_start",
    "n_tokens",
    "sequence_id",
    "sequence_length",
    "sequence_start",
]


def training_costs(
    lengths: Iterable[int], overhead: float = 128, attention_span: float = 32_768
) -> dict[int, float]:
    """Return the cost of one sequence of each length: fixed overhead, token count and a quadratic attention term.

    Costs are measured in tokens. At a length of ``attention_span``, attention costs as much as all other layers.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_documents(
    doc_sizes: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``) into sequences; ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``n_tokens`` tokens from offset ``token_start`` of a document of length ``doc_tokens``,
    placed at offset ``sequence_start`` in sequence ``sequence_id`` of length ``sequence_length``. Only documents
    longer than the maximum sequence length are split. The result does not depend on input row order.

    Documents with a null or non-positive size are dropped. Duplicate rows are all packed and numbered by
    ``copy``; null is a valid id. Ties in size are broken by id. Other columns are ignored, and empty input
    returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    ship_library(doc_sizes.sparkSession)
    costs, max_length = dict(costs), max(costs)
    documents = (
        doc_sizes.where(col("n_tokens") > 0)
        .groupBy(
            col("doc_id").cast("bigint").alias("doc_id"),
            col("n_tokens").cast("bigint").alias("doc_tokens"),
        )
        .agg(count("*").alias("copies"))
        .withColumn("pieces", ceil(col("doc_tokens") / max_length))
    )
    documents, n_pieces = stage_and_measure(
        documents, F.sum(col("copies") * col("pieces"))
    )
    n_shards = max(1, math.ceil((n_pieces or 0) / shard_pieces))

    def pack_shard(pieces: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "doc_tokens", "copy", "token_start")
        ]
        pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
        sequence_ids, starts, lengths = best_fit(pieces["n_tokens"].to_pylist(), costs)
        return (
            pieces.drop_columns("shard")
            .append_column(
                "sequence_id", [sequence_ids * n_shards + pieces["shard"][0].as_py()]
            )
            .append_column("sequence_length", [lengths[sequence_ids]])
            .append_column("sequence_start", [starts])
        )

    pieces = _split_documents(documents, max_length)
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64(*pieces.columns), lit(n_shards)).cast("int")
    )
    schema = ", ".join(f"{name} long" for name in PLACEMENT_COLUMNS)
    return (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes`` in order by best fit. Returns each item's sequence id and offset, and each sequence's length."""
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    # The distinct remaining capacities in ascending order, and the open sequences for each.
    capacities: list[int] = []
    sequences_by_capacity: dict[int, list[int]] = defaultdict(list)
    sequence_ids, starts, used_tokens = [], [], []
    for size in sizes:
        if (best_index := bisect_left(capacities, size)) < len(capacities):
            capacity = capacities[best_index]
            sequence_id = sequences_by_capacity[capacity].pop()
            if not sequences_by_capacity[capacity]:
                del capacities[best_index]
        else:
            capacity = next(length for length in lengths_by_unit_cost if length >= size)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        starts.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if remaining := capacity - size:
            if not sequences_by_capacity[remaining]:
                insort(capacities, remaining)
            sequences_by_capacity[remaining].append(sequence_id)
    lengths = [
        next(length for length in lengths_by_cost if length >= n_tokens)
        for n_tokens in used_tokens
    ]
    return (
        np.array(sequence_ids, np.int64),
        np.array(starts, np.int64),
        np.array(lengths, np.int64),
    )


def packing_summary(placements: DataFrame) -> DataFrame:
    """Return the sequence count, token count and padding fraction for each sequence length."""
    totals = placements.groupBy("sequence_length").agg(
        count_if(col("sequence_start") == 0).alias("n_sequences"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return totals.withColumn(
        "padding", 1 - col("n_tokens") / (col("n_sequences") * col("sequence_length"))
    )


def build_padded_sequences(
    placements: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's padded token ``ids``, with the ``doc_ids`` and ``starts`` of its pieces.

    ``tokens`` contains the rows that were packed, with ``doc_id`` and ``ids``. Null is a valid id. Rows with the same
    id and size are matched to copies in hash order, so each is used once, whether or not their tokens differ. Rows
    without a placement and other columns are ignored. A placement without tokens would leave a gap and raises an error.
    """
    missing_tokens_error = raise_error(
        format_string("no tokens for document %d of size %d", *DOCUMENT_KEY)
    )
    token_ids = F.slice(
        coalesce("ids", missing_tokens_error),
        (col("token_start") + 1).cast("int"),
        col("n_tokens").cast("int"),
    )
    with_tokens = _join_token_ids(placements, tokens)
    sequences = with_tokens.groupBy("sequence_id", "sequence_length").agg(
        sort_array(
            collect_list(struct("sequence_start", "doc_id", token_ids.alias("ids")))
        ).alias("pieces"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    padding = array_repeat(
        lit(pad_id), (col("sequence_length") - col("n_tokens")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(flatten("pieces.ids"), padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.sequence_start").alias("starts"),
    )


def _join_token_ids(placements: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join each placement to its document's token ids.

    Copies are numbered without their token arrays, which are then joined back on a row id. Staging keeps
    that id stable.
    """
    key_columns = col("doc_id").cast("bigint"), array_size("ids").cast("bigint").alias(
        "doc_tokens"
    )
    token_rows = stage(
        tokens.select(
            *key_columns,
            xxhash64("ids").alias("ids_hash"),
            monotonically_increasing_id().alias("row"),
            "ids",
        )
    )
    ranked = running_totals(
        token_rows.drop("ids").withColumn("rows", lit(1)),
        DOCUMENT_KEY,
        ["ids_hash", "row"],
        ["rows"],
    )
    copies = ranked.select(*DOCUMENT_KEY, col("rows_before").alias("copy"), "row")
    with_row_ids = join_lookup(
        placements.select(*PLACEMENT_COLUMNS),
        copies,
        [*DOCUMENT_KEY, "copy"],
        "left",
        nulls_match=True,
    )
    return with_row_ids.join(token_rows.select("row", "ids"), "row", "left")


def _split_documents(documents: DataFrame, max_length: int) -> DataFrame:
    copies = repeat_rows(documents, col("copies"), "copy")
    token_start = col("piece") * max_length
    return copies.select(
        "*", explode(index_range(col("pieces"))).alias("piece")
    ).select(
        "doc_id",
        "doc_tokens",
        "copy",
        token_start.alias("token_start"),
        least(col("doc_tokens") - token_start, lit(max_length)).alias("n_tokens"),
    )
