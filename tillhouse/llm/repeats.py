"""Replicate rows by a count, spreading large counts across tasks to avoid skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tillhouse.llm.columns import index_range
from tillhouse.session import shuffle_partitions

BLOCK_ROWS = 10_000


def repeat_rows(rows: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row ``count`` times, indexed from 0 in column ``name``. A null or non-positive count drops the row.

    The first ``BLOCK_ROWS`` copies need no shuffle. Each further block is shuffled as one row and then exploded.
    """
    first_block = rows.select(
        "*", explode(index_range(least(count, lit(BLOCK_ROWS)))).alias(name)
    )
    block_starts = sequence(lit(BLOCK_ROWS), count - 1, lit(BLOCK_ROWS))
    blocks = rows.where(count > BLOCK_ROWS).select(
        "*", explode(block_starts).alias(name)
    )
    # Set the partition count explicitly: blocks are tiny until exploded, so AQE would coalesce their partitions.
    repartitioned = blocks.repartition(shuffle_partitions(rows.sparkSession), name)
    indices = sequence(name, least(col(name) + BLOCK_ROWS, count) - 1)
    return first_block.where(count > 0).unionByName(
        repartitioned.withColumn(name, explode(indices))
    )
