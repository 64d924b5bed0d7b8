"""Composition and transitive closure of directed paths, stored as rows of ``start_iri``, ``end_iri`` and ``hops``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import release, stage_and_measure

ENDPOINT_COLUMNS = ("start_iri", "end_iri")
# Number of expansion steps between materializations of the accumulated paths.
STEPS_PER_PASS = 3


def keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum hop count for each pair of endpoints."""
    return paths.groupBy(*ENDPOINT_COLUMNS).agg(F.min("hops").alias("hops"))


def zero_hop_paths(nodes: DataFrame, column: str) -> DataFrame:
    """Return a zero-length path from each distinct node to itself."""
    return (
        nodes.select(column)
        .distinct()
        .select(column, column, lit(0).cast("bigint"))
        .toDF(*ENDPOINT_COLUMNS, "hops")
    )


def compose(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join paths in ``first`` to the paths in ``second`` that start where they end, summing the hop counts."""
    next_paths = second.select(
        col("start_iri").alias("_via"), "end_iri", col("hops").alias("_onward")
    )
    joined = join_lookup(
        first.withColumnRenamed("end_iri", "_via"), next_paths, ["_via"]
    )
    return joined.select(
        *ENDPOINT_COLUMNS, (col("hops") + col("_onward")).alias("hops")
    )


def transitive_closure(
    paths: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the shortest paths that extend ``paths`` by zero or more steps. Handles cycles and unbounded depth.

    ``step`` extends paths once. Each iteration expands only the frontier of new or shortened paths, so every
    intermediate endpoint pair is part of the result. The result is a staged table; earlier iterations are released.
    """
    candidates = paths.withColumn("fresh", lit(True))
    closure = None
    while True:
        shortest = (
            candidates.groupBy(*ENDPOINT_COLUMNS)
            .agg(F.min(struct("hops", "fresh")).alias("_best"))
            .select(*ENDPOINT_COLUMNS, "_best.*")
        )
        previous_closure, (closure, frontier_size) = closure, stage_and_measure(
            shortest, count_if("fresh")
        )
        if previous_closure is not None:
            release(previous_closure)
        if not frontier_size:
            return closure.drop("fresh")
        expansions = [step(closure.where("fresh").drop("fresh"))]
        while len(expansions) < STEPS_PER_PASS:
            expansions.append(step(keep_shortest_paths(expansions[-1])))
        visited = union_all([closure.drop("fresh"), *expansions[:-1]]).withColumn(
            "fresh", lit(False)
        )
        candidates = visited.unionByName(expansions[-1].withColumn("fresh", lit(True)))
