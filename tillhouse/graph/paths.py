"""Property paths: sequences, alternatives and repetitions of predicates, traversed from subject to object."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tillhouse.operators.frames import union_all
from tillhouse.operators.paths import (
    ENDPOINT_COLUMNS,
    transitive_closure,
    compose,
    keep_shortest_paths,
    zero_hop_paths,
)
from tillhouse.sources.scratch import stage


@dataclass(frozen=True)
class SequencePath:
    """A path that matches each of its ``parts`` in order."""

    parts: list[Path]


@dataclass(frozen=True)
class AlternativePath:
    """A path that matches any of its ``options``."""

    options: list[Path]


@dataclass(frozen=True)
class RepeatPath:
    """A path repeated zero or more times, or one or more times if ``at_least_once`` is set."""

    path: Path
    at_least_once: bool = False


Path = str | SequencePath | AlternativePath | RepeatPath


def follow_path(triples: DataFrame, path: Path) -> DataFrame:
    """Return every ``start_iri`` and ``end_iri`` pair connected by the path, with the minimum number of ``hops``.

    The path is evaluated from left to right, and a repetition starts only from the distinct end nodes of the
    preceding step. Unreachable parts of the graph cost nothing beyond one scan.
    """
    predicates = sorted(set(_predicates(path)))
    predicate_index = (
        array_position(lit(predicates).cast("array<string>"), col("predicate")) - 1
    )
    path_triples = triples.where(col("predicate").isin(predicates) & col("is_iri"))
    edges = stage(
        path_triples.select("subject", "object_value", predicate_index.alias("number")),
        partition_by=["number"],
    )

    def build_identity_paths() -> DataFrame:
        return zero_hop_paths(
            triples.select("subject").union(
                triples.where("is_iri").select("object_value")
            ),
            "subject",
        )

    def extend(paths: DataFrame | None, subpath: Path) -> DataFrame:
        """Extend ``paths`` along ``subpath``. If ``paths`` is None, start from every node."""
        match subpath:
            case str(predicate):
                steps = edges.where(col("number") == predicates.index(predicate))
                steps = steps.select(
                    "subject", "object_value", lit(1).cast("bigint")
                ).toDF(*ENDPOINT_COLUMNS, "hops")
                return steps if paths is None else compose(paths, steps.distinct())
            case AlternativePath(options):
                return union_all(extend(paths, option) for option in options)
            case SequencePath([first, *rest]):
                return reduce(
                    lambda acc, part: extend(keep_shortest_paths(acc), part),
                    rest,
                    extend(paths, first),
                )
            case RepeatPath(inner, at_least_once):
                seeds = None if paths is None else zero_hop_paths(paths, "end_iri")
                closure = transitive_closure(
                    extend(seeds, inner), lambda frontier: extend(frontier, inner)
                )
                if paths is None:
                    return (
                        closure
                        if at_least_once
                        else closure.unionByName(build_identity_paths())
                    )
                return (
                    compose(paths, closure)
                    if at_least_once
                    else compose(paths, closure).unionByName(paths)
                )
        raise TypeError(f"{subpath!r} is not a path")

    return keep_shortest_paths(extend(None, path))


def _predicates(path: Path) -> Iterator[str]:
    match path:
        case str(predicate):
            yield predicate
        case AlternativePath(parts) | SequencePath(parts):
            for part in parts:
                yield from _predicates(part)
        case RepeatPath(inner):
            yield from _predicates(inner)
