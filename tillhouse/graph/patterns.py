"""Match triple patterns using joins.

A pattern is a ``(subject, predicate, object)`` tuple of terms (see :mod:`tillhouse.functions.rdf`) and
variables, which start with ``?``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when

from tillhouse.functions.rdf import literal_term
from tillhouse.sources.scratch import stage

Pattern = tuple[str, str, str]

_POSITIONS = ("subject", "predicate", "object")


@dataclass(frozen=True)
class PatternGroup:
    """A group of patterns that must all match, with ``where`` filters on their variable columns.

    If there are ``alternatives``, a match must satisfy at least one and is returned once for each it satisfies.
    Each ``optional`` group is left-joined, leaving its variables null when it has no match. Each ``not_exists``
    group is anti-joined. Filters in ``optional`` and ``not_exists`` groups may reference outer variables.
    """

    patterns: Sequence[Pattern] = ()
    where: Sequence[Column] = ()
    not_exists: Sequence[PatternGroup | Sequence[Pattern]] = ()
    alternatives: Sequence[PatternGroup | Sequence[Pattern]] = ()
    optional: Sequence[PatternGroup | Sequence[Pattern]] = ()

    @classmethod
    def of(cls, group: PatternGroup | Sequence[Pattern]) -> PatternGroup:
        return group if isinstance(group, cls) else cls(group)

    def all_patterns(self) -> Iterator[Pattern]:
        yield from map(tuple, self.patterns)
        for subgroup in (*self.not_exists, *self.alternatives, *self.optional):
            yield from PatternGroup.of(subgroup).all_patterns()


class _MatchResult(NamedTuple):
    rows: DataFrame
    # Variables guaranteed to be non-null in every row.
    bound: frozenset[str]


def match_patterns(
    triples: DataFrame,
    patterns: Sequence[Pattern] = (),
    where: Sequence[Column] = (),
    not_exists: Sequence[PatternGroup | Sequence[Pattern]] = (),
    alternatives: Sequence[PatternGroup | Sequence[Pattern]] = (),
    optional: Sequence[PatternGroup | Sequence[Pattern]] = (),
) -> DataFrame:
    """Return all variable bindings for a :class:`PatternGroup`, with one column of terms per variable.

    Patterns may come in any order, but they must be connected through shared variables to avoid a
    Cartesian product. The graph is scanned once, and the matching triples are staged, partitioned
    by pattern.
    """
    group = PatternGroup(patterns, where, not_exists, alternatives, optional)
    unique_patterns = list(dict.fromkeys(group.all_patterns()))
    literal = literal_term("object_value", "datatype", "lang")
    predicates = {predicate for _, predicate, _ in unique_patterns}
    if not any(map(_is_variable, predicates)):
        triples = triples.where(col("predicate").isin(sorted(predicates)))
    terms = triples.withColumn(
        "object", when(col("is_iri"), col("object_value")).otherwise(literal)
    )
    pattern_ids = array(
        *[
            when(_pattern_condition(pattern), i)
            for i, pattern in enumerate(unique_patterns)
        ]
    ).cast("array<int>")
    matched_triples = terms.select(
        *_POSITIONS, explode(pattern_ids).alias("pattern")
    ).where(isnotnull("pattern"))
    staged_triples = stage(matched_triples.distinct(), partition_by=["pattern"])

    def get_bindings(pattern: Pattern) -> _MatchResult:
        variables = {
            term[1:]: position
            for term, position in zip(pattern, _POSITIONS)
            if _is_variable(term)
        }
        if not variables:
            raise ValueError(f"the pattern {pattern} has no variable")
        pattern_triples = staged_triples.where(
            col("pattern") == unique_patterns.index(tuple(pattern))
        )
        return _MatchResult(
            pattern_triples.select(*variables.values()).toDF(*variables),
            frozenset(variables),
        )

    return _match_group(group, get_bindings).rows


def _match_group(
    group: PatternGroup, get_bindings: Callable[[Pattern], _MatchResult]
) -> _MatchResult:
    pending = list(map(get_bindings, group.patterns))
    if branches := [
        _match_group(PatternGroup.of(branch), get_bindings)
        for branch in group.alternatives
    ]:
        branch_dfs, bound_sets = zip(*branches)
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), branch_dfs
        )
        pending.append(_MatchResult(union_df, frozenset.intersection(*bound_sets)))
    if not pending:
        raise ValueError("at least one pattern is needed")
    matches = pending.pop(0)
    while pending:
        joinable_index = next(
            (
                i
                for i, candidate in enumerate(pending)
                if matches.bound & candidate.bound
            ),
            0,
        )
        matches = _join_matches(matches, pending.pop(joinable_index), "inner")
    for how, groups in (("left", group.optional), ("left_anti", group.not_exists)):
        for subgroup in map(PatternGroup.of, groups):
            matches = _join_matches(
                matches,
                _match_group(replace(subgroup, where=()), get_bindings),
                how,
                subgroup.where,
            )
    return matches._replace(rows=reduce(DataFrame.where, group.where, matches.rows))


def _join_matches(
    left: _MatchResult, right: _MatchResult, how: str, where: Sequence[Column] = ()
) -> _MatchResult:
    """Join on the shared variables. A variable that is unbound (null) on either side matches any value."""
    join_keys = left.bound & right.bound
    if not join_keys:
        raise ValueError(
            f"nothing connects the variables {left.rows.columns} with {right.rows.columns}"
        )
    right_aliases = {
        name: f"_other_{name}"
        for name in left.rows.columns
        if name in right.rows.columns
    }
    right_df = (
        right.rows.select(*right_aliases).distinct()
        if how == "left_anti" and not where
        else right.rows
    )
    # Null-safe equality gives each join its own shuffle, which lets Spark split skewed partitions.
    join_conditions = [
        (
            col(name).eqNullSafe(col(alias))
            if name in join_keys
            else coalesce(col(name) == col(alias), lit(True))
        )
        for name, alias in right_aliases.items()
    ]
    joined = left.rows.join(
        right_df.withColumnsRenamed(right_aliases), [*join_conditions, *where], how
    )
    if how != "left_anti":
        joined = joined.withColumns(
            {
                name: coalesce(name, right_aliases[name])
                for name in right_aliases.keys() - join_keys
            }
        )
    return _MatchResult(
        joined.drop(*right_aliases.values()),
        left.bound | right.bound if how == "inner" else left.bound,
    )


def _is_variable(term: str) -> bool:
    return term.startswith("?")


def _pattern_condition(pattern: Pattern) -> Column:
    """Build a filter requiring constants to match and repeated variables to bind to the same term."""
    expected = [
        col(_POSITIONS[pattern.index(term)]) if _is_variable(term) else lit(term)
        for term in pattern
    ]
    return reduce(
        and_,
        [
            col(position) == value
            for position, value in zip(_POSITIONS, expected, strict=True)
        ],
    )
