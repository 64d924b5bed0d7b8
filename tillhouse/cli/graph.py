"""Commands that build and query the knowledge graph."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.cli.common import OUTPUT_ARGS, WAREHOUSE_ARG, Command, argument, deliver
from tillhouse.functions.rdf import term_number
from tillhouse.graph import questions
from tillhouse.graph.paths import (
    SequencePath,
    AlternativePath,
    Path,
    RepeatPath,
    follow_path,
)
from tillhouse.graph.patterns import PatternGroup, match_patterns
from tillhouse.plans import knowledge_graph
from tillhouse.segments.rules import COMPARISONS, Condition
from tillhouse.sources.ntriples import parse_triples, read_lines
from tillhouse.sources.warehouse import Warehouse


def graph_build(spark: SparkSession, args: Namespace) -> None:
    """Export the stored star schema as a graph, classify it and write the label table."""
    warehouse = Warehouse(spark, args.warehouse)
    knowledge_graph.build_knowledge_graph(
        warehouse, warehouse, args.graph_dir, args.stages
    )


def graph_import(spark: SparkSession, args: Namespace) -> None:
    """Merge N-Triples files into the triples table."""
    knowledge_graph.import_graph(Warehouse(spark, args.warehouse), args.graph)


def graph_list(spark: SparkSession, args: Namespace) -> None:
    """List the members of a class."""
    deliver(questions.list_category(_load_triples(spark, args), args.class_iri), args)


def graph_explain(spark: SparkSession, args: Namespace) -> None:
    """Show the name, rule and size of a class."""
    deliver(
        questions.explain_category(_load_triples(spark, args), args.class_iri), args
    )


def graph_total(spark: SparkSession, args: Namespace) -> None:
    """Sum numeric properties over the members of a class."""
    deliver(
        questions.property_totals(
            _load_triples(spark, args), args.class_iri, args.property
        ),
        args,
    )


def graph_match(spark: SparkSession, args: Namespace) -> None:
    """Match triple patterns, with support for numeric filters, negation, and alternative and optional groups."""
    main_group = _parse_group([*args.pattern, *args.where])
    negated_groups = [_parse_group(args.unless)] if args.unless else []
    alternative_groups = [
        _parse_group(_split_into_triples(tokens)) for tokens in args.either
    ]
    optional_groups = [
        _parse_group(_split_into_triples(tokens)) for tokens in args.optional
    ]
    deliver(
        match_patterns(
            _load_triples(spark, args),
            main_group.patterns,
            main_group.where,
            negated_groups,
            alternative_groups,
            optional_groups,
        ),
        args,
    )


def graph_path(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a property path. Each step lists alternative predicates; a trailing * or + repeats the step."""

    def parse_step(*predicates: str) -> Path:
        if predicates[-1] in ("*", "+"):
            return RepeatPath(
                AlternativePath(list(predicates[:-1])),
                at_least_once=predicates[-1] == "+",
            )
        return AlternativePath(list(predicates))

    deliver(
        follow_path(
            _load_triples(spark, args),
            SequencePath([parse_step(*predicates) for predicates in args.step]),
        ),
        args,
    )


def _split_into_triples(tokens: Sequence[str]) -> list[Sequence[str]]:
    return list(zip(tokens[::3], tokens[1::3], tokens[2::3], strict=True))


def _parse_group(clauses: Sequence[Sequence[str]]) -> PatternGroup:
    """Parse each clause as a filter if its middle token is a comparison operator, otherwise as a triple pattern."""
    filters = [
        Condition(variable, comparison, float(threshold)).holds_for(
            term_number(col(variable.removeprefix("?")))
        )
        for variable, comparison, threshold in clauses
        if comparison in COMPARISONS
    ]
    return PatternGroup(
        [tuple(clause) for clause in clauses if clause[1] not in COMPARISONS], filters
    )


def _load_triples(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.graph)
    has_triples_table = knowledge_graph.TRIPLES in warehouse
    return (
        warehouse[knowledge_graph.TRIPLES]
        if has_triples_table
        else parse_triples(read_lines(spark, args.graph))
    )


_GRAPH_ARG = argument(
    "graph", "N-Triples files, or a warehouse that they were imported into"
)
_CLASS_ARG = argument("class_iri", "a class such as kg:ClientVIP")
_TRIPLE_ARG_OPTIONS = {"nargs": 3, "action": "append", "default": []}
_GROUP_ARG_OPTIONS = _TRIPLE_ARG_OPTIONS | {"nargs": "+"}
_STAGES = knowledge_graph.STAGES

COMMANDS = (
    Command(
        graph_build,
        [
            WAREHOUSE_ARG,
            argument("graph_dir", "the folder for the graph's files"),
            argument(
                "--stages",
                "run only these",
                nargs="+",
                choices=_STAGES,
                default=_STAGES,
            ),
        ],
    ),
    Command(
        graph_import,
        [argument("graph", "a file or folder of N-Triples"), WAREHOUSE_ARG],
    ),
    Command(graph_list, [_GRAPH_ARG, _CLASS_ARG, *OUTPUT_ARGS]),
    Command(graph_explain, [_GRAPH_ARG, _CLASS_ARG, *OUTPUT_ARGS]),
    Command(
        graph_total,
        [
            _GRAPH_ARG,
            _CLASS_ARG,
            argument("--property", "only this one, such as kg:aMontantVente"),
            *OUTPUT_ARGS,
        ],
    ),
    Command(
        graph_match,
        [
            _GRAPH_ARG,
            argument(
                "--pattern",
                "subject, predicate, object; variables start with ?",
                **_TRIPLE_ARG_OPTIONS,
            ),
            argument(
                "--where",
                "a variable, a comparison and a number",
                **_TRIPLE_ARG_OPTIONS,
            ),
            argument(
                "--unless",
                "a pattern of the group that must not match",
                **_TRIPLE_ARG_OPTIONS,
            ),
            argument(
                "--either",
                "one alternative: its patterns and conditions, three words each",
                **_GROUP_ARG_OPTIONS,
            ),
            argument(
                "--optional",
                "one optional group: its patterns and conditions, three words each",
                **_GROUP_ARG_OPTIONS,
            ),
            *OUTPUT_ARGS,
        ],
    ),
    Command(
        graph_path,
        [
            _GRAPH_ARG,
            argument("--step", "predicates", nargs="+", action="append", required=True),
            *OUTPUT_ARGS,
        ],
    ),
)
