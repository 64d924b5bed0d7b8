"""Export the star schema to graph files, derive a label table from them, and import graph files as triples.

The four build stages are named after their outputs. They share no other state, so each can run independently.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.graph import export
from tillhouse.graph.labels import (
    LABEL_SCHEMA,
    check_single_label,
    extract_labels,
    infer_labels,
    label_triples,
)
from tillhouse.graph.vocabulary import CLASSES, LABELLED_CLASSES, EntityClass
from tillhouse.operators.schemas import enforce_schema
from tillhouse.segments.rules import label_counts
from tillhouse.sources.ntriples import (
    broken_lines,
    format_triples,
    parse_triples,
    read_lines,
    write_lines,
)
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ONTOLOGY = "ontology"
INDIVIDUALS = "individuals"
CLASSIFIED = "classified"
ENTITY_LABELS = "entity_labels"
STAGES = (ONTOLOGY, INDIVIDUALS, CLASSIFIED, ENTITY_LABELS)

TRIPLES = "triples"


def write_ontology(
    spark: SparkSession, graph_dir: str, classes: Sequence[EntityClass] = CLASSES
) -> int:
    """Stage 1: write the class, label and property declarations. Returns the number of triples."""
    return write_lines(
        format_triples(export.ontology(spark, classes)).coalesce(1),
        f"{graph_dir}/{ONTOLOGY}",
    )


def write_individuals(tables: Mapping[str, DataFrame], graph_dir: str) -> int:
    """Stage 2: export customers, products and valid sales. Returns the number of triples."""
    return write_lines(
        format_triples(export.individuals(tables)), f"{graph_dir}/{INDIVIDUALS}"
    )


def write_classified(
    warehouse: Warehouse,
    graph_dir: str,
    classes: Sequence[EntityClass] = LABELLED_CLASSES,
) -> int:
    """Stage 3: write the graph with inferred customer and product labels. Returns the number of triples.

    Individuals without exactly one label are written to ``mislabelled_entities`` and trigger a warning;
    they do not fail the run.
    """
    spark = warehouse.spark
    lines = read_lines(spark, f"{graph_dir}/{ONTOLOGY}", f"{graph_dir}/{INDIVIDUALS}")
    label_lines = format_triples(
        label_triples(classify_graph(parse_triples(lines), classes))
    )
    triple_count = write_lines(
        lines.select("line_text").union(label_lines), f"{graph_dir}/{CLASSIFIED}"
    )
    mislabelled = check_single_label(read_classified(spark, graph_dir), classes)
    if count := warehouse.replace("mislabelled_entities", mislabelled):
        log.warning("%d individuals do not have exactly one label", count)
    return triple_count


def write_label_table(warehouse: Warehouse, triples: DataFrame) -> DataFrame:
    """Stage 4: overwrite ``entity_labels`` with the labels extracted from a graph, and return the table."""
    return warehouse.store(
        ENTITY_LABELS,
        enforce_schema(extract_labels(triples), LABEL_SCHEMA, ENTITY_LABELS),
    )


def build_knowledge_graph(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    graph_dir: str,
    stages: Collection[str] = STAGES,
) -> None:
    """Run the selected ``stages`` in order, reusing the output of earlier runs for any that are skipped."""
    if ONTOLOGY in stages:
        write_ontology(warehouse.spark, graph_dir)
    if INDIVIDUALS in stages:
        write_individuals(tables, graph_dir)
    if CLASSIFIED in stages:
        write_classified(warehouse, graph_dir)
    if ENTITY_LABELS in stages:
        write_label_table(warehouse, read_classified(warehouse.spark, graph_dir))


def read_classified(spark: SparkSession, graph_dir: str) -> DataFrame:
    return parse_triples(read_lines(spark, f"{graph_dir}/{CLASSIFIED}"))


def classify_graph(
    triples: DataFrame, classes: Sequence[EntityClass] = LABELLED_CLASSES
) -> DataFrame:
    """Infer labels and log the number of individuals per label."""
    inferred_labels = stage(infer_labels(triples, classes))
    for root_class, label, count in sorted(
        label_counts(inferred_labels, "root_class").collect()
    ):
        log.info("%s labelled %s: %d", root_class, label, count)
    return inferred_labels


def import_graph(warehouse: Warehouse, *paths: str) -> DataFrame:
    """Load N-Triples files into a deduplicated ``triples`` table and return it. Malformed lines go to ``broken_lines``.

    Each output file is sorted by predicate, so triple pattern queries can skip row groups for other predicates.
    """
    lines = read_lines(warehouse.spark, *paths)
    if count := warehouse.replace("broken_lines", broken_lines(lines)):
        log.warning("%d lines are not valid triples", count)
    return warehouse.store(
        TRIPLES,
        parse_triples(lines).distinct().sortWithinPartitions("predicate", "subject"),
    )
