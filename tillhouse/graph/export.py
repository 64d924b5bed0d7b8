"""Convert the vocabulary and star schema tables to RDF triples."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from tillhouse.functions.rdf import lexical_form
from tillhouse.graph.vocabulary import (
    CLASSES,
    CUSTOMER,
    DISJOINT_LABELS,
    DISPLAY_NAMES,
    NAMESPACE,
    OWL_DISJOINT_WITH,
    PRODUCT,
    RDFS_COMMENT,
    RDFS_DOMAIN,
    RDFS_LABEL,
    RDFS_RANGE,
    RDFS_SUBCLASS_OF,
    RDF_TYPE,
    SALE,
    EntityClass,
    Property,
)
from tillhouse.operators.duplicates import find_duplicate_keys
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import (
    drop_null_keys,
    join_lookup,
    split_by_possible_match,
)
from tillhouse.sources.ntriples import TRIPLE_SCHEMA
from tillhouse.sources.scratch import stage
from tillhouse.star.facts import valid_sales


def table_to_triples(df: DataFrame, entity: EntityClass) -> DataFrame:
    """Emit triples for each row's type and non-null properties, without a shuffle.

    Rows that share a key may produce duplicate triples.
    """
    statements = [
        _predicate_object_struct(RDF_TYPE, lit(entity.iri)),
        *map(_property_struct, entity.properties),
    ]
    return (
        drop_null_keys(df, [entity.key])
        .select(
            entity.individual(entity.key).alias("subject"), inline(array(*statements))
        )
        .where(isnotnull("object_value"))
    )


def distinct_triples(df: DataFrame, entity: EntityClass) -> DataFrame:
    """Convert a table to deduplicated triples.

    Only duplicate keys can produce duplicate triples, so just the few rows with those keys are
    deduplicated. This avoids shuffling the remaining rows, which are several times larger as text.
    """
    duplicate_keys = stage(
        find_duplicate_keys(drop_null_keys(df, [entity.key]), [entity.key]).select(
            entity.key
        )
    )
    candidates, non_candidates = split_by_possible_match(
        df, duplicate_keys, [entity.key]
    )
    unique_key_triples = table_to_triples(
        non_candidates.union(
            join_lookup(candidates, duplicate_keys, [entity.key], "left_anti")
        ),
        entity,
    )
    duplicate_key_triples = table_to_triples(
        join_lookup(candidates, duplicate_keys, [entity.key], "left_semi"), entity
    )
    return unique_key_triples.unionByName(duplicate_key_triples.distinct())


def individuals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct triples for all customers with purchases, all products and all valid sales."""
    sources = [
        (tables["customer_features"], CUSTOMER),
        (tables["product_features"], PRODUCT),
        (valid_sales(tables["fact_sales"]), SALE),
    ]
    return union_all(distinct_triples(df, entity) for df, entity in sources)


def ontology(
    spark: SparkSession,
    classes: Sequence[EntityClass] = CLASSES,
    disjoint_pairs: Sequence[tuple[str, str]] = DISJOINT_LABELS,
) -> DataFrame:
    """Build the triples that declare classes, labels and properties. A label's comment is generated from its rule."""
    triples = [
        triple for entity in classes for triple in _ontology_declarations(entity)
    ]
    triples += [
        _iri_triple(NAMESPACE + label, OWL_DISJOINT_WITH, NAMESPACE + other)
        for label, other in disjoint_pairs
    ]
    return create_literal_df(spark, triples, TRIPLE_SCHEMA)


def _predicate_object_struct(
    predicate: str, value: Column, datatype: str | None = None
) -> Column:
    return struct(
        lit(predicate).alias("predicate"),
        value.alias("object_value"),
        lit(datatype is None).alias("is_iri"),
        lit(datatype).cast("string").alias("datatype"),
        lit(None).cast("string").alias("lang"),
    )


def _property_struct(prop: Property) -> Column:
    if isinstance(prop.range, EntityClass):
        return _predicate_object_struct(prop.iri, prop.range.individual(prop.column))
    return _predicate_object_struct(
        prop.iri, lexical_form(col(prop.column), prop.range), prop.range
    )


def _ontology_declarations(entity: EntityClass) -> Iterator[tuple]:
    yield from _class_triples(entity.name, f"One individual per {entity.key}.")
    for prop in entity.properties:
        is_object_property = isinstance(prop.range, EntityClass)
        yield _iri_triple(
            prop.iri,
            RDF_TYPE,
            "owl:ObjectProperty" if is_object_property else "owl:DatatypeProperty",
        )
        yield _iri_triple(prop.iri, RDFS_DOMAIN, entity.iri)
        yield _iri_triple(
            prop.iri, RDFS_RANGE, prop.range.iri if is_object_property else prop.range
        )
        yield _text(prop.iri, RDFS_COMMENT, f"Taken from the column {prop.column}.")
    if entity.rules:
        explanations = {
            rule.label: f"Rule {rule_number}, unless an earlier one applies: {' and '.join(map(str, rule.conditions))}."
            for rule_number, rule in enumerate(entity.rules.rules, start=1)
        }
        for label, explanation in {
            **explanations,
            entity.rules.default: "No other rule applies.",
        }.items():
            yield from _class_triples(label, explanation)
            yield _iri_triple(NAMESPACE + label, RDFS_SUBCLASS_OF, entity.iri)


def _class_triples(name: str, comment: str) -> list[tuple]:
    iri = NAMESPACE + name
    return [
        _iri_triple(iri, RDF_TYPE, "owl:Class"),
        _text(iri, RDFS_LABEL, DISPLAY_NAMES.get(name, name)),
        _text(iri, RDFS_COMMENT, comment),
    ]


def _iri_triple(subject: str, predicate: str, iri: str) -> tuple:
    return subject, predicate, iri, True, None, None


def _text(subject: str, predicate: str, text: str) -> tuple:
    return subject, predicate, text, False, None, "en"
