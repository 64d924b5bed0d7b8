"""Predefined graph queries for users and agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tillhouse.functions.rdf import is_literal, literal_number, term_number, term_text
from tillhouse.functions.text import strip_prefix
from tillhouse.graph.patterns import PatternGroup, match_patterns
from tillhouse.graph.vocabulary import (
    CUSTOMER,
    NAMESPACE,
    RDF_TYPE,
    RDFS_COMMENT,
    RDFS_LABEL,
    SOLD_PRODUCT,
    SOLD_TO,
)
from tillhouse.operators.joins import zero_fill
from tillhouse.operators.ranking import with_rank


def list_category(triples: DataFrame, class_iri: str) -> DataFrame:
    """List the members of a class, numbered in lexicographic IRI order."""
    members = match_patterns(triples, [("?entity", RDF_TYPE, class_iri)])
    with_local_name = members.withColumn(
        "local_name", strip_prefix("entity", NAMESPACE)
    )
    return with_rank(
        with_local_name, "entity", "list_position", size_name="member_count"
    ).orderBy("list_position")


def explain_category(triples: DataFrame, class_iri: str | None = None) -> DataFrame:
    """Return the display name, rule text and member count of each class, or only of ``class_iri`` if given."""
    matches = match_patterns(
        triples,
        [("?class_iri", RDFS_LABEL, "?name"), ("?class_iri", RDFS_COMMENT, "?rule")],
    )
    descriptions = matches.select(
        "class_iri",
        term_text(col("name")).alias("display_name"),
        term_text(col("rule")).alias("rule_text"),
    )
    member_counts = (
        _memberships(triples, class_iri)
        .groupBy("class_iri")
        .agg(count("*").alias("member_count"))
    )
    return zero_fill(
        (
            descriptions.where(col("class_iri") == class_iri)
            if class_iri
            else descriptions
        ),
        member_counts,
        "class_iri",
    )


def property_totals(
    triples: DataFrame, class_iri: str | None = None, property_iri: str | None = None
) -> DataFrame:
    """Sum each numeric property per class, optionally filtered by ``class_iri`` and ``property_iri``."""
    property_triples = (
        triples.where(col("predicate") == property_iri) if property_iri else triples
    )
    subject_totals = (
        property_triples.withColumn(
            "number", literal_number(col("object_value"), col("datatype"))
        )
        .where(isnotnull("number"))
        .distinct()
        .groupBy("subject", col("predicate").alias("property_iri"))
        .agg(count("*").alias("value_count"), F.sum("number").alias("total"))
    )
    return (
        subject_totals.join(_memberships(triples, class_iri), "subject")
        .groupBy("class_iri", "property_iri")
        .agg(
            count("*").alias("entity_count"),
            F.sum("value_count").alias("value_count"),
            F.sum("total").alias("total"),
        )
    )


def cross_segment_purchases(
    triples: DataFrame, customer_class: str, product_class: str
) -> DataFrame:
    """Count sales per customer and product, restricted to ``customer_class`` and ``product_class``."""
    patterns = [
        ("?sale", SOLD_TO, "?customer_iri"),
        ("?customer_iri", RDF_TYPE, customer_class),
        ("?sale", SOLD_PRODUCT, "?product_iri"),
        ("?product_iri", RDF_TYPE, product_class),
    ]
    purchases = match_patterns(triples, patterns)
    return purchases.groupBy("customer_iri", "product_iri").agg(
        count("*").alias("sale_count")
    )


def customers_yet_to_buy(
    triples: DataFrame, product_class: str, min_revenue: float
) -> DataFrame:
    """Find customers who have spent at least ``min_revenue`` but never bought a product in ``product_class``."""
    revenue = term_number(col("spent"))
    prospects = match_patterns(
        triples,
        [
            ("?customer_iri", RDF_TYPE, CUSTOMER.iri),
            ("?customer_iri", CUSTOMER.predicate_of("revenue"), "?spent"),
            ("?customer_iri", CUSTOMER.predicate_of("full_name"), "?name"),
        ],
        where=[revenue >= min_revenue],
        not_exists=[
            [
                ("?sale", SOLD_PRODUCT, "?product"),
                ("?product", RDF_TYPE, product_class),
                ("?sale", SOLD_TO, "?customer_iri"),
            ]
        ],
    )
    return prospects.select(
        "customer_iri",
        term_text(col("name")).alias("customer_name"),
        revenue.alias("revenue"),
    )


def customers_to_contact(
    triples: DataFrame, customer_class: str, idle_days: float, product_class: str
) -> DataFrame:
    """Find customers who are in ``customer_class`` or have been inactive for more than ``idle_days``.

    Their names and their purchases in ``product_class`` are included where available.
    """
    days_inactive = term_number(col("idle"))
    matches = match_patterns(
        triples,
        alternatives=[
            [("?customer_iri", RDF_TYPE, customer_class)],
            PatternGroup(
                [("?customer_iri", CUSTOMER.predicate_of("days_inactive"), "?idle")],
                where=[days_inactive > idle_days],
            ),
        ],
        optional=[
            PatternGroup(
                [("?customer_iri", CUSTOMER.predicate_of("full_name"), "?name")],
                where=[is_literal(col("name"))],
            ),
            [
                ("?product_iri", RDF_TYPE, product_class),
                ("?sale_iri", SOLD_PRODUCT, "?product_iri"),
                ("?sale_iri", SOLD_TO, "?customer_iri"),
            ],
        ],
    )
    name = term_text(col("name")).alias("customer_name")
    return matches.select(
        "customer_iri",
        days_inactive.alias("days_inactive"),
        name,
        "sale_iri",
        "product_iri",
    )


def _memberships(triples: DataFrame, class_iri: str | None) -> DataFrame:
    types = triples.where((col("predicate") == RDF_TYPE) & col("is_iri"))
    if class_iri:
        types = types.where(col("object_value") == class_iri)
    return types.select("subject", col("object_value").alias("class_iri")).distinct()
