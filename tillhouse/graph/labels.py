"""Infer and validate graph labels, and flatten them into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from tillhouse.functions.parsing import parse_integer
from tillhouse.functions.rdf import literal_number
from tillhouse.functions.text import strip_prefix
from tillhouse.graph.export import table_to_triples
from tillhouse.graph.vocabulary import (
    CUSTOMER,
    LABELLED_CLASSES,
    NAMESPACE,
    PRODUCT,
    RDF_TYPE,
    EntityClass,
)
from tillhouse.segments.rules import Condition

LABEL_SCHEMA = "entity_type string, entity_id bigint, label string"


def infer_labels(
    triples: DataFrame, classes: Sequence[EntityClass] = LABELLED_CLASSES
) -> DataFrame:
    """Infer one ``label`` per ``entity`` and ``root_class`` using the ordered rules of that class.

    A condition holds if any of the entity's numeric values for the property satisfies it. All rules of all classes
    are evaluated in one aggregation that keeps a flag per condition, however many values an entity has.
    """
    predicate = col("predicate")
    numeric_value = col("number")

    def build_label_struct(entity: EntityClass) -> Column:
        def any_value_matches(condition: Condition) -> Column:
            return bool_or(
                (predicate == entity.predicate_of(condition.feature))
                & condition.holds_for(numeric_value)
            )

        is_member = bool_or(_is_type_assertion(entity.iri))
        label = concat(lit(NAMESPACE), entity.rules.label(any_value_matches))
        return struct(
            lit(entity.iri).alias("root_class"), when(is_member, label).alias("label")
        )

    rule_predicates = {
        entity.predicate_of(condition.feature)
        for entity in classes
        for condition in entity.rules.conditions
    }
    return (
        triples.where(predicate.isin(RDF_TYPE, *sorted(rule_predicates)))
        .where(
            (predicate != RDF_TYPE)
            | _is_type_assertion(*[entity.iri for entity in classes])
        )
        .withColumn("number", literal_number(col("object_value"), col("datatype")))
        .groupBy(col("subject").alias("entity"))
        .agg(array(*map(build_label_struct, classes)).alias("verdicts"))
        .select("entity", inline("verdicts"))
        .where(isnotnull("label"))
    )


def label_triples(inferred_labels: DataFrame) -> DataFrame:
    """Convert the output of :func:`infer_labels` to ``rdf:type`` triples."""
    return inferred_labels.select(
        col("entity").alias("subject"),
        lit(RDF_TYPE).alias("predicate"),
        col("label").alias("object_value"),
        lit(True).alias("is_iri"),
        lit(None).cast("string").alias("datatype"),
        lit(None).cast("string").alias("lang"),
    )


def check_single_label(
    triples: DataFrame, classes: Sequence[EntityClass] = LABELLED_CLASSES
) -> DataFrame:
    """Return the members of ``classes`` that do not have exactly one stored label."""
    labels = array_sort(F.filter("other_types", lambda iri: iri.startswith(NAMESPACE)))
    return (
        _stored_types(triples, classes)
        .withColumn("labels", labels)
        .where(size("labels") != 1)
        .select(
            "entity",
            "root_class",
            size("labels").cast("bigint").alias("label_count"),
            array_join("labels", ",").alias("label_list"),
        )
    )


def extract_labels(
    triples: DataFrame, classes: Sequence[EntityClass] = LABELLED_CLASSES
) -> DataFrame:
    """Extract a graph's stored labels into a flat table that reporting tools can join on entity type and id."""
    return _flatten(
        _stored_types(triples, classes).withColumn("label", explode("other_types"))
    )


def entity_labels(
    customer_features: DataFrame, product_features: DataFrame
) -> DataFrame:
    """Build the same label table as the graph job, without writing graph files. A duplicated id gets one label."""
    triples = table_to_triples(customer_features, CUSTOMER).unionByName(
        table_to_triples(product_features, PRODUCT)
    )
    return _flatten(infer_labels(triples))


def _is_type_assertion(*iris: str) -> Column:
    return (
        (col("predicate") == RDF_TYPE) & col("is_iri") & col("object_value").isin(*iris)
    )


def _stored_types(triples: DataFrame, classes: Sequence[EntityClass]) -> DataFrame:
    """Return each member of a root class with an array of its other types.

    The array size is bounded by the number of classes in the ontology.
    """
    root_iris = lit([entity.iri for entity in classes])
    return (
        triples.where((col("predicate") == RDF_TYPE) & col("is_iri"))
        .groupBy(col("subject").alias("entity"))
        .agg(collect_set("object_value").alias("types"))
        .withColumn("root_class", explode(array_intersect("types", root_iris)))
        .select(
            "entity",
            "root_class",
            array_except("types", array("root_class")).alias("other_types"),
        )
    )


def _flatten(labels: DataFrame) -> DataFrame:
    entity_id = when(
        col("entity").contains("_"), parse_integer(substring_index("entity", "_", -1))
    )
    return labels.select(
        strip_prefix("root_class", NAMESPACE).alias("entity_type"),
        entity_id.alias("entity_id"),
        strip_prefix("label", NAMESPACE).alias("label"),
    )
