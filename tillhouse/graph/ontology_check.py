"""Validate a graph against its own domain, range and disjointness axioms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tillhouse.functions.rdf import XSD_DECIMAL, XSD_INTEGER, XSD_STRING, literal_number
from tillhouse.graph.vocabulary import (
    OWL_DISJOINT_WITH,
    RDF_TYPE,
    RDFS_DOMAIN,
    RDFS_RANGE,
    RDFS_SUBCLASS_OF,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import matched_rows, unmatched_rows
from tillhouse.operators.paths import transitive_closure, compose, zero_hop_paths
from tillhouse.sources.scratch import stage

_AXIOMS = (RDF_TYPE, RDFS_SUBCLASS_OF, RDFS_DOMAIN, RDFS_RANGE, OWL_DISJOINT_WITH)


def find_ontology_violations(triples: DataFrame) -> DataFrame:
    """Return each distinct violation with its ``problem``, the offending triple and the violated ``rule_class``.

    An IRI is a member of its asserted types and all their transitive superclasses. The problem types are ``domain``,
    ``range``, ``bad_number`` for an unparseable numeric literal, and ``disjoint``, which reports the class that
    sorts first as ``object_value`` and the other as ``rule_class``.
    """
    axiom_id = when(
        col("is_iri"), array_position(lit(list(_AXIOMS)), col("predicate"))
    ).otherwise(0)
    graph = stage(triples.withColumn("axiom", axiom_id), partition_by=["axiom"])

    def get_axiom_pairs(predicate: str, subject_col: str, object_col: str) -> DataFrame:
        pairs = graph.where(col("axiom") == _AXIOMS.index(predicate) + 1).select(
            "subject", "object_value"
        )
        return pairs.toDF(subject_col, object_col).distinct()

    memberships = _infer_memberships(
        get_axiom_pairs(RDF_TYPE, "subject", "start_iri"),
        get_axiom_pairs(RDFS_SUBCLASS_OF, "start_iri", "end_iri"),
    )
    with_domain = graph.join(
        get_axiom_pairs(RDFS_DOMAIN, "predicate", "rule_class"), "predicate"
    )
    with_range = graph.join(
        get_axiom_pairs(RDFS_RANGE, "predicate", "rule_class"), "predicate"
    )
    expects_literal = col("rule_class").startswith("xsd:")
    datatype = col("datatype")
    has_expected_type = when(
        expects_literal, _has_datatype(col("rule_class"))
    ).otherwise(col("is_iri"))
    class_range_violations = unmatched_rows(
        with_range.where(~expects_literal & col("is_iri")),
        memberships.withColumnRenamed("subject", "object_value"),
        ["object_value", "rule_class"],
    )
    is_invalid_number = (
        datatype.isin(XSD_INTEGER, XSD_DECIMAL)
        & literal_number(col("object_value"), datatype).isNull()
    )
    violations = {
        "domain": unmatched_rows(with_domain, memberships, ["subject", "rule_class"]),
        "range": with_range.where(~has_expected_type).unionByName(
            class_range_violations
        ),
        "bad_number": graph.where(is_invalid_number).withColumn("rule_class", datatype),
        "disjoint": _find_disjointness_violations(
            memberships, get_axiom_pairs(OWL_DISJOINT_WITH, "one", "other")
        ),
    }
    return union_all(
        df.select(
            lit(violation_type).alias("problem"),
            "subject",
            "predicate",
            "object_value",
            "rule_class",
        )
        for violation_type, df in violations.items()
    ).distinct()


def _infer_memberships(types: DataFrame, subclass_edges: DataFrame) -> DataFrame:
    """Pair each ``subject`` with every ``rule_class`` it belongs to, directly or through a subclass.

    The transitive closure is computed per class, not per member.
    """
    extend_to_parent = partial(
        compose, second=subclass_edges.withColumn("hops", lit(1))
    )
    ancestors = transitive_closure(zero_hop_paths(types, "start_iri"), extend_to_parent)
    return stage(
        types.join(ancestors, "start_iri").select(
            "subject", col("end_iri").alias("rule_class")
        )
    )


def _has_datatype(expected_datatype: Column) -> Column:
    implicit_datatype = when(~col("is_iri") & isnull("lang"), XSD_STRING)
    return coalesce("datatype", implicit_datatype).eqNullSafe(expected_datatype)


def _find_disjointness_violations(
    memberships: DataFrame, pairs: DataFrame
) -> DataFrame:
    ordered_pairs = pairs.select(least("one", "other"), greatest("one", "other")).toDF(
        "object_value", "rule_class"
    )
    candidates = memberships.withColumnRenamed("rule_class", "object_value").join(
        ordered_pairs, "object_value"
    )
    return matched_rows(candidates, memberships, ["subject", "rule_class"]).withColumn(
        "predicate", lit(RDF_TYPE)
    )
