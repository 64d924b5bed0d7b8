"""Queries over the graph archived as N-Triples lines in a feed folder's ``graph_lines`` feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_tables
from tillhouse.graph import labels, questions
from tillhouse.graph.ontology_check import find_ontology_violations
from tillhouse.graph.paths import (
    SequencePath,
    AlternativePath,
    Path,
    RepeatPath,
    follow_path,
)
from tillhouse.graph.vocabulary import (
    LABELLED_CLASSES,
    OWL_SAME_AS,
    SOLD_PRODUCT,
    SOLD_TO,
    EntityClass,
)
from tillhouse.plans import knowledge_graph
from tillhouse.segments.rules import label_counts
from tillhouse.session import BULK_SETTINGS, default_settings
from tillhouse.sources import ntriples
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import Warehouse

SALE_TO_MERGED_RECORDS = SequencePath(
    [AlternativePath([SOLD_TO, SOLD_PRODUCT]), RepeatPath(OWL_SAME_AS)]
)

# Tables that are staged because an export reads them more than once.
_EXPORTED_TABLES = ("fact_sales", "customer_features", "product_features")


def export_graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write customers, products and valid sales as N-Triples files, and return the triples read back from them."""
    graph_dir = scratch_path(spark, "graph")
    with default_settings(spark, BULK_SETTINGS):
        knowledge_graph.write_individuals(
            open_tables(spark, feed_dir).stage(*_EXPORTED_TABLES), graph_dir
        )
    lines = ntriples.read_lines(spark, f"{graph_dir}/{knowledge_graph.INDIVIDUALS}")
    return ntriples.parse_triples(lines).select(
        "subject", "predicate", "object_value", "datatype"
    )


def build_knowledge_graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the graph from the feeds, classify its entities and return the resulting label table."""
    with default_settings(spark, BULK_SETTINGS):
        tables = open_tables(spark, feed_dir).stage(*_EXPORTED_TABLES)
        warehouse = Warehouse(spark)
        knowledge_graph.build_knowledge_graph(
            tables, warehouse, scratch_path(spark, "graph")
        )
    return warehouse[knowledge_graph.ENTITY_LABELS]


def import_graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Restore the archived lines as text files, import them, and return the stored set of triples."""
    graph_dir = scratch_path(spark, "graph")
    ntriples.write_lines(_read_archived_lines(spark, feed_dir), graph_dir)
    return knowledge_graph.import_graph(Warehouse(spark), graph_dir)


def broken_graph_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the malformed lines that an import rejects, with their file names so they can be repaired."""
    return ntriples.broken_lines(_read_archived_lines(spark, feed_dir))


def infer_graph_labels(
    spark: SparkSession,
    feed_dir: str,
    classes: Sequence[EntityClass] = LABELLED_CLASSES,
) -> DataFrame:
    """Infer each member's label from the ordered rules of ``classes``, ignoring any stored label."""
    return knowledge_graph.classify_graph(
        _read_archived_graph(spark, feed_dir), classes
    )


def check_single_label(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the customers and products that do not have exactly one stored label."""
    return labels.check_single_label(_read_archived_graph(spark, feed_dir))


def extract_entity_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the stored labels as a flat table and return it."""
    return knowledge_graph.write_label_table(
        Warehouse(spark), _read_archived_graph(spark, feed_dir)
    )


def graph_label_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count customers and products by stored label."""
    return label_counts(labels.extract_labels(_read_archived_graph(spark, feed_dir)))


def list_category(
    spark: SparkSession, feed_dir: str, class_iri: str = "kg:ClientVIP"
) -> DataFrame:
    """List the members of a class, numbered in IRI order."""
    return questions.list_category(_read_archived_graph(spark, feed_dir), class_iri)


def explain_category(
    spark: SparkSession, feed_dir: str, class_iri: str | None = None
) -> DataFrame:
    """Return the ontology description and member count of each class, or only of ``class_iri`` if given."""
    return questions.explain_category(_read_archived_graph(spark, feed_dir), class_iri)


def graph_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sum each numeric property per class."""
    return questions.property_totals(_read_archived_graph(spark, feed_dir))


def cross_segment_purchases(
    spark: SparkSession,
    feed_dir: str,
    customer_class: str = "kg:ClientVIP",
    product_class: str = "kg:ProduitMargeFaible",
) -> DataFrame:
    """Count sales per customer and product in the given segments; by default, VIP customers and low-margin products."""
    return questions.cross_segment_purchases(
        _read_archived_graph(spark, feed_dir), customer_class, product_class
    )


def match_graph_patterns(
    spark: SparkSession,
    feed_dir: str,
    product_class: str = "kg:ProduitStar",
    min_revenue: float = 300_000,
) -> DataFrame:
    """Find high-revenue customers who never bought a star product, using patterns, a filter and a negation."""
    return questions.customers_yet_to_buy(
        _read_archived_graph(spark, feed_dir), product_class, min_revenue
    )


def match_optional_patterns(
    spark: SparkSession,
    feed_dir: str,
    customer_class: str = "kg:ClientVIP",
    idle_days: float = 365,
    product_class: str = "kg:ProduitStar",
) -> DataFrame:
    """Find VIP or long-inactive customers, with their names and star product purchases where available."""
    return questions.customers_to_contact(
        _read_archived_graph(spark, feed_dir), customer_class, idle_days, product_class
    )


def check_graph_ontology(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all violations of the graph's own domain, range, numeric datatype and disjointness declarations."""
    return find_ontology_violations(_read_archived_graph(spark, feed_dir))


def follow_graph_path(
    spark: SparkSession, feed_dir: str, path: Path = SALE_TO_MERGED_RECORDS
) -> DataFrame:
    """Return the endpoints connected by a property path.

    The default path links each sale to its customer and product, and to every record they were merged into.
    """
    return follow_path(_read_archived_graph(spark, feed_dir), path)


def _read_archived_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return FeedFolder(spark, feed_dir).read(
        "graph_lines", "file_name string, line_text string"
    )


def _read_archived_graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    return ntriples.parse_triples(_read_archived_lines(spark, feed_dir))
