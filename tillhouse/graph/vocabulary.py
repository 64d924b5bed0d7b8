"""The graph's classes and properties, and their mapping to table columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from tillhouse.functions.rdf import XSD_DATE, XSD_DECIMAL, XSD_INTEGER, XSD_STRING
from tillhouse.segments.rules import CUSTOMER_RULES, PRODUCT_RULES, RuleSet

NAMESPACE = "kg:"
RDF_TYPE = "rdf:type"
RDFS_LABEL = "rdfs:label"
RDFS_COMMENT = "rdfs:comment"
RDFS_SUBCLASS_OF = "rdfs:subClassOf"
RDFS_DOMAIN = "rdfs:domain"
RDFS_RANGE = "rdfs:range"
OWL_DISJOINT_WITH = "owl:disjointWith"
OWL_SAME_AS = "owl:sameAs"


@dataclass(frozen=True)
class Property:
    """A predicate populated from a ``column``. Its ``range`` is a datatype, or the class the column references."""

    iri: str
    column: str
    range: str | EntityClass


@dataclass(frozen=True)
class EntityClass:
    """A root class with one individual per ``key`` of a table, and the rules that label its members."""

    name: str
    key: str
    properties: Sequence[Property]
    rules: RuleSet | None = None

    @property
    def iri(self) -> str:
        return NAMESPACE + self.name

    def individual(self, id_col: str) -> Column:
        """Build an individual's IRI, such as ``kg:client_42``, from an id column."""
        return concat(
            lit(f"{NAMESPACE}{self.name.lower()}_"), col(id_col).cast("string")
        )

    def predicate_of(self, column: str) -> str:
        return {prop.column: prop.iri for prop in self.properties}[column]


CUSTOMER = EntityClass(
    "Client",
    "customer_id",
    [
        Property("kg:aIdClient", "customer_id", XSD_INTEGER),
        Property("kg:aNomClient", "full_name", XSD_STRING),
        Property("kg:aNbCommandes", "order_count", XSD_INTEGER),
        Property("kg:aCaTotal", "revenue", XSD_DECIMAL),
        Property("kg:aJoursInactivite", "days_inactive", XSD_INTEGER),
        Property("kg:aAncienneteJours", "tenure_days", XSD_INTEGER),
    ],
    CUSTOMER_RULES,
)
PRODUCT = EntityClass(
    "Produit",
    "product_id",
    [
        Property("kg:aNomProduit", "product_name", XSD_STRING),
        Property("kg:aQuantiteVendue", "quantity_sold", XSD_INTEGER),
        Property("kg:aCaProduit", "revenue", XSD_DECIMAL),
        Property("kg:aTauxMarge", "margin_pct", XSD_DECIMAL),
    ],
    PRODUCT_RULES,
)
SALE = EntityClass(
    "Vente",
    "line_id",
    [
        Property("kg:aPourClient", "customer_id", CUSTOMER),
        Property("kg:aPourProduit", "product_id", PRODUCT),
        Property("kg:aDateVente", "order_day", XSD_DATE),
        Property("kg:aMontantVente", "line_amount", XSD_DECIMAL),
        Property("kg:aMargeVente", "line_margin", XSD_DECIMAL),
    ],
)
CLASSES = (CUSTOMER, PRODUCT, SALE)
LABELLED_CLASSES = (CUSTOMER, PRODUCT)

SOLD_TO = SALE.predicate_of("customer_id")
SOLD_PRODUCT = SALE.predicate_of("product_id")

# Label pairs that the ontology declares disjoint.
DISJOINT_LABELS = (
    ("ClientVIP", "ClientStandard"),
    ("ClientVIP", "ClientARisque"),
    ("ClientVIP", "ClientNonIdentifie"),
    ("ProduitStar", "ProduitMargeFaible"),
    ("ProduitStar", "ProduitStandard"),
)

DISPLAY_NAMES = {
    "Client": "Customer",
    "Produit": "Product",
    "Vente": "Sale",
    "ClientNonIdentifie": "Unidentified customer",
    "ClientVIP": "VIP customer",
    "ClientARisque": "Customer at risk",
    "NouveauClient": "New customer",
    "ClientStandard": "Standard customer",
    "ProduitStar": "Star product",
    "ProduitMargeFaible": "Low-margin product",
    "ProduitStandard": "Standard product",
}
