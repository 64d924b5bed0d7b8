"""Ordered classification rules, shared by the feature tables and the knowledge graph."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.star.dimensions import UNKNOWN_CUSTOMER_ID

COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def holds_for(self, value: Column) -> Column:
        return COMPARISONS[self.comparison](value, self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    label: str
    conditions: Sequence[Condition]


@dataclass(frozen=True)
class RuleSet:
    """Assigns the label of the first rule whose conditions all match. Null values never match a condition."""

    rules: Sequence[Rule]
    default: str

    @property
    def conditions(self) -> list[Condition]:
        return list(
            dict.fromkeys(
                condition for rule in self.rules for condition in rule.conditions
            )
        )

    def label(self, evaluate: Callable[[Condition], Column]) -> Column:
        """Build a single label expression, using ``evaluate`` to test each condition."""
        matches = [
            when(reduce(operator.and_, map(evaluate, rule.conditions)), rule.label)
            for rule in self.rules
        ]
        return coalesce(*matches, lit(self.default))


# The shop's labels and thresholds, in order of priority. Amounts are in XOF.
CUSTOMER_RULES = RuleSet(
    [
        Rule(
            "ClientNonIdentifie", [Condition("customer_id", "=", UNKNOWN_CUSTOMER_ID)]
        ),
        Rule(
            "ClientVIP",
            [Condition("revenue", ">=", 500_000), Condition("order_count", ">=", 8)],
        ),
        Rule(
            "ClientARisque",
            [Condition("revenue", ">=", 300_000), Condition("days_inactive", ">", 365)],
        ),
        Rule(
            "NouveauClient",
            [Condition("tenure_days", "<=", 180), Condition("order_count", "<=", 2)],
        ),
    ],
    default="ClientStandard",
)
PRODUCT_RULES = RuleSet(
    [
        Rule(
            "ProduitStar",
            [Condition("revenue", ">=", 15_000_000), Condition("margin_pct", ">=", 45)],
        ),
        Rule("ProduitMargeFaible", [Condition("margin_pct", "<", 35)]),
    ],
    default="ProduitStandard",
)


def classify(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Add a ``label`` column to a feature table."""
    return features.withColumn(
        "label",
        rules.label(lambda condition: condition.holds_for(col(condition.feature))),
    )


def labels_of_type(labels: DataFrame, entity_type: str) -> DataFrame:
    """Filter labels to one entity type. Apply this before any join, since customer and product ids overlap."""
    return labels.where(col("entity_type") == entity_type)


def label_counts(labels: DataFrame, type_column: str = "entity_type") -> DataFrame:
    return labels.groupBy(type_column, "label").agg(count("*").alias("entity_count"))
