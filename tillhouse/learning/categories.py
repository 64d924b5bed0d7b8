"""Predict product categories from the words in product names.

Each word votes for its most frequent category, weighted by how reliably it predicts that category.
The model is a table joined to the names, so the vocabulary does not have to fit in one process's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from tillhouse.operators.joins import join_lookup

# Votes are stored as integer multiples of this unit so that their sum does not depend on task order.
_VOTE_UNIT = 1e-9


def predict_categories(products: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Predict a category for every cleaned product, using the most frequent category if its name has no known word.

    Categorized products whose id is a multiple of ``holdout_modulus`` are excluded from training and form
    the holdout set for evaluation.
    """
    known_category = when(~col("is_missing_category"), col("category"))
    is_held_out = known_category.isNotNull() & (
        col("product_id") % holdout_modulus
    ).eqNullSafe(0)
    catalogue = products.select(
        "product_id",
        "product_name",
        known_category.alias("known_category"),
        is_held_out.alias("held_out"),
        md5(_casefolded_name()).alias("name_key"),
    )
    train_df = catalogue.where(isnotnull("known_category") & ~col("held_out"))
    fallback_category = (
        train_df.groupBy("known_category")
        .count()
        .agg(_argmax_category("count"))
        .scalar()
    )

    names = catalogue.select("name_key", _tokenize_name().alias("words")).distinct()
    name_predictions = (
        join_lookup(
            names.select("name_key", explode("words").alias("word")),
            _word_votes(train_df),
            ["word"],
        )
        .groupBy("name_key", "known_category")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("name_key")
        .agg(_argmax_category("votes").alias("winner"))
    )
    predicted_category = coalesce("winner", fallback_category).alias(
        "predicted_category"
    )
    return join_lookup(catalogue, name_predictions, ["name_key"], "left").select(
        "product_id", "product_name", "known_category", "held_out", predicted_category
    )


def _casefolded_name() -> Column:
    return lower(upper(coalesce("product_name", lit(""))))


def _tokenize_name() -> Column:
    return array_distinct(
        regexp_extract_all(_casefolded_name(), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _argmax_category(weight_col: str) -> Column:
    return F.min(struct(-col(weight_col), "known_category"))["known_category"]


def _word_votes(train_df: DataFrame) -> DataFrame:
    """Return each word's most frequent category and vote weight.

    One row per word prevents fan-out in the join with the names, however many categories a word occurs in.
    """
    occurrences = train_df.select(
        "known_category", explode(_tokenize_name()).alias("word")
    )
    odds = F.max("count") / (F.sum("count") - F.max("count") + 1)
    votes = (log1p(odds) / _VOTE_UNIT).cast("bigint")
    counts = occurrences.groupBy("word", "known_category").count()
    return counts.groupBy("word").agg(
        _argmax_category("count").alias("known_category"), votes.alias("votes")
    )
