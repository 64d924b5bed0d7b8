"""Weighted sampling of sources to exact word budgets.

Each source gets a word budget. Its documents are ordered pseudo-randomly by hash, a distributed prefix sum
gives each document's word offset, and the source is truncated where the budget is exhausted. A budget larger
than the source repeats it for full epochs and truncates only the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    content_hash,
    word_count,
)
from tillhouse.llm.repeats import repeat_rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.scratch import stage, staged

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign the given weight to each listed source, and ``default`` to all others."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        weighted_sources = join_lookup(
            sources, weight_lookup, ["source"], "left", nulls_match=True
        )
        return weighted_sources.fillna(float(default), "weight")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = running_totals(
            sources.withColumn("sources", lit(1)),
            [],
            [asc_nulls_last("source")],
            ["sources"],
        )
        weight = lit([float(value) for value in weights])[
            (col("sources_before") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column that allocates ``share`` of the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until none
    exceeds its cap. Each iteration is one aggregation, so the sources are never collected to the driver. A source
    with weight 0 gets a target of 0.
    """
    max_words = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``docs``.

    Returns ``doc_id``, ``source``, ``copy``, ``size`` (words), the source's ``source_size`` and ``target``, and
    ``taken`` (words sampled, including repeats). Per source, ``taken`` sums to the rounded target. The result
    depends only on the rows and the ``seed``.

    Null is treated as a separate source and as a valid id. Null and empty texts have size 0 and contribute nothing;
    long texts are counted in full. Duplicate rows (same id, source and text) all count; they are numbered by ``copy``
    and sampled consecutively. Other columns are ignored. Empty input returns no rows.
    """
    copies = repeat_rows(
        _compute_source_cutoffs(docs, weights, share, max_epochs, seed),
        col("copies"),
        "copy",
    )
    sampled_words = _sampled_word_count(
        col("size"), col("words_left") - col("copy") * col("size")
    )
    return copies.select(
        "doc_id",
        "source",
        "copy",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by :func:`plan_mix`: each row of ``docs``, with all columns, once per time it is sampled.

    At most one row per source is truncated, after the word that exhausts the budget. Duplicate rows (same id,
    source and text) all take their other column values from one of the duplicates.
    """
    cutoffs = _compute_source_cutoffs(docs, weights, share, max_epochs, seed)
    plan = cutoffs.withColumn(
        "taken", _sampled_word_count(col("words"), col("words_left"))
    ).where(col("taken") > 0)
    # The hash key distinguishes a null id from 0. Non-null join keys let the join reuse the deduplication shuffle.
    non_null_id = coalesce("doc_id", lit(0)).alias("number")
    keyed_docs = docs.select(
        struct("*").alias("row"), non_null_id, _random_key(seed).alias("key")
    )
    sampled_docs = keyed_docs.dropDuplicates(["number", "key"]).join(
        plan.select(non_null_id, "key", "size", "taken"), ["number", "key"]
    )
    repeated_docs = repeat_rows(
        sampled_docs, ceil(try_divide("taken", "size")), "repeat"
    )
    remaining_words = col("taken") - col("repeat") * col("size")
    text = col("row.text")
    output_row = col("row").withField(
        "text",
        when(
            remaining_words < col("size"), _truncate_to_words(text, remaining_words)
        ).otherwise(text),
    )
    return repeated_docs.select(output_row.alias("row")).select("row.*")


def _compute_source_cutoffs(
    docs: DataFrame, weights: Weights, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its number of ``copies`` and their total ``words``.

    ``epochs`` is the number of full passes over the source. ``words_left`` is the budget remaining in the
    final, partial epoch at the start of the document.
    """
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _random_key(seed).alias("key"),
        word_count("text").alias("size"),
    )
    distinct_docs = doc_sizes.groupBy(*doc_sizes.columns).agg(
        count("*").alias("copies")
    )
    with staged(
        distinct_docs.withColumn("words", col("size") * col("copies"))
    ) as doc_totals:
        sources = stage(
            weights(
                stage(
                    doc_totals.groupBy("source").agg(
                        F.sum("words").alias("source_size")
                    )
                )
            )
        )
        doc_offsets = running_totals(
            doc_totals, ["source"], ["key", "doc_id"], ["words"]
        )
    with_targets = join_lookup(
        doc_offsets,
        source_targets(sources, share, max_epochs),
        ["source"],
        nulls_match=True,
    )
    budget = F.round("target").cast("bigint")
    epoch_words = greatest("source_size", lit(1))
    epochs = call_function("div", budget, epoch_words)
    words_left = budget % epoch_words - col("words_before")
    return with_targets.withColumns({"epochs": epochs, "words_left": words_left})


def _sampled_word_count(n_words: Column, words_left: Column) -> Column:
    return col("epochs") * n_words + least(greatest(words_left, lit(0)), n_words)


def _random_key(seed: int) -> Column:
    return content_hash(lit(seed), "doc_id", "source", "text")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G{WHITESPACE_PATTERN}*{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
