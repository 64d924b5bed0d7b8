"""Remove boilerplate lines that appear on many sites, such as cookie notices and licence footers.

Boilerplate is identified by distinct site count, not occurrence count. Each line's sites are aggregated into a
HyperLogLog sketch, which has a bounded size and supports partial aggregation, so even a line on every
page costs one small row per task. Only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    md5,
    posexplode,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.functions import ColumnOrName
from tillhouse.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    content_hash,
    let,
    index_range,
    with_columns_evaluated_once,
)
from tillhouse.operators.joins import join_lookup, matched_rows
from tillhouse.sources.scratch import stage, staged

MIN_SITES = 5
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STD_ERRORS = 6


def line_occurrences(docs: DataFrame, site: ColumnOrName = "source") -> DataFrame:
    """Return one row per non-blank line, with its document, ``position``, ``site_hash`` and 128-bit ``line_hash``."""
    hashes = content_hash("text").alias("text_hash"), xxhash64(site).alias("site_hash")
    hashed_docs = docs.select("doc_id", *hashes, "text")
    lines = hashed_docs.select(
        "*", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(WHITESPACE))
    return lines.where(trimmed_line != "").select(
        "doc_id",
        "text_hash",
        "position",
        "site_hash",
        unhex(md5(trimmed_line)).alias("line_hash"),
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return lines on at least ``min_sites`` sites, with ``n_sites``, an ``exact`` flag and the ``first`` location."""
    margin = max(
        1, math.ceil(min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    )
    estimates = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site_hash", sketch_bits)).alias("estimate"),
        F.min(_line_location()).alias("first"),
    )
    with staged(estimates.where(col("estimate") >= min_sites - margin)) as candidates:
        borderline_lines = candidates.where(col("estimate") < min_sites + margin)
        exact_counts = (
            matched_rows(occurrences, borderline_lines, ["line_hash"])
            .groupBy("line_hash")
            .agg(count_distinct("site_hash").alias("recount"))
        )
        site_counts = candidates.join(exact_counts, "line_hash", "left").select(
            "line_hash",
            coalesce("recount", "estimate").alias("n_sites"),
            isnotnull("recount").alias("exact"),
            "first",
        )
        return stage(site_counts.where(col("n_sites") >= min_sites))


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    *,
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    drop_emptied: bool = False,
    count_column: str | None = "n_removed_lines",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from each ``text``, and count them in ``count_column``.

    Lines are split on ``\\n`` and trimmed for comparison; blank lines are always kept. With ``keep_first``,
    a line's first occurrence in the document with the smallest ``doc_id`` is kept, so an article
    syndicated across many sites is not removed entirely.

    Texts may have any length. A null text stays null. A text with all its lines removed becomes empty, or its row
    is dropped if ``drop_emptied`` is set; all other rows are returned. Null sites count as one site, and null ids
    sort first. Duplicate rows all get the same result. Other columns pass through, except that an existing
    ``count_column`` is overwritten.
    """
    with staged(line_occurrences(docs, site)) as occurrences:
        boilerplate = occurrences.join(
            find_cross_site_lines(occurrences, min_sites, sketch_bits), "line_hash"
        )
        if keep_first:
            boilerplate = boilerplate.where(_line_location() != col("first"))
        removals = stage(
            boilerplate.groupBy("doc_id", "text_hash").agg(
                collect_set("position").alias("cut")
            )
        )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", content_hash("text").alias("text_hash")
    )
    text = col("row.text")
    drop_positions = col("cut")
    joined_df = join_lookup(
        keyed_docs, removals, ["doc_id", "text_hash"], "left", nulls_match=True
    )
    cleaned_df = with_columns_evaluated_once(
        joined_df,
        rest=when(drop_positions.isNull(), text).otherwise(
            _remove_lines(text, drop_positions)
        ),
    )
    if drop_emptied:
        cleaned_df = cleaned_df.where(
            drop_positions.isNull() | col("rest").rlike(WORD_PATTERN)
        )
    row = col("row").withField("text", col("rest"))
    if count_column:
        row = row.withField(
            count_column, coalesce(array_size(drop_positions), lit(0)).cast("bigint")
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


def _line_location() -> Column:
    return struct("doc_id", "text_hash", "position")


def _remove_lines(text: Column, drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        return array_join(
            transform(
                array_except(index_range(size(lines)), drop_positions),
                lambda i: lines[i],
            ),
            "\n",
        )

    return let(split(text, "\n"), join_remaining_lines)
