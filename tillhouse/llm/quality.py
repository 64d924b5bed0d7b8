"""Heuristic quality filtering based on per-document quality signals.

Scanning the text is expensive, so it happens once: :func:`build_quality_signals` computes every metric and
records each rule's result as one bit. Policies are bitmasks over those results, so evaluating another policy
or running a rule ablation only reads the stored signals.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    least,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import (
    WORD_PATTERN,
    empty_if_null,
    index_range,
    with_columns_evaluated_once,
    words,
)

# Failure condition for each rule. A rule's position is its bit index, so new rules must go at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "poor_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "broken_encoding": "100 * n_unreadable > word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "no_sentences": "n_sentence_ends = 0",
}

# Metrics that count the characters matching a regex character class.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}]",
    "n_unreadable": r"[\x00-\x1F\uFFFD]",
    "n_sentence_ends": r"[.!?。]",
}

PHRASE_WORDS = 3


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, bits: Column) -> Column:
        minor_failures = bit_count(bits.bitwiseAND(rule_bitmask(self.minor)))
        return (bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
WEB_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "shouting",
        "few_letters",
        "poor_vocabulary",
        "broken_encoding",
    ),
    minor=(
        "odd_word_length",
        "duplicate_lines",
        "mostly_bullets",
        "trailing_ellipses",
        "no_sentences",
    ),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy(3, fatal=WEB_POLICY.fatal + WEB_POLICY.minor)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, WEB_POLICY, STRICT_POLICY)
}


def rule_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def build_quality_signals(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, the ``text`` metrics and ``failure_bits`` for each row of ``docs``.

    Rows are evaluated independently without a shuffle, so duplicate rows and null ids are preserved. Null text
    is treated as empty, and the cost is O(n log n) in the text length. Other columns are ignored. A metric
    overwrites a ``carry`` column of the same name.
    """
    signals = _evaluate_rules(
        docs.select(struct(*carry).alias("row"), empty_if_null("text").alias("text"))
    )
    signal_cols = [name for name in signals.columns if name != "row"]
    return signals.select(
        *[col("row")[name].alias(name) for name in carry if name not in signal_cols],
        *signal_cols,
    )


def apply_policy(signals: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Add the ``kept`` flag (whether the row passes the policy) and ``policy_version``."""
    return signals.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def filter_documents(docs: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    signals = _evaluate_rules(
        docs.select(struct("*").alias("row"), empty_if_null("text").alias("text"))
    )
    return apply_policy(signals, policy).where("kept").select("row.*")


def compute_rule_ablations(
    signals: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and the documents and words recovered by disabling it.

    ``implied_bits`` marks the other rules that every failing document also fails, which reveals redundant rules.
    The signals are pre-aggregated by bit pattern. Empty input returns no rows.
    """
    patterns = signals.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = col("failure_bits")
    rule_mask = expr("shiftleft(1L, bit)")
    fails_rule = bits.bitwiseAND(rule_mask) != 0
    is_recovered = ~policy.keeps(bits) & policy.keeps(
        bits.bitwiseAND(bitwise_not(rule_mask))
    )
    return (
        patterns.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .groupBy("bit", "rule")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias(
                "failing_documents"
            ),
            F.sum(when(is_recovered, col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(when(is_recovered, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_and(when(fails_rule, bits.bitwiseXOR(rule_mask))).alias("implied_bits"),
        )
    )


def compare_policies(
    signals: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words by old and new policy outcome. ``seen_bits`` marks the rules failed in each group."""
    bits = col("failure_bits")
    return signals.groupBy(
        old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
    ).agg(
        F.count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        bit_or(bits).alias("seen_bits"),
    )


def _evaluate_rules(texts: DataFrame) -> DataFrame:
    bitmask_sql = " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return _compute_text_metrics(texts).withColumn("failure_bits", expr(bitmask_sql))


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    df = with_columns_evaluated_once(
        texts,
        words=words("text"),
        lines=F.filter(split("text", "\n"), lambda x: x.rlike(WORD_PATTERN)),
    )
    df = _with_duplicate_ngram_starts(
        with_columns_evaluated_once(df, joined=concat_ws("", "words"))
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length("joined"),
        "n_distinct_words": size(array_distinct("words")),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_bullet_lines": size(
            F.filter(
                "lines", lambda line: left(ltrim(line), lit(1)).isin("-", "*", "•")
            )
        ),
        "n_ellipsis_lines": size(F.filter("lines", _ends_with_ellipsis)),
        **{
            name: regexp_count("joined", lit(pattern))
            for name, pattern in CHARACTER_CLASSES.items()
        },
    }
    metrics_df = with_columns_evaluated_once(
        df, **{name: value.cast("bigint") for name, value in metrics.items()}
    )
    return metrics_df.select("row", *metrics)


def _ends_with_ellipsis(line: Column) -> Column:
    line = btrim(line, lit(" \r"))
    return line.endswith("...") | line.endswith("…")


def _with_duplicate_ngram_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start indices of duplicate n-grams, found by sorting the n-grams and comparing neighbours."""

    def ngram_at(start: Column) -> Column:
        ngram = concat_ws(
            " ", *[col("words")[start + offset] for offset in range(PHRASE_WORDS)]
        )
        return struct(ngram.alias("phrase"), start.alias("start"))

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = get("phrases", index - 1)
        next_entry = get("phrases", index + 1)
        return (entry["phrase"] == prev_entry["phrase"]) | (
            entry["phrase"] == next_entry["phrase"]
        )

    ngrams = transform(index_range(size("words") - PHRASE_WORDS + 1), ngram_at)
    df = with_columns_evaluated_once(df, phrases=sort_array(ngrams))
    return with_columns_evaluated_once(
        df, repeat_starts=sort_array(F.filter("phrases", is_duplicate)["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(PHRASE_WORDS))
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)
