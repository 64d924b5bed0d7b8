from collections import Counter

from tests.llm.corpus import (
    physical_plan,
    generate_text,
    uses_python_udf,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm import quality, queries

CLEAN_TEXT = generate_text(1, 200)
SENTENCES = [generate_text(seed, 20).replace("\n", " ") for seed in range(10)]
# Each text is constructed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}".replace("\n", " "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "istically "),
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 30),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.translate(str.maketrans("aeiou", "43107")),
    "poor_vocabulary": generate_text(1, 1500, vocabulary=30),
    "broken_encoding": CLEAN_TEXT.replace("b", "�"),
    "duplicate_lines": "\nread more\n".join(SENTENCES),
    "mostly_bullets": "\n".join(f" - {line}" for line in SENTENCES),
    "trailing_ellipses": "..\r\n".join(SENTENCES),
    "no_sentences": CLEAN_TEXT.replace(".", ""),
}


def naive_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_naive_implementation(spark, corpus_dir):
    actual = rows(queries.quality_rules(spark, corpus_dir))
    expected = [
        (i, *naive_quality_metrics(text))
        for i, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_each_rule_sets_its_own_bit_and_stored_signals_support_all_policies(
    spark, frame, tmp_path
):
    texts_df = frame(
        [*FAILING_TEXT_BY_RULE.items(), ("clean", CLEAN_TEXT)],
        "rule string, text string",
    )
    quality.build_quality_signals(texts_df, carry=["rule"]).write.parquet(
        str(tmp_path / "ledger")
    )
    signals_df = spark.read.parquet(str(tmp_path / "ledger"))
    expected = {rule: quality.rule_bitmask([rule]) for rule in quality.RULES} | {
        "clean": 0
    }
    assert dict(rows(signals_df, "rule", "failure_bits")) == expected
    for policy in quality.POLICIES.values():
        rejected_df = quality.apply_policy(signals_df, policy).where("NOT kept")
        assert_same_rows(
            rows(rejected_df, "rule", "policy_version"),
            [(rule, policy.version) for rule in policy.fatal],
        )


def test_ablations_attribute_only_exclusive_rejections_to_each_rule(frame):
    failures = [
        [],
        ["shouting"],
        ["shouting"],
        ["shouting", "few_letters"],
        ["no_sentences", "mostly_bullets"],
    ]
    signals_df = frame(
        [(quality.rule_bitmask(rules), 10) for rules in failures],
        "failure_bits long, n_words long",
    )
    ablations = {
        rule: metrics
        for _, rule, *metrics in rows(quality.compute_rule_ablations(signals_df))
    }
    assert ablations["shouting"] == [3, 2, 20, 0]
    assert ablations["few_letters"] == [1, 0, 0, quality.rule_bitmask(["shouting"])]
    assert ablations["no_sentences"] == [
        1,
        1,
        10,
        quality.rule_bitmask(["mostly_bullets"]),
    ]
    assert ablations["too_few_words"] == [0, 0, 0, None]
    comparison_df = quality.compare_policies(
        signals_df, quality.BASE_POLICY, quality.WEB_POLICY
    )
    assert_same_rows(
        rows(comparison_df),
        [
            (True, True, 1, 10, 0),
            (True, False, 4, 40, quality.rule_bitmask(sum(failures, []))),
        ],
    )


def test_filter_preserves_duplicates_null_ids_and_extra_columns_without_shuffle(frame):
    docs_df = with_conflicting_columns(
        frame(
            [
                (1, CLEAN_TEXT, "a"),
                (1, CLEAN_TEXT, "a"),
                (None, CLEAN_TEXT, None),
                (2, None, "a"),
            ]
        ),
        "kept",
        "row",
    )
    filtered_df = quality.filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        rows(filtered_df, "doc_id", "kept", "row"),
        [(1, "kept", "row")] * 2 + [(None, "kept", "row")],
    )
    assert "Exchange" not in physical_plan(filtered_df) and not uses_python_udf(
        filtered_df
    )


def test_web_policy_agrees_with_quality_labels(spark, larger_sample_dir):
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "quality"))
    predictions = rows(
        queries.quality_rules(spark, larger_sample_dir).where("NOT base_failed"),
        "doc_id",
        "kept",
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
