from collections import Counter

import pytest

from tests.llm.corpus import (
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm import queries, repeats
from tillhouse.llm.mixing import fixed_weights, mix_documents, plan_mix


def naive_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        unit_budget = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2.0 * source_sizes[source]
            for source, weight in weights.items()
            if unit_budget * weight > 2 * source_sizes[source]
        }
        targets |= capped or {
            source: unit_budget * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_samples_each_source_to_its_target_word_count(spark, corpus_dir):
    input_rows = read_table_rows(corpus_dir, "documents", "doc_id", "source", "text")
    docs = {
        i: (source, len(split_on_whitespace(text))) for i, source, text in input_rows
    }
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_counts = Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    targets = naive_targets(source_sizes)
    plan = rows(queries.source_mix(spark, corpus_dir))
    expected = [
        (i, size, source_sizes[source], targets[source])
        for i, (source, size) in docs.items()
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    for _, size, _, _, n_words, source in plan:
        assert 0 <= n_words <= 2 * size
        sampled_words[source] += n_words
        truncated_counts[source] += bool(size and n_words % size)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert set(truncated_counts.values()) <= {0, 1}


def test_sampling_depends_on_seed_but_not_partitioning(frame):
    docs_df = frame([(i, "w " * 10, "hot") for i in range(300)])
    weights = fixed_weights({"hot": 1})

    def sample_doc_ids(df, seed):
        return {
            i
            for i, n_words in rows(
                plan_mix(df, weights, share=0.5, seed=seed), "doc_id", "taken"
            )
            if n_words
        }

    baseline_ids = sample_doc_ids(docs_df, 0)
    assert len(baseline_ids) == 150 and 50 < len(baseline_ids & set(range(150))) < 100
    assert (
        baseline_ids
        == sample_doc_ids(docs_df.repartition(5), 0)
        != sample_doc_ids(docs_df, 1)
    )


def test_mixed_documents_match_word_budget_exactly(frame):
    docs = [(i, generate_text(i, 20), "large") for i in range(20)]
    docs += [(None, " a\tb  c d e f g", None)] * 2 + [
        (0, "h i j", None),
        (1, None, None),
        (2, "x y z", "unwanted"),
    ]
    docs_df = with_conflicting_columns(frame(docs), "key", "size", "taken")
    mixed_df = mix_documents(
        docs_df, fixed_weights({"large": 3, None: 1}), share=0.4, max_epochs=3
    )
    assert mixed_df.columns == docs_df.columns
    word_counts = Counter()
    for doc_id, text, source, *extra_values in rows(mixed_df):
        assert extra_values == ["key", "size", "taken"]
        assert any(
            (i, input_source) == (doc_id, source) and input_text.startswith(text)
            for i, input_text, input_source in docs
        )
        word_counts[source] += len(split_on_whitespace(text))
    assert word_counts == {"large": 126, None: 42}


def test_max_epochs_applies_to_each_duplicate_row_separately(frame, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 4)
    docs_df = frame([(1, "a b c d", "hot")] * 9)
    mix_options = {"share": 1.5, "max_epochs": 2}
    plan_df = plan_mix(docs_df, fixed_weights({"hot": 1}), **mix_options)
    assert sorted(rows(plan_df, "copy", "taken")) == list(
        enumerate([8, 8, 8, 8, 6, 4, 4, 4, 4])
    )
    mixed_df = mix_documents(docs_df, fixed_weights({"hot": 1}), **mix_options)
    assert Counter(rows(mixed_df, "text")) == {("a b c d",): 13, ("a b",): 1}
