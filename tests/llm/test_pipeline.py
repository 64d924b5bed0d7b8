from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import column, rows
from tillhouse.llm.tokenizing import tokenize
from tillhouse.sources.scratch import stage


def test_each_stage_transforms_previous_stage_output(spark, frame):
    texts = {
        i: f"{generate_text(i, 200)}\nSubscribe to our newsletter." for i in range(12)
    }
    texts |= {
        20: None,
        21: "",
        22: texts[0].upper(),
        23: texts[1],
        24: apply_random_edits(texts[2], 0, 2),
        None: generate_text(25, 30_000),
    }
    input_rows = [
        (i, text, None, [None, *"abcde"][(i or 0) % 6], len(text or ""))
        for i, text in texts.items()
    ]
    docs_df = frame(
        [*input_rows, input_rows[3]],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df = with_conflicting_columns(
        docs_df, "row", "key", "n_removed_lines", "n_tokens"
    )
    input_columns, results = docs_df.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, ""))
        results.append(rows(docs_df))
    filtered, cleaned, deduplicated, mixed, packed = results
    assert Counter(row[0] for row in filtered) == Counter([*range(12), 3, 23, 24, None])
    assert len(cleaned) == len(filtered) and [
        row[0] for row in cleaned if "Subscribe" in row[1]
    ] == [0]
    assert Counter(row[0] for row in deduplicated) == Counter([*range(12), None])
    words_before, words_after = (
        sum(len(split_on_whitespace(row[1])) for row in result)
        for result in (deduplicated, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 3
    assert all(row[4] == len(row[1]) for row in cleaned + mixed)
    assert Counter(row[0] for row in packed if row[3] == 0) == Counter(
        row[0] for row in mixed
    )


def test_empty_corpus_returns_no_sequences(spark, empty_corpus_dir):
    assert rows(corpus_pipeline.run(spark, empty_corpus_dir)) == []


def test_packs_sample_corpus_with_low_padding_overhead(spark, sample_dir):
    chunks = rows(
        corpus_pipeline.run(spark, sample_dir),
        "sequence_id",
        "sequence_length",
        "n_tokens",
    )
    total_capacity = sum(
        {sequence_id: length for sequence_id, length, _ in chunks}.values()
    )
    assert 0.9 * total_capacity < sum(size for *_, size in chunks) <= total_capacity


def test_interrupted_job_resumes_and_packs_all_mixed_tokens(
    spark, sample_dir, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.write_training_data(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    output = corpus_pipeline.write_training_data(
        spark, sample_dir, str(tmp_path), pad_id=-1
    )
    token_counts = Counter(
        token
        for ids in column(output["sequences"], "ids")
        for token in ids
        if token != -1
    )
    assert token_counts and token_counts == Counter(
        token for ids in column(tokenize(output["source_mix"]), "ids") for token in ids
    )
