import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm import packing, queries, repeats
from tillhouse.llm.packing import (
    best_fit,
    build_padded_sequences,
    pack_documents,
    packing_summary,
)
from tillhouse.llm.tokenizing import tokenize

COSTS = {8: 12, 16: 17, 32: 40}


def naive_best_fit(sizes):
    capacities, loads, assignments = [], [], []
    for size in sizes:
        candidates = [
            (remaining, i)
            for i, used in enumerate(loads)
            if (remaining := capacities[i] - used) >= size
        ]
        if not candidates:
            capacities.append(
                min(
                    (length for length in COSTS if length >= size),
                    key=lambda n: COSTS[n] / n,
                )
            )
            loads.append(0)
        # Break ties on remaining capacity by choosing the most recently used sequence.
        best = (
            min(
                candidates,
                key=lambda candidate: (
                    candidate[0],
                    assignments[::-1].index(candidate[1]),
                ),
            )[1]
            if candidates
            else len(loads) - 1
        )
        loads[best] += size
        assignments.append(best)
    return assignments, [
        min(length for length in COSTS if length >= used) for used in loads
    ]


def validate_packed_documents(placements, allowed_lengths):
    """Assert that chunks are contiguous in both documents and sequences. Return each document copy's ID and size."""
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for (
        doc_id,
        doc_tokens,
        copy,
        token_start,
        n_tokens,
        sequence_id,
        length,
        sequence_start,
    ) in placements:
        documents[doc_id, doc_tokens, copy].append((token_start, n_tokens))
        sequences[sequence_id, length].append((sequence_start, n_tokens))

    def get_contiguous_length(chunks):
        starts, sizes = zip(*sorted(chunks))
        assert list(starts) == list(accumulate(sizes[:-1], initial=0))
        return sum(sizes)

    assert all(
        get_contiguous_length(chunks) == size
        for (_, size, _), chunks in documents.items()
    )
    assert all(
        length == min(n for n in allowed_lengths if n >= get_contiguous_length(chunks))
        for (_, length), chunks in sequences.items()
    )
    return [key[:2] for key in documents]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_matches_naive_implementation(sizes):
    sequences, _, lengths = best_fit(sizes, COSTS)
    assert (sequences.tolist(), lengths.tolist()) == naive_best_fit(sizes)


def test_packs_every_non_empty_document_without_truncation(spark, corpus_dir):
    packed_docs = validate_packed_documents(
        rows(queries.best_fit_packing(spark, corpus_dir)), packing.DEFAULT_COSTS
    )
    docs = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert sorted(i for i, _ in packed_docs) == sorted(i for i, text in docs if text)


def test_heavily_duplicated_row_is_sharded_with_low_padding_overhead(
    frame, monkeypatch
):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 70)
    rng = random.Random(1)
    sizes = (
        [(i, rng.randint(1, 70)) for i in range(1000)]
        + [(7, 5)] * 500
        + [(None, 3), (None, 3)]
    )
    docs_df = with_conflicting_columns(
        frame([*sizes, (1, None), (2, 0), (3, -1)], "doc_id long, n_tokens long"),
        "shard",
        "copy",
    )
    placements_df = pack_documents(docs_df, COSTS, shard_pieces=500)
    placements = rows(placements_df)
    assert_same_rows(validate_packed_documents(placements, COSTS), sizes)
    assert_same_rows(
        rows(pack_documents(docs_df.repartition(3), COSTS, shard_pieces=500)),
        placements,
    )
    summary = rows(packing_summary(placements_df))
    assert sum(length * count for length, count, *_ in summary) < 1.05 * sum(
        size for _, size in sizes
    )


def test_padded_sequences_preserve_document_tokens(frame):
    tokens_df = tokenize(
        frame([(i, generate_text(i, 3 * i), "a") for i in range(1, 7)])
    )
    actual = defaultdict(list)
    for _, n_tokens, ids, doc_ids, starts in sorted(
        rows(
            build_padded_sequences(
                pack_documents(tokens_df, COSTS), tokens_df, pad_id=-1
            )
        )
    ):
        assert len(ids) in COSTS and set(ids[n_tokens:]) <= {-1}
        for doc_id, start, end in zip(doc_ids, starts, [*starts[1:], n_tokens]):
            actual[doc_id] += ids[start:end]
    assert actual == dict(rows(tokens_df, "doc_id", "ids"))


def test_rows_with_null_or_duplicate_ids_are_each_packed_once(frame):
    documents = [
        (None, [1, 2, 3]),
        (None, [4, 5, 6]),
        (1, [7, 8]),
        (1, [7, 8]),
        (1, [9, 10]),
        (1, [7]),
        (0, [11] * 3),
    ]
    input_rows = [
        (doc_id, ids, len(ids or []))
        for doc_id, ids in [*documents, (2, []), (3, None)]
    ]
    tokens_df = with_conflicting_columns(
        frame(input_rows, "doc_id long, ids array<int>, n_tokens long"),
        "row",
        "copy",
        "doc_tokens",
    )
    placements_df = with_conflicting_columns(
        pack_documents(tokens_df, COSTS), "row", "ids"
    )
    actual = [
        (doc_id, ids[start:end])
        for _, n_tokens, ids, doc_ids, starts in rows(
            build_padded_sequences(placements_df, tokens_df)
        )
        for doc_id, start, end in zip(doc_ids, starts, [*starts[1:], n_tokens])
    ]
    assert sorted(actual, key=repr) == sorted(documents, key=repr)
    assert (
        rows(build_padded_sequences(placements_df.limit(0), tokens_df.limit(0))) == []
    )
    with pytest.raises(
        SparkRuntimeException, match="no tokens for document 0 of size 3"
    ):
        build_padded_sequences(
            placements_df, tokens_df.where("doc_id IS DISTINCT FROM 0")
        ).collect()
