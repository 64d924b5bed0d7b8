import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.jaccard import cells, index, join
from tillhouse.llm.jaccard.answers import Cell, symmetric_difference_sizes
from tillhouse.llm.jaccard.shingles import Similarity


def naive_shingle_set(text, width):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def naive_similar_pairs(sets, threshold_pct):
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def naive_components(sets, threshold_pct):
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in naive_similar_pairs(sets, threshold_pct):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def borderline_texts():
    """Generate star and chain clusters near the similarity threshold, growing prefixes and low-vocabulary texts."""
    rng = random.Random(0)
    base_text = generate_text("star", 150)
    edit_chain = [generate_text("chain", 120)]
    for step in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, rng.randint(1, 3)))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[
            apply_random_edits(base_text, seed, rng.randint(0, 6), vocabulary=2)
            for seed in range(150)
        ],
        *[
            apply_random_edits(apply_random_edits(base_text, seed % 4, 6), seed, 1)
            for seed in range(40)
        ],
        *[
            " ".join(split_on_whitespace(base_text)[:length])
            for length in range(3, 150, 4)
        ],
        *[" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(120)],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_pairs_and_components_match_brute_force_with_split_cells_and_posting_lists(
    frame, monkeypatch, similarity
):
    monkeypatch.setattr(cells, "CELL_SETS", 7)
    monkeypatch.setattr(index, "SEGMENT_ENTRIES", 4)
    texts = borderline_texts()
    docs_df = frame([(i, text, None) for i, text in enumerate(texts)])
    sets = {
        i: naive_shingle_set(text, similarity.shingle_words)
        for i, text in enumerate(texts)
    }
    components_df = join.similarity_components(docs_df, similarity, counter_bits=12)
    assert_same_rows(rows(components_df), naive_components(sets, similarity.percent))
    canonical_ids = {
        i: min(j for j in sets if sets[j] == sets[i]) if sets[i] else i for i in sets
    }
    pairs_df, membership_df = join.similar_pairs(docs_df, similarity, counter_bits=12)
    assert dict(rows(membership_df)) == canonical_ids
    assert_same_rows(
        rows(pairs_df),
        naive_similar_pairs(
            {i: sets[i] for i in canonical_ids.values()}, similarity.percent
        ),
    )


SETS = st.lists(st.frozensets(st.integers(-6, 6)), min_size=2, max_size=5)


@settings(deadline=None, database=None)
@given(SETS, SETS)
def test_symmetric_difference_sizes_match_direct_computation(left, right):
    def build_cell(anchor, *members):
        deltas = [sorted(anchor ^ member) for member in members]
        sizes = np.array(list(map(len, members)))
        return Cell(
            0,
            False,
            sizes,
            sizes,
            np.array(sum(deltas, []), np.int64),
            lengths_to_offsets(list(map(len, deltas))),
        )

    actual = symmetric_difference_sizes(
        build_cell(*left),
        build_cell(*right),
        np.array(sorted(left[0] ^ right[0]), np.int64),
    )
    assert actual.tolist() == [
        [len(left_set ^ right_set) for right_set in right[1:]] for left_set in left[1:]
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(frame, monkeypatch):
    tile_counts = []
    original_compare = join.compare_cells

    def compare_cells_spy(tiles, *args, **kwargs):
        tile_counts.append(tiles.count())
        return original_compare(tiles, *args, **kwargs)

    monkeypatch.setattr(join, "compare_cells", compare_cells_spy)
    monkeypatch.setattr(cells, "CELL_SETS", 50)
    text = generate_text(0, 400)
    docs_df = frame(
        [(i, apply_random_edits(text, i, i % 3), None) for i in range(3000)]
    )
    assert set(rows(join.similarity_components(docs_df), "component_id")) == {(0,)}
    assert sum(tile_counts) < 50


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(frame):
    letters = "a b c d e f g h i j"
    docs = [
        (1, letters, "x"),
        (1, letters, "x"),
        (2, letters[:-2].upper(), "x"),
        (3, letters[4:], None),
    ]
    docs += [
        (4, "one text", "x"),
        (4, "another text", "x"),
        (5, None, "x"),
        (6, None, "x"),
        (None, letters, "x"),
    ]
    docs_df = with_conflicting_columns(frame(docs), "component_id", "text_hash", "row")
    deduplicated_df = join.drop_near_duplicates(
        docs_df, Similarity(1, 90), counter_bits=12
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "component_id"),
        [(i, "component_id") for i in (1, 3, 4, 5, 6, None)],
    )
