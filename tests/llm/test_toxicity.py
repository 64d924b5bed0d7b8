import math
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows
from tillhouse.llm import queries
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.toxicity.crf import marginals
from tillhouse.llm.toxicity.tagger import THRESHOLD, fit_tagger, score_documents
from tillhouse.llm.toxicity.weak_labels import (
    find_cues,
    label_passages,
    labelled_sample,
)
from tillhouse.sources.scratch import stage

# The insults in these tests are made up.
INSULTS = ["zorkwit", "vrexling", "quazzle"]


def enumerate_marginals(scores, coupling):
    weights = {
        tags: math.exp(
            np.dot(tags, scores) + coupling * sum(a * b for a, b in zip(tags, tags[1:]))
        )
        for tags in product((0, 1), repeat=len(scores))
    }

    def probability(predicate):
        return sum(weight for tags, weight in weights.items() if predicate(tags)) / sum(
            weights.values()
        )

    positions = range(len(scores))
    return [
        (
            probability(lambda tags: tags[i]),
            probability(lambda tags: i and tags[i - 1] and tags[i]),
        )
        for i in positions
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.floats(-12, 12), max_size=6), max_size=6), st.floats(-6, 6))
def test_forward_backward_matches_brute_force_marginals(sequences, coupling):
    actual = marginals(
        np.array(sum(sequences, [])),
        coupling,
        lengths_to_offsets(list(map(len, sequences))),
    )
    expected = [
        pair for scores in sequences for pair in enumerate_marginals(scores, coupling)
    ]
    assert np.column_stack(actual) == pytest.approx(
        np.reshape(expected, (-1, 2)), abs=1e-9
    )


def test_ambiguous_token_is_tagged_toxic_only_next_to_insult(frame):
    def make_example(seed, phrase, toxic):
        prefix_tokens = generate_text(seed, 4).replace(".", "").split()
        return [*prefix_tokens, *phrase, "end"], [False] * 4 + [toxic] * len(phrase) + [
            None
        ]

    phrases = [
        (["zorkwit", "face"], True),
        (["zorkwit"], True),
        (["kind", "face"], False),
    ]
    labelled = [make_example(seed, *phrases[seed % 3]) for seed in range(300)]
    labelled += [(None, None), ([None], [False]), (["a"], [])]
    tagger = fit_tagger(frame(labelled, "tokens array<string>, tags array<boolean>"))
    long_text = generate_text(0, 100_000)
    texts = [
        (1, "😀 é, ZORKWIT  face! A kind face, you zorkwit"),
        (2, long_text),
        (3, f"{long_text} zorkwit"),
    ]
    texts += [(None, None), (5, "?!"), (5, "?!")]
    scored = rows(
        score_documents(
            with_conflicting_columns(
                frame([(*row, None) for row in texts]), "score", "spans"
            ),
            tagger,
        )
    )
    spans = [
        [text[slice(*span.values())] for span in row[3]]
        for (_, text), row in zip(texts, scored, strict=True)
    ]
    assert spans == [["ZORKWIT  face", "zorkwit"], [], ["zorkwit"], [], [], []]
    assert [round(row[1]) for row in scored] == [1, 0, 1, 0, 0, 0]
    assert 3 * THRESHOLD <= scored[0][2] < 3 + 6 * THRESHOLD and scored[3][:3] == (
        None,
        0,
        0,
    )


def test_weak_labels_tag_only_insults_despite_near_duplicate_documents(frame):
    rng = random.Random(0)
    texts = [(generate_text(seed, 40, 300), 0) for seed in range(600)] + [
        (None, 0),
        (None, 1),
        ("zorkwit", None),
    ]
    texts += [
        (
            f"{generate_text(-seed, 20, 300)} {rng.choice(INSULTS)} {generate_text(seed, 20, 300)}",
            1,
        )
        for seed in range(90)
    ]
    texts += [
        (
            apply_random_edits("strange yet wholly innocent expressions", seed, 1)
            + " quazzle",
            1,
        )
        for seed in range(40)
    ]
    docs_df = frame([(i, text, None) for i, (text, _) in enumerate(texts)])
    labels_df = frame(
        [(i, toxic) for i, (_, toxic) in enumerate(texts)] * 2 + [(None, 1)],
        "doc_id long, toxic int",
    )
    sample_df = stage(labelled_sample(docs_df, labels_df))
    passages = rows(label_passages(sample_df, find_cues(sample_df)))
    assert {
        token for tokens, tags in passages for token, tag in zip(tokens, tags) if tag
    } == set(INSULTS)


def test_held_out_predictions_meet_false_positive_and_recall_thresholds(
    spark, larger_sample_dir
):
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    scored = rows(
        queries.toxicity_scores(spark, larger_sample_dir).where("held_out"),
        "doc_id",
        "predicted",
    )
    non_toxic_preds, toxic_preds = (
        [predicted for i, predicted in scored if labels.get(i) == label]
        for label in (0, 1)
    )
    assert np.mean(non_toxic_preds) <= 0.02 and np.mean(toxic_preds) >= 0.7


@pytest.mark.parametrize("folder", ["awkward_corpus_dir", "empty_corpus_dir"])
def test_uninformative_labels_yield_no_toxic_predictions(spark, folder, request):
    corpus_dir = request.getfixturevalue(folder)
    expected = [
        (doc_id, 0) for (doc_id,) in read_table_rows(corpus_dir, "documents", "doc_id")
    ]
    assert_same_rows(
        rows(queries.toxicity_scores(spark, corpus_dir), "doc_id", "predicted"),
        expected,
    )
