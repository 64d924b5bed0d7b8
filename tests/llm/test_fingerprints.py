import math
import random
from collections import Counter
from statistics import mean

from pyspark.sql.functions import avg, first

from tests.llm.corpus import (
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.compare import rows
from tillhouse.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_terms,
    estimate_similarity,
)


def generalised_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total()


def fingerprint_match_rate(left, right):
    return mean(
        left[start : start + 4] == right[start : start + 4]
        for start in range(0, len(left), 4)
    )


def test_collision_rate_approximates_generalised_jaccard_similarity(frame):
    rng = random.Random(0)
    random_weights = [rng.expovariate(1) for _ in range(100)]
    cases = [
        ([1.0], [4.0]),
        ([0.01, 0.03], [0.03, 0.02]),
        ([1.0, 1.0, 0.0], [None, 1.0, 1.0]),
        (random_weights, random_weights[::-1]),
    ]
    # Use different term names in each trial so that samples are independent across trials.
    terms_df = frame(
        [
            (
                case,
                trial,
                side,
                [
                    {"term": f"{trial}/{term}", "weight": weight}
                    for term, weight in enumerate(weights)
                ],
            )
            for case, pair in enumerate(cases)
            for side, weights in enumerate(pair)
            for trial in range(500)
        ],
        "case int, trial int, side int, terms array<struct<term: string, weight: double>>",
    )
    fingerprints_df = fingerprint_terms(terms_df, ["case", "trial", "side"], samples=16)
    pairs_df = (
        fingerprints_df.groupBy("case", "trial")
        .pivot("side", [0, 1])
        .agg(first("fingerprint"))
    )
    collision_rates = dict(
        rows(pairs_df.groupBy("case").agg(avg(estimate_similarity("0", "1"))))
    )
    for case, pair in enumerate(cases):
        expected = generalised_jaccard(
            *[{term: weight or 0 for term, weight in enumerate(side)} for side in pair]
        )
        assert abs(collision_rates[case] - expected) < 0.02


def test_document_fingerprints_reflect_weighted_term_similarity(frame):
    long_text = generate_text(0, 50_000, vocabulary=30_000)
    texts = {
        1: long_text,
        2: long_text[: len(long_text) // 2],
        3: "Some  words words",
        None: "words some\nwords",
    }
    texts |= {5: None, 6: " ", 7: "x"}
    docs_df = with_conflicting_columns(
        frame([(i, text, None) for i, text in [*texts.items(), (3, texts[3])]]),
        "terms",
        "fingerprint",
    )
    result_df = fingerprint_documents(docs_df)
    assert not uses_python_udf(result_df)
    fingerprints = dict(actual := rows(result_df))
    assert len(actual) == len(texts)
    assert fingerprints[3] == fingerprints[None] and fingerprints[5] == fingerprints[6]
    assert (
        fingerprint_match_rate(fingerprints[5], fingerprints[7])
        == fingerprint_match_rate(fingerprints[3], fingerprints[7])
        == 0
    )
    weights = [
        {
            word: 1 + math.log(n)
            for word, n in Counter(split_on_whitespace(texts[i])).items()
        }
        for i in (1, 2)
    ]
    assert (
        abs(
            fingerprint_match_rate(fingerprints[1], fingerprints[2])
            - generalised_jaccard(*weights)
        )
        < 0.2
    )


def test_empty_input_returns_no_fingerprints(frame):
    assert rows(fingerprint_documents(frame([]), samples=2)) == []
