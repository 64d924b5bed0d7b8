"""Train the span tagger on labelled tokens and score a corpus with it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import TokenizedTexts, slice_batches, lengths_to_offsets
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.toxicity import crf
from tillhouse.llm.toxicity.features import (
    TOKEN,
    lookup_feature_indices,
    build_feature_index,
    split_tokens,
)

THRESHOLD = 0.5
PASSAGE_TOKENS = 12
PASSAGES_PER_CLASS = 10_000
NEWTON_STEPS = 25

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "toxic_tokens": pa.float64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SpanTagger:
    """CRF ``features`` and ``weights``, with an optional logistic regression over :func:`_document_features`."""

    features: pa.Array
    weights: crf.Weights
    document_weights: np.ndarray | None = None

    def document_scores(
        self, tokenized: TokenizedTexts, toxic_probs: np.ndarray
    ) -> np.ndarray:
        doc_features = _document_features(tokenized, toxic_probs)
        if self.document_weights is None:
            return doc_features[:, 0]
        return _logistic(doc_features @ self.document_weights) * (
            np.diff(tokenized.offsets) > 0
        )

    def marginals(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return the probability that each token is toxic."""
        word_scores = np.append(self.weights.features, 0)[
            lookup_feature_indices(tokenized.vocabulary, self.features)
        ].sum(axis=0)
        return crf.marginals(
            word_scores[tokenized.codes] + self.weights.bias,
            self.weights.coupling,
            tokenized.offsets,
        )[0]


def sample_by_class(
    df: DataFrame, is_positive: Column, key: Column, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` rows from each of the two classes, taking those with the smallest ``key`` hash."""
    positives, negatives = (
        df.where(condition).orderBy(xxhash64(key)).limit(per_class)
        for condition in (is_positive, ~is_positive)
    )
    return positives.union(negatives)


def fit_tagger(
    labelled: DataFrame, passages_per_class: int = PASSAGES_PER_CLASS
) -> SpanTagger:
    """Fit a tagger to rows of ``tokens`` (strings) and their ``tags`` (true for toxic).

    Rows are split into passages of ``PASSAGE_TOKENS`` tokens. Up to ``passages_per_class`` with a toxic token and as
    many without are collected, which also bounds the model size. Null tokens count as empty and null tags as clean.
    Rows with mismatched array lengths are dropped. If no token is toxic, the tagger predicts clean for everything.
    """
    starts = sequence(lit(1), size("tokens"), lit(PASSAGE_TOKENS))
    passages = (
        labelled.where((size("tokens") > 0) & (size("tokens") == size("tags")))
        .select("tokens", "tags", explode(starts).alias("start"))
        .select(
            *[
                F.slice(name, "start", PASSAGE_TOKENS).alias(name)
                for name in ("tokens", "tags")
            ]
        )
    )
    has_toxic = exists("tags", lambda tag: tag.eqNullSafe(True))
    sample = sample_by_class(
        passages, has_toxic, struct("tokens", "tags"), passages_per_class
    ).toArrow()
    tokens, tags = (sample[name].combine_chunks() for name in ("tokens", "tags"))
    encoded = tokens.flatten().fill_null("").dictionary_encode()
    tokenized = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )
    features, feature_indices = build_feature_index(tokenized)
    labels = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    return SpanTagger(
        features, crf.fit(feature_indices, len(features), labels, tokenized.offsets)
    )


def calibrate(
    tagger: SpanTagger, sample: DataFrame, penalty: float = 0.3
) -> SpanTagger:
    """Fit the document-level logistic regression to a bounded ``sample`` with ``text`` and ``toxic`` columns.

    A word's toxicity depends on context, so one tagged token does not always make a document toxic. Only
    four features and the label are collected per document.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokenized = split_tokens(batch["text"])
            inputs = _document_features(tokenized, tagger.marginals(tokenized))
            yield pa.record_batch({"inputs": list(inputs), "toxic": batch["toxic"]})

    table = sample.mapInArrow(
        extract_features, "inputs array<double>, toxic boolean"
    ).toArrow()
    inputs = np.stack(table["inputs"].to_numpy())
    targets = table["toxic"].to_numpy()
    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        scores = _logistic(inputs @ weights)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (scores - targets) + penalty * weights
        )
    return replace(tagger, document_weights=weights)


def score_documents(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Tag every token of each ``text`` without truncation. Returns each row's ``doc_id`` with:

    - ``score``: the maximum token marginal or, if the tagger is calibrated, the probability that the text is toxic;
    - ``toxic_tokens``: the sum of the marginals, which is the expected number of toxic tokens;
    - ``spans``: the runs of tokens with a marginal of 0.5 or more, as code point offsets (``end`` exclusive).

    Null text or text without tokens scores 0. Rows are scored independently, so duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        partial(_score_batches, tagger), from_arrow_schema(SCORES_SCHEMA)
    )


def _score_batches(
    tagger: SpanTagger, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokenized = split_tokens(batch["text"])
        toxic_probs = tagger.marginals(tokenized)
        row_indices = tokenized.owners
        spans = [[]] * len(batch)
        for row in np.unique(row_indices[toxic_probs >= THRESHOLD]):
            spans[row] = _extract_spans(
                batch["text"][row].as_py(),
                toxic_probs[tokenized.offsets[row] : tokenized.offsets[row + 1]],
            )
        expected_counts = np.bincount(row_indices, toxic_probs, len(batch)).astype(
            np.float64
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                tagger.document_scores(tokenized, toxic_probs),
                expected_counts,
                spans,
            ],
            schema=SCORES_SCHEMA,
        )


def _document_features(
    tokenized: TokenizedTexts, toxic_probs: np.ndarray
) -> np.ndarray:
    """Return each text's maximum marginal, log-scaled soft count and density of toxic tokens, and an intercept.

    Marginals are squared so that the many small values in a long clean text have a negligible sum.
    """
    lengths = np.diff(tokenized.offsets)
    row_indices = tokenized.owners
    max_probs = np.zeros(len(lengths))
    soft_counts = np.bincount(row_indices, toxic_probs**2, len(lengths))
    np.maximum.at(max_probs, row_indices, toxic_probs)
    per_thousand = 1000 * soft_counts / np.maximum(lengths, 1)
    return np.column_stack(
        [
            max_probs,
            np.log1p(soft_counts),
            np.log1p(per_thousand),
            np.ones(len(lengths)),
        ]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_spans(text: str, toxic_probs: np.ndarray) -> list[dict]:
    boundaries = np.flatnonzero(
        np.diff(toxic_probs >= THRESHOLD, prepend=False, append=False)
    )
    tokens = list(TOKEN.finditer(text))
    return [
        {"start": tokens[start].start(), "end": tokens[end - 1].end()}
        for start, end in boundaries.reshape(-1, 2)
    ]
