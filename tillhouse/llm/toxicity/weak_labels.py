"""Weakly supervised tagger training: derive token-level labels from document-level labels.

A *cue* is a token feature that is significantly overrepresented in toxic documents and rare in clean
ones. Tokens that match a cue in a toxic document are labelled toxic; all others are labelled clean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, log

from tillhouse.llm.batches import (
    TokenizedTexts,
    slice_batches,
    expand_ranges,
    lengths_to_offsets,
)
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.toxicity.features import (
    lookup_feature_indices,
    build_feature_index,
    split_tokens,
)
from tillhouse.llm.toxicity.tagger import (
    PASSAGE_TOKENS,
    SpanTagger,
    calibrate,
    fit_tagger,
    sample_by_class,
)
from tillhouse.sources.scratch import staged

DOCUMENTS_PER_CLASS = 15_000
# Maximum number of top-scoring features collected per iteration; the rest are left to later iterations.
MAX_CANDIDATES = 50_000
# A cue must be at least this many times as likely in toxic text as in clean text.
MIN_LIFT = 10
# Minimum document frequency. Rarer features can never be significant, so they are neither tested nor counted as tests.
MIN_DOCUMENTS = 3
# A feature is dropped if it co-occurs with a single stronger cue in more than this fraction of its documents.
MAX_EXPLAINED = 0.9
SUSPECT_MARGINAL = 0.1


def learn_from_documents(
    docs: DataFrame, labels: DataFrame, documents_per_class: int = DOCUMENTS_PER_CLASS
) -> SpanTagger:
    """Fit and calibrate a tagger on the :func:`labelled_sample`. If no cues are found, it tags every token as clean.

    Training runs twice: the second pass adds hard negatives, the clean passages flagged by the first model.
    """
    with staged(labelled_sample(docs, labels, documents_per_class)) as sample:
        cues, tagger = find_cues(sample), None
        for _ in range(2):
            with staged(label_passages(sample, cues, tagger)) as passages:
                tagger = fit_tagger(passages)
            if not len(cues):
                return tagger
        return calibrate(tagger, sample)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, documents_per_class: int = DOCUMENTS_PER_CLASS
) -> DataFrame:
    """Return a sample of distinct (``text``, ``toxic``) rows. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``documents_per_class`` documents per class are sampled by id hash, which bounds the size of the
    broadcast. Null labels are dropped, and a document with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled = sample_by_class(
        doc_labels, col("toxic"), col("doc_id"), documents_per_class
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("text", "toxic")
        .distinct()
    )


def label_passages(
    sample: DataFrame, cues: pa.Array, earlier: SpanTagger | None = None
) -> DataFrame:
    """Build training passages with ``tokens`` and ``tags`` columns.

    Toxic texts yield passages containing a cue. Clean texts yield one random passage plus any flagged by ``earlier``.
    """
    hashed = sample.withColumn("draw", F.hash("text"))
    return hashed.mapInArrow(
        partial(_extract_passages, cues, earlier),
        "tokens array<string>, tags array<boolean>",
    )


def find_cues(sample: DataFrame) -> pa.Array:
    """Return the features of ``text`` that are cues for the ``toxic`` label.

    The search repeats on the toxic documents that match no cue yet, where rarer cues can reach significance.
    """
    ship_library(sample.sparkSession)
    cues = pa.array([], pa.string())
    with staged(_feature_counts(sample.where("NOT toxic"), "clean")) as clean_counts:
        while True:
            with staged(
                sample.where("toxic").mapInArrow(
                    partial(_drop_texts_with_cues, cues), sample.schema
                )
            ) as unmatched:
                candidates = (
                    []
                    if unmatched.isEmpty()
                    else _significant_features(unmatched, clean_counts)
                )
                if not len(candidates):
                    return cues
                cues = pa.concat_arrays(
                    [cues, _drop_redundant_features(unmatched, candidates)]
                )


def _feature_counts(texts: DataFrame, count_column: str) -> DataFrame:
    counts = texts.mapInArrow(_count_features, "feature string, documents long")
    return counts.groupBy("feature").agg(F.sum("documents").alias(count_column))


def _significant_features(toxic_texts: DataFrame, clean_counts: DataFrame) -> pa.Array:
    """Return the features that are significant after Bonferroni correction, highest score first."""
    toxic, clean = col("toxic"), col("clean")
    counts = (
        _feature_counts(toxic_texts, "toxic")
        .join(clean_counts, "feature", "full")
        .fillna(0)
    )
    with staged(counts.where(toxic + clean >= MIN_DOCUMENTS)) as eligible:
        n_tests, base_rate = eligible.agg(
            F.count("*"), F.sum(toxic) / F.sum(toxic + clean)
        ).first()
        if not n_tests or not 0 < base_rate < 1:
            return pa.array([], pa.string())
        # Log-likelihood ratio against the base rate. exp(-LLR) is a Chernoff bound on the p-value.
        log_likelihood_ratio = sum(
            count * log(greatest(count, lit(1)) / ((toxic + clean) * expected_rate))
            for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        meets_min_lift = toxic / base_rate >= MIN_LIFT * clean / (1 - base_rate)
        significant = eligible.where(
            meets_min_lift & (log_likelihood_ratio >= math.log(n_tests))
        )
        top_features = significant.orderBy(
            log_likelihood_ratio.desc(), "feature"
        ).limit(MAX_CANDIDATES)
        return top_features.toArrow()["feature"].combine_chunks()


def _drop_redundant_features(toxic_texts: DataFrame, candidates: pa.Array) -> pa.Array:
    """Drop candidates that almost always co-occur with the same stronger cue.

    Benign words in a heavily duplicated toxic text would otherwise be selected as cues.
    """
    independent = (
        toxic_texts.mapInArrow(
            partial(_strongest_cooccurring_cues, candidates), "cue long, strongest long"
        )
        .groupBy("cue", "strongest")
        .count()
        .groupBy("cue")
        .agg(
            (F.max(expr("IF(strongest = cue, 0, count)")) / F.sum("count")).alias(
                "explained"
            )
        )
        .where(col("explained") <= MAX_EXPLAINED)
    )
    return candidates.take(independent.toArrow()["cue"].combine_chunks())


def _drop_texts_with_cues(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens = split_tokens(batch["text"])
        yield batch.filter(
            np.diff(lengths_to_offsets(_cue_token_mask(tokens, cues))[tokens.offsets])
            == 0
        )


def _cue_token_mask(tokens: TokenizedTexts, cues: pa.Array) -> np.ndarray:
    return (lookup_feature_indices(tokens.vocabulary, cues) < len(cues)).any(axis=0)[
        tokens.codes
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens = split_tokens(batch["text"])
        features, token_feature_ids = build_feature_index(tokens)
        _, feature_ids = _distinct_pairs(tokens.owners, token_feature_ids)
        yield pa.record_batch(
            {
                "feature": features,
                "documents": np.bincount(feature_ids, minlength=len(features)),
            }
        )


def _strongest_cooccurring_cues(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens = split_tokens(batch["text"])
        ranks = lookup_feature_indices(tokens.vocabulary, cues)[:, tokens.codes]
        template_idx, token_idx = np.nonzero(ranks < len(cues))
        doc_idx, cue_ranks = _distinct_pairs(
            tokens.owners[token_idx], ranks[template_idx, token_idx]
        )
        yield pa.record_batch(
            {
                "cue": cue_ranks,
                "strongest": cue_ranks[np.searchsorted(doc_idx, doc_idx)],
            }
        )


def _extract_passages(
    cues: pa.Array, earlier: SpanTagger | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        tokens = split_tokens(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        tags = _cue_token_mask(tokens, cues) & is_toxic[tokens.owners]
        n_passages = -(-np.diff(tokens.offsets) // PASSAGE_TOKENS)
        rows, passage_idx = expand_ranges(np.zeros_like(n_passages), n_passages)
        starts = tokens.offsets[rows] + passage_idx * PASSAGE_TOKENS
        ends = np.minimum(starts + PASSAGE_TOKENS, tokens.offsets[rows + 1])
        hard_negatives = (
            (earlier.marginals(tokens) >= SUSPECT_MARGINAL) & ~is_toxic[tokens.owners]
            if earlier
            else False
        )
        flagged_cumsum = lengths_to_offsets(tags | hard_negatives)
        sampled_idx = batch["draw"].to_numpy()[rows] % n_passages[rows]
        is_selected = (flagged_cumsum[ends] > flagged_cumsum[starts]) | ~is_toxic[
            rows
        ] & (passage_idx == sampled_idx)
        _, token_idx = expand_ranges(starts[is_selected], ends[is_selected])
        offsets = lengths_to_offsets((ends - starts)[is_selected]).astype(np.int32)
        columns = {
            "tokens": tokens.vocabulary.take(tokens.codes[token_idx]).cast(pa.string()),
            "tags": tags[token_idx],
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            }
        )


def _distinct_pairs(
    doc_idx: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document, feature) pairs, sorted by document and then by feature."""
    pairs = np.sort((doc_idx << 32) | feature_ids, axis=None)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & (2**32 - 1)
