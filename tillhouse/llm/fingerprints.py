"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

Each sample selects one term of a document and one quantized step of that term's weight. Two documents' samples match
with a probability equal to their generalised Jaccard similarity: the sum of the per-term minimum weights divided by
the sum of the maximum weights (Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010).

For sample j, a term of weight S draws r and c from Gamma(2, 1) and b from Uniform(0, 1), all by hashing the term
with j. Its step is t = floor(ln S / r + b), its score is c / exp(r (t - b + 1)), and the lowest-scoring term is
selected. A score depends only on the term and the step, so the minimum score identifies the selected pair.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    length,
    lit,
    log,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions import ColumnOrName
from tillhouse.llm.columns import index_range, with_columns_evaluated_once, words

NUM_SAMPLES = 64
SAMPLE_BYTES = 4
# The minimum score is exponentially distributed with the total weight as its rate. It exceeds this multiple of its
# mean in one sample out of nine million, so scores known to be higher are not computed.
MAX_SAMPLE_SCORE = 16


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and a binary ``fingerprint`` of each document's full ``text``.

    Terms are the lowercased words, and a word that occurs n times has weight 1 + ln n. Null texts and texts with no
    words share one fingerprint, distinct from all others. Null is a valid key. Rows with the same keys produce one
    fingerprint using each word's maximum weight, so duplicate rows do not affect the result. Other columns are
    ignored, and empty input returns no rows.
    """
    df = docs.select(
        *_alias_keys_by_position(keys), words(lower("text")).alias("words")
    )
    # Lambda functions and their enclosing expressions run without codegen, so sort in a separate step.
    df = with_columns_evaluated_once(
        df, unsorted=transform("words", lambda word: xxhash64(word))
    )
    df = with_columns_evaluated_once(df, hashes=sort_array("unsorted"))
    hashes = col("hashes")
    run_ends = col("run_ends")
    df = with_columns_evaluated_once(
        df,
        run_ends=F.filter(
            index_range(size(hashes)),
            lambda i: ~hashes[i].eqNullSafe(get(hashes, i + 1)),
        ),
    )

    def to_weighted_term(end: Column, run_index: Column) -> Column:
        count = end - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            hashes[end].alias("term"),
            when(count > 1, 1 + log(count)).otherwise(1.0).alias("weight"),
        )

    return _weighted_minhash(
        with_columns_evaluated_once(df, terms=transform(run_ends, to_weighted_term)),
        keys,
        samples,
        seed,
    )


def fingerprint_terms(
    df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    *,
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute fingerprints like :func:`fingerprint_documents`, but from custom weights such as TF-IDF.

    ``terms`` is an array of ``term`` and ``weight`` structs. Terms with a null or non-positive weight are ignored.
    """
    valid_terms = F.filter("terms", lambda entry: entry["weight"] > 0)

    def hash_term(entry: Column) -> Column:
        return struct(
            xxhash64(entry["term"]).alias("term"),
            entry["weight"].cast("double").alias("weight"),
        )

    hashed_df = df.select(
        *_alias_keys_by_position(keys), transform(valid_terms, hash_term).alias("given")
    )
    return _weighted_minhash(
        with_columns_evaluated_once(hashed_df, terms=col("given")), keys, samples, seed
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""

    def sample_matches(start: Column) -> Column:
        return substring(left, start, SAMPLE_BYTES) == substring(
            right, start, SAMPLE_BYTES
        )

    starts = sequence(lit(1), length(left), lit(SAMPLE_BYTES))
    return size(F.filter(starts, sample_matches)) * SAMPLE_BYTES / length(right)


def _alias_keys_by_position(keys: Sequence[str]) -> list[Column]:
    return [col(key).alias(f"key_{i}") for i, key in enumerate(keys)]


def _weighted_minhash(
    df: DataFrame, keys: Sequence[str], samples: int, seed: int
) -> DataFrame:
    """Compute fingerprints, exploding and aggregating terms in one codegen stage so only samples are shuffled."""
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    total_weight = aggregate("terms.weight", lit(0.0), lambda acc, weight: acc + weight)
    terms = with_columns_evaluated_once(
        df, ceiling=try_divide(lit(MAX_SAMPLE_SCORE), total_weight)
    ).select(*key_aliases, "ceiling", inline_outer("terms"))
    terms = terms.select(
        *key_aliases,
        coalesce("term", lit(0)).alias("term"),
        expr("IF(weight = 1, 0D, ln(weight))").alias("log_weight"),
        coalesce(col("ceiling") * col("weight"), lit(0.0)).alias("allowance"),
    )
    salts = random.Random(seed)
    min_scores = [
        expr(f"min({_sample_score_sql(salts)})").alias(f"price_{i}")
        for i in range(samples)
    ]
    sample_hashes_sql = ", ".join(
        f"lpad(hex(hash(price_{i}) & 4294967295), 8, '0')" for i in range(samples)
    )
    fingerprints = (
        terms.groupBy(*key_aliases)
        .agg(*min_scores)
        .select(*key_aliases, expr(f"unhex(concat({sample_hashes_sql}))"))
    )
    return fingerprints.toDF(*keys, "fingerprint")


def _sample_score_sql(salts: random.Random) -> str:
    """Build the SQL for a term's score in one sample. It evaluates to null if the score cannot be the minimum.

    A draw from Gamma(2, 1) is the negative logarithm of a product of two uniform draws. One hash provides the high
    16 bits of all four uniform draws, which is enough to prune most terms.
    """
    high_bits, low_bits, b_bits = (
        f"xxhash64(term ^ {salts.getrandbits(63)}L)" for _ in range(3)
    )
    high, low = (
        [f"(shiftright({bits}, {16 * i}) & 65535)" for i in range(4)]
        for bits in (high_bits, low_bits)
    )
    uniform = [
        f"(({high[i]} * 65536D + {low[i]} + 0.5D) * {2.0**-32!r}D)" for i in range(4)
    ]
    r = f"(-ln({uniform[0]} * {uniform[1]}))"
    c = f"(-ln({uniform[2]} * {uniform[3]}))"
    b = f"(shiftrightunsigned({b_bits}, 11) * {2.0**-53!r}D)"
    step = f"IF(log_weight = 0, 0L, floor(log_weight / {r} + {b}))"
    # The score is at least c / (S exp(r)), and c is at least 1 - exp(-c). Neither bound needs a logarithm.
    c_lower_bound = f"({2**32}D - ({high[2]} + 1D) * ({high[3]} + 1D))"
    is_candidate = (
        f"{2.0**-64!r}D * {high[0]} * {high[1]} * {c_lower_bound} < allowance"
    )
    return f"IF({is_candidate}, {c} * exp({r} * ({b} - {step} - 1)), NULL)"
