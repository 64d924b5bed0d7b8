"""Five-stage pipeline that turns raw documents into packed training sequences, writing each stage to Parquet.

Every stage handles empty input and texts of any length. All but the last preserve their input columns,
including unknown ones, and keep ``n_chars`` in sync with the text. See each operator's documentation for details.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.boilerplate import remove_boilerplate
from tillhouse.llm.jaccard.join import NEAR_DUPLICATE, drop_near_duplicates
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.packing import (
    build_padded_sequences,
    pack_documents,
    packing_summary,
)
from tillhouse.llm.quality import WEB_POLICY, filter_documents
from tillhouse.llm.queries import MIX_RECIPE
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokenizing import tokenize
from tillhouse.session import build_session
from tillhouse.sources.scratch import release, stage
from tillhouse.sources.warehouse import Warehouse

SEQUENCES = "sequences"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the web quality policy, including null and empty texts. Does not deduplicate rows."""
    return filter_documents(docs, WEB_POLICY)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines found in at least five sources. Drop documents left with no words."""
    cleaned_df = remove_boilerplate(
        docs, keep_first=True, drop_emptied=True, count_column=None
    )
    return _recompute_n_chars(cleaned_df)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its budget. Upsampled copies keep their original ``doc_id``."""
    return _recompute_n_chars(mix_documents(docs, **MIX_RECIPE))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row, including duplicates, into training sequences. Return one row per chunk."""
    return pack_documents(tokenize(docs, with_ids=False))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, releasing each staged table once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        release(previous_df)
    return docs


def write_training_data(
    spark: SparkSession, corpus_dir: str, output_dir: str, pad_id: int = 0
) -> Warehouse:
    """Write one table per stage, named after it, to ``output_dir``, plus the padded token IDs as ``sequences``.

    Tables are committed atomically and existing ones are never overwritten, so an interrupted job resumes from
    the last completed stage. Use a separate output directory for each corpus.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, corpus_dir, "documents")
    for name, transform in STAGES:
        docs = (
            warehouse[name]
            if name in warehouse
            else warehouse.store(name, transform(spark, docs, corpus_dir))
        )
    if SEQUENCES not in warehouse:
        warehouse.replace(
            SEQUENCES,
            build_padded_sequences(
                warehouse["best_fit_packing"], tokenize(warehouse["source_mix"]), pad_id
            ),
        )
    return warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages' tables; those already there are kept"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token that fills up a sequence"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    warehouse = write_training_data(
        build_session(args.master), args.corpus, args.output, args.pad_id
    )
    for name in [*dict(STAGES), SEQUENCES]:
        print(f"{name}: {warehouse[name].count()} rows")
    packing_summary(warehouse["best_fit_packing"]).orderBy("sequence_length").show()


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
