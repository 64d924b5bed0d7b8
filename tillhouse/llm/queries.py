"""Corpus operators with their production settings. Each takes a SparkSession and a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, to_json, when

from tillhouse.llm import boilerplate, mixing, packing, quality
from tillhouse.llm.jaccard.join import similarity_components
from tillhouse.llm.jaccard.shingles import Similarity
from tillhouse.llm.tables import read_table
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import tokenize
from tillhouse.llm.toxicity.tagger import THRESHOLD, score_documents
from tillhouse.llm.toxicity.weak_labels import learn_from_documents
from tillhouse.llm.warc.pages import page_records, resolve_revisits
from tillhouse.llm.warc.source import read_warc, write_warc
from tillhouse.sources.scratch import scratch_path, stage

MIX_RECIPE = {
    "weights": mixing.cyclic_weights((3, 1, 2)),
    "share": 1.5,
    "max_epochs": 2,
}


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and count the removed lines per document."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_removed_lines")


def token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, corpus_dir, "documents"), path, end_id=0)
    stored = read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages as WARC, then read back each page's record type, payload size and payload digest."""
    path = scratch_path(spark, "warc")
    write_warc(page_records(read_table(spark, corpus_dir, "pages")), path)
    headers = ["page_id", "record_type", "record_id", "refers_to"]
    records = read_warc(
        spark,
        path,
        col("record_type").isin("response", "revisit"),
        [*headers, "payload"],
    )
    size = length("payload").cast("bigint")
    digest = sha2("payload", 256)
    payload_stats = stage(
        records.select(
            *headers, size.alias("payload_bytes"), digest.alias("payload_digest")
        )
    )
    return resolve_revisits(
        payload_stats, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules, and base and web policy outcomes."""
    signals = quality.apply_policy(
        quality.build_quality_signals(read_table(spark, corpus_dir, "documents"))
    )
    base_failed = ~quality.BASE_POLICY.keeps(col("failure_bits"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return signals.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", "failure_bits"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words taken from each document for a mix of 150% of the corpus, capped at two epochs per source."""
    plan = mixing.plan_mix(read_table(spark, corpus_dir, "documents"), **MIX_RECIPE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels for 20% of the documents are held out."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    tagger = learn_from_documents(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return score_documents(docs, tagger).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        to_json("spans").alias("spans"),
    )


def best_fit_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign the chunks of each tokenized document to sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        tokenize(read_table(spark, corpus_dir, "documents"), with_ids=False)
    )


def jaccard_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and connected component at a Jaccard threshold of 0.9."""
    return similarity_components(
        read_table(spark, corpus_dir, "documents"),
        Similarity(shingle_words=3, percent=90),
    )
