"""Read the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import enable_skew_splitting


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return enable_skew_splitting(spark).read.parquet(f"{corpus_dir}/{name}.parquet")
